"""Dimension, report and subset queries against their reference SQL."""

import pytest
from rivergrid.plans import subsets as s


def test_global_rank_equals_sorted_order(spark):
    from rivergrid.operators.dimensions import global_rank, site_batches
    # made-up site numbers: 8 and 15 digits, so byte order differs from numeric order
    sites = [f"{i:08d}" for i in range(0, 5000, 7)] + ["00000281445523", "01234567890123", "1"]
    df = spark.createDataFrame([(s,) for s in sites], "site_no string").repartition(5)
    got = {r.site_no: r.rank for r in global_rank(df, "site_no").collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(sites))}
    batches = {r.site_no: r.batch for r in site_batches(df.unionByName(df), 100).collect()}
    assert batches == {s: i // 100 + 1 for i, s in enumerate(sorted(sites))}
