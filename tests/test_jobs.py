"""Writers and jobs: stored tables read back, rewrites, streaming, files."""

import datetime as dt
import sys

import pytest
from pyspark.sql import functions as F
from rivergrid.plans import cube, jobs
from rivergrid.sources import fetch
from rivergrid.sources.tables import read_table
from tests.conftest import canon, data_dir

SMALL = "sf0.001"


def rows(df, cols=None):
    return canon([tuple(r) for r in (df.select(*cols) if cols else df).collect()])


def test_landed_responses_are_parsed_once_for_their_readings(spark, tmp_path):
    jobs.ingest_payloads(spark, data_dir(SMALL), str(tmp_path))
    assert len(list((tmp_path / "_staging").glob("parsed-*"))) == 1


def test_incremental_sync_writes_waiting_files_at_once(spark, tmp_path):
    src, root = str(tmp_path / "arrivals"), tmp_path / "sync"
    read_table(spark, data_dir(SMALL), "reading_arrivals").repartition(4, "ingest_seq").write.parquet(src)
    from rivergrid.streaming.sync import sync_until_caught_up
    sync_until_caught_up(spark, src, str(root))
    assert [p.name for p in (root / "_checkpoint" / "commits").iterdir() if p.name.isdigit()] == ["0"]


def test_cube_read_back_law(spark, tmp_path):
    folder = data_dir(SMALL)
    back = jobs.cube_read_back(spark, folder, str(tmp_path / "cube"))
    meta = cube.site_meta(spark, folder).select("familyid")
    padded = (cube.padded_readings(spark, folder).where(F.col("validated").isNotNull())
              .join(meta, "familyid", "left_semi"))
    cols = ["day", "familyid", "paramcd", "time", "value", "validated"]
    assert rows(back, cols) == rows(padded, cols)


def test_fetch_with_retry_transport(spark):
    # A made-up service: each URL fails a set number of times, then answers.
    fails = {"u1": 0, "u2": 2, "u3": 9}
    calls = {}

    def transport(url):
        n = calls.get(url, 0)
        calls[url] = n + 1
        if n < fails[url]:
            if n == 0:
                raise OSError("connection reset")
            return 503, None
        return 200, f"<ok>{url}</ok>"

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    reqs = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u3")], "request_id long, url string")
    got = fetch.fetch_with_retry(reqs, transport, pause_s=0.0, parallelism=1).collect()
    per = {}
    for r in got:
        per.setdefault(r.request_id, []).append(r)
    assert [len(per[i]) for i in (1, 2, 3)] == [1, 3, 5]
    assert per[2][-1].http_status == 200 and per[2][0].error is not None
    assert all(r.http_status != 200 for r in per[3])


def test_a_day_without_responses_publishes_nothing(spark, tmp_path):
    assert jobs.publish_day(spark, data_dir(SMALL), dt.date(2031, 1, 1), str(tmp_path / "none")).count() == 0


def test_ranks_do_not_depend_on_reused_exchanges(spark):
    from rivergrid.operators.dimensions import global_rank
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        keys = spark.range(100_000).select(F.lpad((F.col("id") * 7).cast("string"), 8, "0").alias("k"))
        wrong = global_rank(keys, "k").where(F.col("rank") != F.col("k").cast("long") / 7 + 1)
        assert wrong.count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_requests_reach_the_last_second_of_the_day(spark):
    batches = spark.createDataFrame([("01", 1), ("02", 1)], "site_no string, batch int")
    plan = fetch.request_plan(batches, dt.date(2031, 3, 1), dt.date(2031, 3, 2), "http://service").collect()
    assert len(plan) == 2
    assert "startDT=2031-03-01T00:00-06:00&endDT=2031-03-01T23:59:59-06:00" in min(r["url"] for r in plan)
