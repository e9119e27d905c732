"""The upsert of repeated arrivals: rules and laws on hand-built arrivals."""

import datetime as dt

from pyspark.sql import functions as F

from rivergrid.operators import upsert
from rivergrid.schemas import READING_ARRIVALS

UTC = dt.timezone.utc
T0 = dt.datetime(2031, 3, 1, 6, 0, tzinfo=UTC)
T1 = dt.datetime(2031, 3, 1, 6, 15, tzinfo=UTC)
S = "HWS:00000001:00060:00011:00001"
FAM = "HWS:00000001:00011:00001"


def arrivals(spark):
    # Made-up arrivals: three versions of one key, a null replacing a value,
    # a provisional flag replacing an approved one, an older `updated`
    # arriving last, a replay with a new ingest_seq, and null keys.
    def row(seq, ts, value, q, imported, updated, fam=FAM, series=S):
        return (seq, ts, series, fam, "00060", value, q, imported, updated, dt.date(2031, 3, 1))
    d = dt.datetime
    rows = [
        row(1, T0, 1.0, "P", d(2031, 3, 1, 12), d(2031, 3, 1, 12)),
        row(5, T0, 2.0, "A", d(2031, 3, 2, 12), d(2031, 3, 2, 12), fam="CHANGED"),
        row(9, T0, None, "P", d(2031, 3, 3, 12), d(2031, 2, 1, 12)),
        row(2, T1, 3.0, "A", d(2031, 3, 1, 12), d(2031, 3, 1, 12)),
        row(7, T1, 3.0, "A", d(2031, 3, 1, 12), d(2031, 3, 1, 12)),
        row(3, None, 4.0, "A", d(2031, 3, 1, 12), d(2031, 3, 1, 12)),
        row(4, T1, 4.0, "A", d(2031, 3, 1, 12), d(2031, 3, 1, 12), series=None),
    ]
    return spark.createDataFrame(rows, READING_ARRIVALS)


def as_dict(df):
    return {(r.ts, r.seriesid): r.asDict() for r in df.collect()}


def test_last_arrival_wins_unconditionally(spark):
    out = as_dict(upsert.upsert_observations(arrivals(spark)))
    assert len(out) == 2
    first = next(v for k, v in out.items() if k[0].minute == 0)
    assert first["value"] is None and first["validated"] == 0
    assert first["updated"] == dt.datetime(2031, 2, 1, 12)       # older updated still wins
    assert first["familyid"] == FAM                              # first arrival keeps ids
    assert first["imported"] == dt.datetime(2031, 3, 1, 12)
    second = next(v for k, v in out.items() if k[0].minute == 15)
    assert second["value"] == 3.0 and second["validated"] == 1   # replay changes nothing


def test_rejects(spark):
    rej = {(r.ingest_seq, r.reason) for r in upsert.arrival_rejects(arrivals(spark)).collect()}
    assert rej == {(3, "null_ts"), (4, "null_seriesid")}


def test_batch_by_batch_equals_one_shot(spark):
    a = arrivals(spark)
    whole = upsert.upsert_observations(a)
    merged = None
    for lo, hi in [(0, 2), (2, 6), (6, 100)]:
        part = upsert.as_versions(a.where((F.col("ingest_seq") >= lo) & (F.col("ingest_seq") < hi)),
                                  F.col("ingest_seq"))
        stacked = part if merged is None else merged.unionByName(part)
        merged = upsert.merge_versions(stacked)
    got = merged.select(*upsert.OBSERVATION_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_replaying_arrivals_changes_nothing(spark):
    a = arrivals(spark)
    once = upsert.upsert_observations(a)
    twice = upsert.upsert_observations(a.unionByName(a))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_revision_report_counts(spark):
    day = dt.datetime(2031, 3, 2, 12)
    rows = [
        # (ingest_seq, ts, value, qualifiers)
        (1, day, 1.0, "P"), (2, day, 1.5, "A"),                                  # value changed, promoted
        (3, day + dt.timedelta(minutes=15), 2.0, "P"),
        (4, day + dt.timedelta(minutes=15), 2.0, "P"),                           # exact replay
        (5, day + dt.timedelta(minutes=30), 3.0, "A"),
        (6, day + dt.timedelta(minutes=30), None, "A"),                          # revised to null
        (7, day + dt.timedelta(minutes=45), 4.0, "A"),
        (8, day + dt.timedelta(minutes=45), 4.0, "A e"),                         # demoted
        (9, day + dt.timedelta(hours=1), 5.0, None),                             # one arrival
        (10, None, 6.0, "A"),                                                    # no key: left out
    ]
    df = spark.createDataFrame(
        [(s, t, f"HWS:00999999:00060:00011:00001", v, q) for s, t, v, q in rows],
        "ingest_seq long, ts timestamp, seriesid string, value double, qualifiers string")
    r = upsert.revision_report(df).collect()
    assert len(r) == 1
    got = r[0].asDict()
    assert got["day"] == dt.date(2031, 3, 2)
    assert (got["readings"], got["arrivals"]) == (5, 9)
    assert (got["revised"], got["value_changed"], got["promoted"], got["demoted"],
            got["unchanged_repeats"]) == (3, 2, 1, 1, 1)


def test_versions_move_to_their_key_before_they_are_sorted(spark):
    for merge in (upsert.upsert_observations, upsert.current_readings):
        plan = merge(arrivals(spark))._jdf.queryExecution().sparkPlan().toString()
        lines = plan.splitlines()
        moved = next(i for i, line in enumerate(lines) if "RepartitionByExpression" in line or "Exchange" in line)
        assert moved > max(i for i, line in enumerate(lines) if "Aggregate" in line)


def test_readings_of_a_series_and_date_are_merged_in_one_task(spark):
    start = dt.datetime(2031, 3, 2)
    rows = [(i, start + dt.timedelta(minutes=i), f"HWS:0000000{i % 5}:00060:00011:00001", "HWS:1:00011:00001", "00060", 1.0, "A",
             start, start) for i in range(200)]
    df = spark.createDataFrame(rows, "ingest_seq long, ts timestamp, seriesid string, familyid string, paramcd string, "
                                     "value double, qualifiers string, imported timestamp, updated timestamp")
    for merged in (upsert.upsert_observations(df, tasks=16), upsert.current_readings(df, tasks=16)):
        assert merged.count() == 200 and merged.rdd.getNumPartitions() == 16
        assert {r.n for r in merged.withColumn("task", F.spark_partition_id()).groupBy("seriesid")
                .agg(F.count_distinct("task").alias("n")).collect()} == {1}


def test_merging_takes_more_tasks_for_more_arrivals(spark, monkeypatch):
    monkeypatch.setattr(upsert, "ARRIVALS_PER_TASK", 10)
    assert upsert.merge_tasks(spark.range(10_000)) == 1001
