"""Analysis of the readings: reference SQL, and small cases made up for the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rivergrid.operators import analysis, upsert
from rivergrid.operators.dimensions import refreshed_rows, refreshed_sensors
from rivergrid.plans import analysis as a
from tests.conftest import assert_same, canon, data_dir, duck, spark_rows

CASES = [
    (a.hourly_series, a.HOURLY_SERIES_SQL),
    (a.rating_curves, a.RATING_CURVES_SQL),
    (a.basin_conditions, a.BASIN_CONDITIONS_SQL),
    (a.suspect_readings, a.SUSPECT_READINGS_SQL),
    (a.observation_history, a.OBSERVATION_HISTORY_SQL),
]
START = dt.datetime(2031, 3, 1, tzinfo=dt.timezone.utc)
READING = "ts timestamp, seriesid string, familyid string, paramcd string, value double, validated int"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same(query(spark, path), duck(path), sql)


def series(spark, points, paramcd="00060", name="HWS:1:00060:00011:00001"):
    """Readings of one made-up sensor: ``(minutes after the start, value, validated)``."""
    return spark.createDataFrame([(START + dt.timedelta(minutes=m), name, "HWS:1:00011:00001", paramcd, v, ok)
                                  for m, v, ok in points], READING)


def test_hourly_series_bridges_short_gaps_only(spark):
    rows = series(spark, [(30, 1.0, 1), (90, 3.0, 0), (120, 9.0, 1), (239, 5.0, 1), (241, 7.0, 1),
                          (420, 1.0, 1), (430, math.nan, 1), (540, 3.0, 1), (545, -999999.0, 1)])
    got = {int((r.ts.replace(tzinfo=dt.timezone.utc) - START).total_seconds() // 3600): (r.value, r.validated, r.measured)
           for r in analysis.hourly_series(rows).withColumn("ts", F.col("ts").cast("timestamp_ntz")).collect()}
    assert got == {1: (2.0, 0, False), 2: (9.0, 1, True), 3: (pytest.approx(9 - 4 * 60 / 119), 1, False),
                   4: (6.0, 1, False), 7: (1.0, 1, True), 8: (2.0, 1, False), 9: (3.0, 1, True)}


def test_rating_curve_recovers_the_power_law(spark):
    stages = [(m, 1.0 + m / 10, 1) for m in range(20)]
    stage = series(spark, stages, "00065", "HWS:1:00065:00011:00002")
    for c in (1.0, 5.0):
        flow = series(spark, [(m, c * 3 * s ** 1.5, 0) for m, s, _ in stages] + [(30, 4.0, 1)])
        (r,) = analysis.rating_curves(flow.unionByName(stage)).collect()
        assert (r.pairs, r.min_stage, r.max_stage) == (20, 1.0, 2.9)
        assert (r.intercept, r.exponent, r.r2) == pytest.approx((math.log(3 * c), 1.5, 1.0))


def test_suspect_readings_do_not_depend_on_blocks(spark):
    points = [(m, float((m * 7919) % 13 + (500 if m % 17 == 0 else 0)), 1) for m in range(0, 6000, 11)]
    rows = series(spark, points).withColumn("day", F.to_date("ts"))
    whole = canon(spark_rows(analysis.suspect_readings(rows)))
    assert whole and canon(spark_rows(analysis.suspect_readings(rows, block=7))) == whole
    turned = analysis.suspect_readings(rows.withColumn("value", -F.col("value")), block=50)
    assert sorted(r.ts for r in turned.collect()) == sorted(r[0] for r in spark_rows(analysis.suspect_readings(rows)))


@pytest.mark.parametrize("share", [0.0, 0.4, 1.0])
def test_history_gives_earlier_readings(spark, share):
    arrivals = spark.read.parquet(f"{data_dir('odd')}/reading_arrivals.parquet")
    seq = int(arrivals.agg(F.percentile("ingest_seq", share)).first()[0])
    cols = ["ts", "seriesid", "familyid", "paramcd", "value", "validated"]
    then = upsert.readings_as_of(upsert.observation_history(arrivals), seq).select(cols)
    stored = upsert.upsert_observations(arrivals.where(F.col("ingest_seq") <= seq)).select(cols)
    assert canon(spark_rows(then)) == canon(spark_rows(stored))


def test_refresh_keeps_what_failed_requests_asked_for(spark):
    # made-up sensors: site 1 was answered, site 2 was not, site 3 is new
    columns = "agency_cd string, site_no string, parm_cd string, dd_nu int"
    stored = spark.createDataFrame([("H", "1", "p", 1), ("H", "1", "q", None), ("H", "2", "p", 1), ("H", "2", "p", 1)], columns)
    new = spark.createDataFrame([("H", "1", "q", None), ("H", "3", "p", 1)], columns)
    answered = spark.createDataFrame([("1",), ("3",), ("3",)], "site_no string")
    catalog = refreshed_rows(stored, new, answered, "site_no")
    sites = spark.createDataFrame([("H", "1"), ("H", "1"), ("R", "2")], "agency_cd string, site_no string")
    got = {tuple(r) for r in refreshed_sensors(catalog, sites).collect()}
    assert got == {("H", "1", "q", None, False, True), ("H", "2", "p", 1, True, False), ("H", "3", "p", 1, False, False)}
    again = refreshed_rows(catalog.drop("kept"), new, answered, "site_no")
    assert canon(spark_rows(again)) == canon(spark_rows(catalog))
    none = refreshed_rows(stored, new.limit(0), answered.limit(0), "site_no").drop("kept")
    assert canon(spark_rows(none)) == canon(spark_rows(stored.distinct()))
