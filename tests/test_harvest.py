"""Harvest planning and inventory comparison, on stored tables and on small made-up ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivergrid.operators import harvest as ops
from rivergrid.plans import harvest, readings
from rivergrid.sources import fetch, waterml
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [(harvest.silent_sensors, harvest.SILENT_SENSORS_SQL),
                                       (readings.daily_statistics, readings.DAILY_STATISTICS_SQL)])
def test_reports_match_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same(query(spark, path), duck(path), sql)


def test_inventory_changes(spark):
    # made-up sites of two areas, one of which has no listing
    schema = "agency_cd string, site_no string, state_cd string, name string, alt double"
    old = spark.createDataFrame([
        ("A", "1", "01", "", 1.0), ("A", "1", "01", "", 1.0), ("A", "2", "01", "x", None), ("A", "3", "01", "x", 0.0),
        ("A", "4", "02", "x", 0.0), ("A", None, "01", "x", 0.0)], schema)
    new = spark.createDataFrame([
        ("A", "1", "01", None, 1.0), ("A", "2", "01", "X", 2.0), ("B", "3", "01", "x", 0.0)], schema)
    listed = spark.createDataFrame([("01",)], "area_cd string")
    got = {tuple(r) for r in ops.inventory_changes(old, new, listed).collect()}
    assert got == {("A", "2", "changed", "alt,name"), ("A", "3", "gone", None), ("A", "4", "unlisted", None),
                   ("B", "3", "added", None)}


def test_backfill_asks_for_uncovered_sites_only(spark):
    # made-up responses: a failed attempt before a good one, and one that is cut off
    day, good, cut = dt.date(2031, 3, 30), "<r><timeSeries/></r>", "<r><timeSeries>"
    stamp = dt.datetime(2031, 4, 1)
    payloads = spark.createDataFrame([
        (1, 1, "u?sites=1,2&x=1", day, day, stamp, 503, None), (1, 2, "u?sites=1,2&x=1", day, day, stamp, 200, good),
        (2, 1, "u?sites=3", day, day, stamp, 200, cut)],
        "request_id long, attempt int, url string, start_date date, end_date date, fetched_at timestamp, "
        "http_status int, body string")
    sites = spark.createDataFrame([(s,) for s in ("1", "2", "3", "04", "3", None)], "site_no string")
    left = ops.uncovered_batches(sites, waterml.parse_payloads(payloads), day, day + dt.timedelta(1), 3)
    assert {(r.day.day, r.site_no, r.batch) for r in left.collect()} == {
        (30, "04", 1), (30, "3", 1), (31, "04", 1), (31, "1", 1), (31, "2", 1), (31, "3", 2)}


def test_inventory_requests(spark):
    path = data_dir("sf0.001")
    rows = harvest.inventory_requests(spark, path).collect()
    assert len({r.request_id for r in rows}) == len(rows)
    assert sum(r.kind == "sites" for r in rows) == 50
    sites = [s for r in rows if r.kind == "assets" for s in r.sites.split(",")]
    assert len(set(sites)) == len(sites) == sum(r.site_count or 0 for r in rows)
    assert all((r.area_cd or r.sites) in r.url for r in rows)
    assert rows == harvest.inventory_requests(spark, path).collect()


def test_retry_report_names_broken_rules(spark):
    # made-up attempts: (request, attempt, second, status)
    tries = ([(1, 1, 0, 500), (1, 2, 1, 200), (1, 2, 1, 200)] + [(2, a, 2 * a, None) for a in range(1, 6)]
             + [(3, 1, 0, 503), (3, 2, 0, 503)] + [(4, 1, 0, 200), (4, 3, 5, 200)] + [(5, a, 2 * a, 500) for a in range(1, 7)])
    landed = spark.createDataFrame([(r, a, f"u{r}", s, code, "x") for r, a, s, code in tries],
                                   "request_id long, attempt int, url string, s long, http_status int, body string")
    got = {r.request_id: (r.attempts, r.succeeded, r.broken)
           for r in fetch.retry_report(landed.withColumn("fetched_at", F.timestamp_seconds("s"))).collect()}
    assert got == {1: (2, True, []), 2: (5, False, []), 3: (2, False, ["no pause", "gave up early"]),
                   4: (2, True, ["attempt missing", "went on after success"]), 5: (6, False, ["too many attempts"])}
