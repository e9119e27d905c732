"""Queries that plan harvests and compare them with the stored tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from rivergrid.operators import harvest
from rivergrid.operators.dimensions import site_batches
from rivergrid.plans.ingest import parsed_payloads, rdb_site_scan
from rivergrid.plans.sql_common import UPSERTED_CTE, with_ctes
from rivergrid.settings import new_job_dir
from rivergrid.sources import fetch
from rivergrid.sources.tables import read_table


def inventory_requests(spark: SparkSession, folder: str, n: int = 50,
                       base_url: str = "https://service.invalid/site/") -> DataFrame:
    """Requests that refresh the inventory: site listings and series catalogs."""
    batches = site_batches(read_table(spark, folder, "active_sites"), n)
    return harvest.inventory_requests(read_table(spark, folder, "areas"), batches, base_url)


def inventory_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Sites that a new harvest adds, changes or no longer has.

    Harvested areas without a usable listing go to ``root/areas_without_listing``.
    """
    root = root or new_job_dir(spark, "inventory_changes")
    listed = harvest.usable_listings(read_table(spark, folder, "rdb_payloads"))
    (read_table(spark, folder, "areas").where("harvested").join(listed, "area_cd", "left_anti")
     .write.mode("overwrite").parquet(f"{root}/areas_without_listing"))
    return harvest.inventory_changes(read_table(spark, folder, "active_sites"),
                                     rdb_site_scan(spark, folder).drop("request_id"), listed)


def harvest_backfill(spark: SparkSession, folder: str, first: _dt.date = _dt.date(2031, 3, 30),
                     last: _dt.date = _dt.date(2031, 3, 31), n: int = 100,
                     base_url: str = "https://service.invalid/iv/") -> DataFrame:
    """Requests for the sites of each day that no usable response covers yet."""
    left = harvest.uncovered_batches(read_table(spark, folder, "active_sites"), parsed_payloads(spark, folder),
                                     first, last, n)
    return fetch.batch_requests(left, base_url).select("day", "batch", "site_count", "sites", "url")


def silent_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, catalogued sensors of the harvested codes without any reading."""
    return harvest.silent_sensors(read_table(spark, folder, "reading_arrivals"),
                                  read_table(spark, folder, "site_assets"))


SILENT_SENSORS_SQL = with_ctes(UPSERTED_CTE, body="""
SELECT d.day, s.seriesid, s.familyid, s.paramcd
FROM (SELECT DISTINCT CAST(timezone('UTC', ts) - INTERVAL 6 HOUR AS DATE) AS day FROM upserted) d,
     (SELECT DISTINCT agency_cd || ':' || site_no || ':' || parm_cd || ':00011:' || m AS seriesid,
             agency_cd || ':' || site_no || ':00011:' || m AS familyid, parm_cd AS paramcd
      FROM (SELECT *, CASE WHEN length(CAST(dd_nu AS VARCHAR)) >= 5 THEN CAST(dd_nu AS VARCHAR)
                           ELSE lpad(CAST(dd_nu AS VARCHAR), 5, '0') END AS m FROM site_assets)
      WHERE parm_cd IN ('00060', '00065')) s
WHERE s.seriesid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM upserted u WHERE u.seriesid = s.seriesid
    AND CAST(timezone('UTC', u.ts) - INTERVAL 6 HOUR AS DATE) = d.day)""")
