"""Queries over landed raw responses: XML readings, RDB listings, fetches."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.functions.times import iso_to_epoch, minus_duration, url_param
from rivergrid.operators.dimensions import site_batches, with_series_ids
from rivergrid.schemas import ACTIVE_SITES, SITE_ASSETS
from rivergrid.sources import fetch, rdb, waterml
from rivergrid.sources.tables import read_table

OBSERVATION_COLUMNS = ["ts", "seriesid", "familyid", "paramcd", "value", "validated",
                       "imported", "updated", "request_id", "attempt"]


def parsed_payloads(spark: SparkSession, folder: str, table: str = "waterml_payloads") -> DataFrame:
    return waterml.parse_payloads(read_table(spark, folder, table))


def waterml_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One reading row per value element of usable responses."""
    obs = waterml.observations(parsed_payloads(spark, folder))
    return obs.select(*OBSERVATION_COLUMNS).dropDuplicates()


def waterml_site_info(spark: SparkSession, folder: str) -> DataFrame:
    """Per-block site descriptions of usable responses."""
    return waterml.site_info(parsed_payloads(spark, folder)).drop("fetched_at").dropDuplicates()


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that yield no document, with the reason."""
    return waterml.quarantine(parsed_payloads(spark, folder))


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch attempts and success per readings request."""
    return waterml.fetch_outcomes(read_table(spark, folder, "waterml_payloads"))


FETCH_OUTCOMES_SQL = """
SELECT request_id, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts, max(attempt) AS last_attempt,
       arg_max_null(http_status, attempt) AS last_status,
       coalesce(bool_or(http_status = 200 AND body IS NOT NULL), false) AS succeeded
FROM waterml_payloads GROUP BY request_id"""


def iso_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct reading time text of usable responses, as epoch seconds."""
    v = waterml.value_elements(parsed_payloads(spark, folder))
    texts = v.select(F.col("v._dateTime").alias("datetime_text")).distinct()
    return texts.where(F.col("datetime_text").isNotNull()).withColumn(
        "epoch", iso_to_epoch(F.col("datetime_text")))


def family_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Family ids derived from response names, checked against the catalog."""
    from rivergrid.functions.ids import family_id_from_name
    blocks = waterml.method_blocks(parsed_payloads(spark, folder))
    pairs = blocks.select("series_name", "method_id").distinct()
    fam = pairs.select(F.col("series_name"), F.col("method_id"),
                       family_id_from_name(F.col("series_name"), F.col("method_id")).alias("familyid"))
    catalog = (with_series_ids(read_table(spark, folder, "site_assets"))
               .where(F.col("familyid").isNotNull()).select("familyid").distinct()
               .withColumn("in_catalog", F.lit(True)))
    return (fam.join(catalog, "familyid", "left")
            .select("series_name", "method_id", "familyid",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def rdb_site_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Site listings parsed into the 42-column inventory, with their request."""
    lines = rdb.data_lines(read_table(spark, folder, "rdb_payloads"), "sites")
    return rdb.typed_fields(lines, ACTIVE_SITES)


def rdb_asset_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Series catalogs parsed into asset rows with both series ids."""
    lines = rdb.data_lines(read_table(spark, folder, "rdb_payloads"), "assets")
    return with_series_ids(rdb.typed_fields(lines, SITE_ASSETS))


def lookback_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The cutoff instant implied by each listing request's lookback period."""
    p = read_table(spark, folder, "rdb_payloads")
    period = url_param(F.col("url"), "period")
    return (p.where(period.isNotNull())
            .select("request_id", period.alias("period"), "fetched_at")
            .select("request_id", "period", minus_duration(F.col("fetched_at"), F.col("period")).alias("cutoff")))


def request_plan(spark: SparkSession, folder: str, first: _dt.date = _dt.date(2031, 3, 30),
                 last: _dt.date = _dt.date(2031, 3, 31), n: int = 100,
                 base_url: str = "https://service.invalid/iv/") -> DataFrame:
    """Readings requests: batches of ``n`` sites, one per batch and day."""
    batches = site_batches(read_table(spark, folder, "active_sites"), n)
    return fetch.request_plan(batches, first, last, base_url)


def retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which requests were fetched by the retry rules, and which rules the others broke.

    ``rivergrid.sources.fetch.fetch_with_retry`` does the fetching.
    """
    return fetch.retry_report(read_table(spark, folder, "waterml_payloads"))
