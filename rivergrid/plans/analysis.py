"""Queries that analyse the readings: hourly series, rating curves, basin conditions, spikes, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.functions.times import local_day
from rivergrid.operators import analysis, upsert
from rivergrid.plans.readings import DAILY_STATISTICS_SQL, daily_statistics, merged_once, upserted
from rivergrid.plans.sql_common import UPSERTED_CTE, with_ctes
from rivergrid.plans.subsets import SUBSET_MEMBERSHIP_SQL, subset_membership
from rivergrid.settings import FLOW, new_job_dir
from rivergrid.sources import observation_table as obs_table
from rivergrid.sources.tables import read_table


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Flow and stage of every sensor on each full hour, with gaps of up to two hours bridged."""
    return analysis.hourly_series(upserted(spark, folder))


HOURLY_SERIES_SQL = with_ctes(UPSERTED_CTE, """
r AS (
  SELECT seriesid, familyid, paramcd, value, validated, epoch_us(ts) AS t,
         lead(epoch_us(ts)) OVER s AS next_t, lead(value) OVER s AS next_value, lead(validated) OVER s AS next_validated
  FROM upserted WHERE paramcd IN ('00060', '00065') AND isfinite(value) AND value <> -999999
  WINDOW s AS (PARTITION BY seriesid ORDER BY ts)
), h AS (
  SELECT *, unnest(range(CAST(ceil(t / 3600000000.0) AS BIGINT) * 3600000000,
                         greatest(coalesce(next_t, t + 1), t + 1), 3600000000)) AS hour FROM r
)""", body="""
SELECT make_timestamptz(hour) AS ts, seriesid, familyid, paramcd,
       CASE WHEN hour = t THEN value
            ELSE value * (1 - (hour - t) / (next_t - t)) + next_value * ((hour - t) / (next_t - t)) END AS value,
       CASE WHEN hour = t THEN validated ELSE least(validated, next_validated) END AS validated, hour = t AS measured
FROM h WHERE hour = t OR next_t - t <= 7200000000""")


def rating_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The rating curve of every pair of a flow and a stage sensor at one site."""
    return analysis.rating_curves(upserted(spark, folder))


RATING_CURVES_SQL = with_ctes(UPSERTED_CTE, """
r AS (
  SELECT *, split_part(seriesid, ':', 1) || ':' || split_part(seriesid, ':', 2) AS site
  FROM upserted WHERE isfinite(value) AND value > 0
)""", body="""
SELECT f.seriesid AS flow_series, s.seriesid AS stage_series, count(*) AS pairs,
       regr_intercept(ln(f.value), ln(s.value)) AS intercept, regr_slope(ln(f.value), ln(s.value)) AS exponent,
       regr_r2(ln(f.value), ln(s.value)) AS r2, min(s.value) AS min_stage, max(s.value) AS max_stage
FROM r f JOIN r s ON f.site = s.site AND f.ts = s.ts AND f.paramcd = '00060' AND s.paramcd = '00065'
GROUP BY 1, 2 HAVING count(*) >= 3 AND min(s.value) < max(s.value) AND min(f.value) < max(f.value)""")


def basin_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and subset, how the gauges' peak flows rank among their own days."""
    peaks = daily_statistics(spark, folder).where(F.col("paramcd") == FLOW).select(
        "day", "familyid", F.col("max_value").alias("peak"))
    return analysis.basin_conditions(peaks, subset_membership(spark, folder))


BASIN_CONDITIONS_SQL = f"""
WITH peaks AS (
  SELECT day, familyid, max_value AS peak FROM ({DAILY_STATISTICS_SQL}) WHERE paramcd = '00060'
), ranked AS (
  SELECT p.day, p.familyid, 100 * (count(*) FILTER (WHERE o.peak < p.peak)
                                   + (count(*) FILTER (WHERE o.peak = p.peak) + 1) / 2) / (count(*) + 1) AS pct
  FROM peaks p JOIN peaks o ON o.familyid = p.familyid GROUP BY p.day, p.familyid
)
SELECT m.level, m.member, r.day, count(*) AS gauges, count(*) FILTER (WHERE pct > 90) AS high,
       count(*) FILTER (WHERE pct < 10) AS low, median(pct) AS median_percentile
FROM ranked r JOIN ({SUBSET_MEMBERSHIP_SQL}) m ON m.familyid = r.familyid GROUP BY 1, 2, 3"""


def suspect_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that stand out from the three before and the three after them."""
    return analysis.suspect_readings(merged_once(spark, folder))


SUSPECT_READINGS_SQL = with_ctes(UPSERTED_CTE, """
r AS (
  SELECT *, list(value) OVER (PARTITION BY seriesid ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS near
  FROM upserted WHERE isfinite(value) AND value <> -999999
),
m AS (SELECT *, list_aggregate(near, 'median') AS median FROM r),
s AS (SELECT *, 1.4826 * list_aggregate([abs(v - median) FOR v IN near], 'median') AS spread FROM m)""", body="""
SELECT ts, seriesid, paramcd, value, validated, median, spread FROM s
WHERE abs(value - median) > 3 * spread""")


def observation_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep every version of every reading as a table by day; return it.

    ``operators.upsert.readings_as_of`` gives the readings as they stood at
    any arrival.
    """
    root = root.rstrip("/") if root else new_job_dir(spark, "observation_history")
    arrivals = read_table(spark, folder, "reading_arrivals").where("ts IS NOT NULL").withColumn("day", local_day(F.col("ts")))
    dealt = obs_table.dealt_by_day(arrivals, obs_table.day_counts(arrivals))
    (upsert.observation_history(dealt, within=["day", "part"]).drop("part")
     .write.mode("overwrite").partitionBy("day").parquet(f"{root}/history"))
    return spark.read.parquet(f"{root}/history").drop("day")


OBSERVATION_HISTORY_SQL = """
WITH a AS (
  SELECT *, CASE WHEN qualifiers = 'A' THEN 1 ELSE 0 END AS validated,
         first_value(familyid) OVER k AS family, first_value(paramcd) OVER k AS param
  FROM reading_arrivals WHERE ts IS NOT NULL AND seriesid IS NOT NULL
  WINDOW k AS (PARTITION BY ts, seriesid ORDER BY ingest_seq)
), b AS (
  SELECT *, row_number() OVER k = 1 OR value IS DISTINCT FROM lag(value) OVER k
            OR validated <> lag(validated) OVER k AS opens
  FROM a WINDOW k AS (PARTITION BY ts, seriesid ORDER BY ingest_seq)
)
SELECT ts, seriesid, CAST(row_number() OVER k AS INTEGER) AS version, family AS familyid, param AS paramcd, value,
       validated, imported, ingest_seq AS from_seq, lead(ingest_seq) OVER k AS to_seq
FROM b WHERE opens WINDOW k AS (PARTITION BY ts, seriesid ORDER BY ingest_seq)"""
