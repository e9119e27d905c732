"""Queries over reading arrivals: the upsert, rejects, masking and local time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.functions.quality import is_real, mask_sentinel, validated_flag
from rivergrid.functions.times import day_start, local_day, wall_clock
from rivergrid.operators import upsert
from rivergrid.plans.sql_common import UPSERTED_CTE, with_ctes
from rivergrid.settings import DEFAULT_OFFSET, new_job_dir
from rivergrid.sources.tables import read_table


def upserted(spark: SparkSession, folder: str) -> DataFrame:
    arrivals = read_table(spark, folder, "reading_arrivals")
    return upsert.upsert_observations(arrivals, tasks=upsert.merge_tasks(arrivals))


def merged_once(spark: SparkSession, folder: str, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Current readings with their local day but no load times, merged once into a table of the job.

    For queries that read them in several branches, each of which would
    otherwise scan and merge all arrivals again.
    """
    path = new_job_dir(spark, "readings")
    arrivals = read_table(spark, folder, "reading_arrivals")
    current = upsert.current_readings(arrivals, upsert.merge_tasks(arrivals))
    upsert.with_day(current, offset).write.parquet(path)
    return spark.read.parquet(path)


def upsert_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every reading key after all arrivals."""
    return upserted(spark, folder)


UPSERT_OBSERVATIONS_SQL = with_ctes(UPSERTED_CTE, body="SELECT * FROM upserted")


def arrival_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals with a null ``ts`` or ``seriesid``, with the reason."""
    return upsert.arrival_rejects(read_table(spark, folder, "reading_arrivals"))


ARRIVAL_REJECTS_SQL = """
SELECT ingest_seq, CASE WHEN ts IS NULL THEN 'null_ts' ELSE 'null_seriesid' END AS reason
FROM reading_arrivals WHERE ts IS NULL OR seriesid IS NULL"""


def masked_readings(spark: SparkSession, folder: str, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Upserted readings with the no-data value turned into null."""
    r = upserted(spark, folder)
    return r.select("ts", "seriesid", "familyid", "paramcd", mask_sentinel(F.col("value")).alias("value"),
                    "validated", local_day(F.col("ts"), offset).alias("day"))


MASKED_READINGS_SQL = with_ctes(UPSERTED_CTE, body="""
SELECT ts, seriesid, familyid, paramcd, CASE WHEN value = -999999 THEN NULL ELSE value END AS value,
       validated, CAST(timezone('UTC', ts) - INTERVAL 6 HOUR AS DATE) AS day
FROM upserted""")


def offset_shift(spark: SparkSession, folder: str, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Each reading's wall-clock time at a fixed UTC offset."""
    r = upserted(spark, folder)
    return r.select("ts", "seriesid", wall_clock(F.col("ts"), offset).alias("local_ts"))


OFFSET_SHIFT_SQL = with_ctes(UPSERTED_CTE, body="""
SELECT ts, seriesid, timezone('UTC', ts) - INTERVAL 6 HOUR AS local_ts FROM upserted""")


def day_window(spark: SparkSession, folder: str, first: _dt.date = _dt.date(2031, 3, 5),
               last: _dt.date = _dt.date(2031, 3, 25), offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Readings of local days ``first`` to ``last`` (inclusive), tagged with their day.

    The bounds are a half-open instant range, so the filter reaches the scan
    as a plain timestamp predicate.
    """
    start = day_start(F.lit(first), offset)
    stop = day_start(F.lit(last + _dt.timedelta(days=1)), offset)
    r = upserted(spark, folder).where((F.col("ts") >= start) & (F.col("ts") < stop))
    return r.select("ts", "seriesid", "familyid", "paramcd", "value", "validated",
                    local_day(F.col("ts"), offset).alias("day"))


DAY_WINDOW_SQL = with_ctes(UPSERTED_CTE, body="""
SELECT ts, seriesid, familyid, paramcd, value, validated,
       CAST(timezone('UTC', ts) - INTERVAL 6 HOUR AS DATE) AS day
FROM upserted
WHERE ts >= TIMESTAMPTZ '2031-03-05 06:00:00+00' AND ts < TIMESTAMPTZ '2031-03-26 06:00:00+00'""")


def validated_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct qualifier text with the approval flag it gives."""
    q = read_table(spark, folder, "reading_arrivals").select("qualifiers").distinct()
    return q.select("qualifiers", validated_flag(F.col("qualifiers")).alias("validated"))


VALIDATED_FLAG_SQL = """
SELECT qualifiers, CASE WHEN qualifiers = 'A' THEN 1 ELSE 0 END AS validated
FROM (SELECT DISTINCT qualifiers FROM reading_arrivals)"""


def revision_report(spark: SparkSession, folder: str, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Per local day, how many readings were revised after their first arrival, and how."""
    return upsert.revision_report(read_table(spark, folder, "reading_arrivals"), offset)


REVISION_REPORT_SQL = with_ctes(UPSERTED_CTE, body="""
SELECT CAST(timezone('UTC', l.ts) - INTERVAL 6 HOUR AS DATE) AS day,
       count(*) AS readings,
       CAST(sum(c.n) AS BIGINT) AS arrivals,
       count(*) FILTER (WHERE f.value IS DISTINCT FROM l.value
                           OR f.qualifiers IS DISTINCT FROM l.qualifiers) AS revised,
       count(*) FILTER (WHERE f.value IS DISTINCT FROM l.value) AS value_changed,
       count(*) FILTER (WHERE f.qualifiers IS DISTINCT FROM 'A' AND l.qualifiers = 'A') AS promoted,
       count(*) FILTER (WHERE f.qualifiers = 'A' AND l.qualifiers IS DISTINCT FROM 'A') AS demoted,
       count(*) FILTER (WHERE c.n > 1 AND f.value IS NOT DISTINCT FROM l.value
                           AND f.qualifiers IS NOT DISTINCT FROM l.qualifiers) AS unchanged_repeats
FROM last_arrival l
JOIN first_arrival f ON f.ts = l.ts AND f.seriesid = l.seriesid
JOIN (SELECT ts, seriesid, count(*) AS n FROM arrivals GROUP BY ts, seriesid) c
  ON c.ts = l.ts AND c.seriesid = l.seriesid
GROUP BY 1""")


def daily_statistics(spark: SparkSession, folder: str, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Per local day and sensor: readings, their lowest, highest and mean value, and if all are approved."""
    real = upserted(spark, folder).where(is_real(F.col("value")) & ~F.isnan("value"))
    return real.groupBy(local_day(F.col("ts"), offset).alias("day"), "familyid", "paramcd").agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.bool_and(F.col("validated") == 1).alias("approved"))


DAILY_STATISTICS_SQL = with_ctes(UPSERTED_CTE, body="""
SELECT CAST(timezone('UTC', ts) - INTERVAL 6 HOUR AS DATE) AS day, familyid, paramcd, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       bool_and(validated = 1) AS approved
FROM upserted WHERE value IS NOT NULL AND NOT isnan(value) AND value <> -999999
GROUP BY 1, 2, 3""")
