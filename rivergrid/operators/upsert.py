"""Merging repeated arrivals of one reading, as the source's upsert trigger does.

A reading is keyed by ``(ts, seriesid)``.  When a key arrives again, the
newest arrival's ``value``, ``validated`` and ``updated`` replace the stored
ones unconditionally (a null value, a provisional flag or an older
``updated`` still overwrites), while ``familyid``, ``paramcd`` and
``imported`` keep their first version.

The merge is expressed as ``max_by``/``min_by`` on an explicit arrival order
instead of a row trigger.  Both are associative, so merging arrivals batch
by batch, replaying a batch, or merging everything at once give the same
rows; the stored table keeps the order of the first and last arrival
(``first_key``, ``last_key``) so that later batches merge correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.functions.quality import validated_flag
from rivergrid.functions.times import local_day
from rivergrid.settings import DEFAULT_OFFSET

KEY = ["ts", "seriesid"]
OBSERVATION_COLUMNS = ["ts", "seriesid", "familyid", "paramcd", "value", "validated",
                       "imported", "updated"]

# Arrivals that one task merges, about.
ARRIVALS_PER_TASK = 500_000


def arrival_rejects(arrivals: DataFrame) -> DataFrame:
    """Arrivals that cannot be stored because ``ts`` or ``seriesid`` is null."""
    return (arrivals.where(F.col("ts").isNull() | F.col("seriesid").isNull())
            .select("ingest_seq",
                    F.when(F.col("ts").isNull(), "null_ts").otherwise("null_seriesid").alias("reason")))


def as_versions(arrivals: DataFrame, order: Column) -> DataFrame:
    """Arrivals as mergeable versions: each is both its key's first and last."""
    return (arrivals.where(F.col("ts").isNotNull() & F.col("seriesid").isNotNull())
            .select(*KEY, "familyid", "paramcd", "value",
                    validated_flag(F.col("qualifiers")).alias("validated"),
                    "imported", "updated",
                    order.alias("first_key"), order.alias("last_key")))


def merge_tasks(arrivals: DataFrame) -> int:
    """Tasks for merging the stored table ``arrivals``, so that none gets more as the table grows."""
    return max(arrivals.sparkSession.sparkContext.defaultParallelism, arrivals.count() // ARRIVALS_PER_TASK + 1)


def _by_series(rows: DataFrame, tasks: int | None) -> DataFrame:
    """Rows with their ``_date``; those of a series and date are in one task.

    Neighbours that share most of their columns take little room in a shuffle,
    and what is later grouped by series and day has shrunk before it moves.
    """
    dated = rows.withColumn("_date", F.to_date("ts"))
    return dated.repartition(*([tasks] if tasks else []), "seriesid", "_date")


def merge_versions(versions: DataFrame, keys=None, tasks: int | None = None) -> DataFrame:
    """One row per key: last arrival's value, flag and ``updated``; first's ids.

    ``versions`` carries ``first_key``/``last_key``, the arrival order of the
    oldest and newest arrival folded into each row.  Most readings arrive once
    or twice, so versions move to the task of their key before they are
    sorted and merged: merging first in each input partition would sort all
    of them once more and hardly make them fewer.

    With ``keys``, which hold more columns that depend on the reading's key,
    the caller has dealt the versions out by some of them.
    """
    if keys is None:
        versions, keys = _by_series(versions, tasks), ["_date", *KEY]
    last = F.struct("value", "validated", "updated", "last_key")
    first = F.struct("familyid", "paramcd", "imported", "first_key")
    merged = versions.groupBy(*keys).agg(
        F.max_by(last, F.col("last_key")).alias("l"),
        F.min_by(first, F.col("first_key")).alias("f"))
    return merged.select(*[k for k in keys if k != "_date"], "f.familyid", "f.paramcd", "l.value", "l.validated",
                         "f.imported", "l.updated", "f.first_key", "l.last_key")


def upsert_observations(arrivals: DataFrame, order: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Current version of every reading key of ``arrivals``.

    ``order`` is the arrival order (default ``ingest_seq``); any orderable
    expression, such as a struct of fetch time, request and position, works.
    ``tasks`` merge them (see ``merge_tasks``).
    """
    order = F.col("ingest_seq") if order is None else order
    return merge_versions(as_versions(arrivals, order), tasks=tasks).select(*OBSERVATION_COLUMNS)


def current_readings(arrivals: DataFrame, tasks: int | None = None) -> DataFrame:
    """``upsert_observations`` without the load times, for less data in the merge."""
    order = F.col("ingest_seq")
    merged = _by_series(as_versions(arrivals, order), tasks).groupBy("_date", *KEY).agg(
        F.max_by(F.struct("value", "validated"), "last_key").alias("l"),
        F.min_by(F.struct("familyid", "paramcd"), "first_key").alias("f"))
    return merged.select(*KEY, "f.familyid", "f.paramcd", "l.value", "l.validated")


def with_day(readings: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Readings tagged with their local calendar day at a fixed offset."""
    return readings.withColumn("day", local_day(F.col("ts"), offset))


def revision_report(arrivals: DataFrame, offset: str = DEFAULT_OFFSET,
                    order: Column | None = None) -> DataFrame:
    """Per local day: readings, arrivals, and how the final version differs from the first.

    For every key the first and last arrival are folded with
    ``min_by``/``max_by`` (partial aggregation, one shuffle on the key),
    then the keys are counted per day.  ``revised`` counts readings whose
    value or qualifier text changed between the two, ``value_changed``
    those whose value changed (a null counts as a value), ``promoted``
    provisional readings that ended approved, ``demoted`` the reverse, and
    ``unchanged_repeats`` readings that arrived more than once without a
    change (replays).
    """
    order = F.col("ingest_seq") if order is None else order
    version = F.struct("value", "qualifiers")
    keyed = (arrivals.where(F.col("ts").isNotNull() & F.col("seriesid").isNotNull())
             .select(*KEY, "value", "qualifiers", order.alias("_order"))
             .groupBy(*KEY).agg(F.min_by(version, F.col("_order")).alias("f"),
                                F.max_by(version, F.col("_order")).alias("l"),
                                F.count("*").alias("n")))
    same_value = F.col("f.value").eqNullSafe(F.col("l.value"))
    same_flags = F.col("f.qualifiers").eqNullSafe(F.col("l.qualifiers"))
    first_ok = validated_flag(F.col("f.qualifiers")) == 1
    last_ok = validated_flag(F.col("l.qualifiers")) == 1
    return (keyed.groupBy(local_day(F.col("ts"), offset).alias("day"))
            .agg(F.count("*").alias("readings"),
                 F.sum("n").cast("long").alias("arrivals"),
                 F.count_if(~(same_value & same_flags)).alias("revised"),
                 F.count_if(~same_value).alias("value_changed"),
                 F.count_if(~first_ok & last_ok).alias("promoted"),
                 F.count_if(first_ok & ~last_ok).alias("demoted"),
                 F.count_if((F.col("n") > 1) & same_value & same_flags).alias("unchanged_repeats")))


def observation_history(arrivals: DataFrame, within=()) -> DataFrame:
    """Every version of every reading, with the arrivals (``ingest_seq``) between which it was current.

    An arrival opens a new version if its value or approval differs from the
    arrival before it.  ``to_seq`` is null for the current version.  Columns
    ``within`` depend on the reading's key and are passed through; arrivals that
    are dealt out by them do not move again.
    """
    own = Window.partitionBy(*within, *KEY).orderBy("ingest_seq")
    state = F.struct("value", "validated")
    before = F.lag(state).over(own)
    opened = (arrivals.where(F.col("ts").isNotNull() & F.col("seriesid").isNotNull())
              .withColumn("validated", validated_flag(F.col("qualifiers")))
              .select(*within, *KEY, F.first("familyid").over(own).alias("familyid"), F.first("paramcd").over(own).alias("paramcd"),
                      "value", "validated", "imported", "ingest_seq", (~before.eqNullSafe(state)).alias("_opens"))
              .where("_opens"))
    return opened.select(*within, *KEY, F.row_number().over(own).cast("int").alias("version"), "familyid", "paramcd", "value",
                         "validated", "imported", F.col("ingest_seq").alias("from_seq"),
                         F.lead("ingest_seq").over(own).alias("to_seq"))


def readings_as_of(history: DataFrame, seq: int) -> DataFrame:
    """The version of each reading that was current once arrival ``seq`` was stored."""
    return history.where((F.col("from_seq") <= seq) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq)))
