"""Helpers shared by the document operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivergrid.settings import new_job_dir, ship_package_with_tasks

# Words are runs of any other characters.
WHITESPACE = " \t\n\x0b\x0c\r"

ship_package_with_tasks()


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then start from files that every executor can reach, however
    often they read them and whichever executor is lost.  With ``free_shuffles``,
    what was shuffled to make ``df`` leaves the executors' disks at once.
    """
    spark = df.sparkSession
    path = new_job_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: str) -> Column:
    """The column's text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def word_count(column: str) -> Column:
    """Number of words in a text; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.split()) for t in texts.to_pylist()], pa.int64())

    return count(utf8(column))
