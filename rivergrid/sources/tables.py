"""Load the stored tables of one table folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivergrid.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder``; known tables get their declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(folder, name))


class TableFolder:
    """A folder of stored tables, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def register_views(self, names) -> None:
        """Register tables as temporary views under their own names."""
        for name in names:
            read_table(self.spark, self.folder, name).createOrReplaceTempView(name)
