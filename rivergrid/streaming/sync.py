"""Incremental upsert of reading arrivals with Structured Streaming.

Arrivals are read as a file stream and merged into the day-partitioned
observation table one micro-batch at a time with ``foreachBatch``:

* progress is kept in the query's checkpoint, so a stopped run resumes
  where it left off;
* each batch rewrites only the days it touches (read those days, merge,
  stage, overwrite the partitions);
* the merge keeps the arrival order of every key's first and last version,
  so a batch that is replayed after a failure, or batches cut at any
  boundary, give the same table as one batch merge of everything;
* no watermark and no first-seen deduplication: late arrivals and
  revisions of old days still update those days;
* arrivals with a null key go to a rejects table, one partition per batch,
  overwritten when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivergrid.schemas import READING_ARRIVALS
from rivergrid.settings import DEFAULT_OFFSET


def start_sync(spark: SparkSession, source_path: str, root: str, offset: str = DEFAULT_OFFSET,
               files_per_batch: int | None = None, available_now: bool = True, checkpoint: str | None = None):
    """Start the stream from ``source_path`` (a folder or file of arrivals) into ``root``.

    Returns the ``StreamingQuery``; with ``available_now`` it stops after
    consuming what is there.  A batch takes all files that have arrived, or at
    most ``files_per_batch``.  Each batch rewrites the days it touches, so
    many small batches write the same days again and again.
    """
    from rivergrid.plans.jobs import store_arrivals

    reader = spark.readStream.schema(READING_ARRIVALS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = _stream_folder(spark, source_path)
    if name is not None:
        # A file stream watches a folder; a single file is watched through its folder.
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(folder)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store_arrivals(batch.sparkSession, batch, root, offset, batch=str(batch_id))

    writer = (stream.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint or f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _stream_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, None)`` for a folder, ``(parent, file name)`` for a single file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def sync_until_caught_up(spark: SparkSession, source_path: str, root: str,
                         offset: str = DEFAULT_OFFSET, files_per_batch: int | None = None) -> str:
    """Run the stream until every available arrival is merged; returns the table path."""
    q = start_sync(spark, source_path, root, offset, files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return f"{root}/observations"
