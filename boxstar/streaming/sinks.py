"""Streaming sinks that survive restarts.

Each stream runs with a checkpoint location below the scratch root, so a
restarted query resumes after the last committed micro-batch. A micro-batch
that was written but not yet marked committed is replayed after a restart;
its rows are a partition of their own, which the replay overwrites.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxstar.plans.storage import TableSpec, Warehouse


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str, name: str | None = None) -> None:
    """Process everything available through ``handler`` and stop.

    ``availableNow`` reads all input present at start in bounded
    micro-batches and then ends the query; calling again later resumes from
    the checkpoint.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_batches(spark: SparkSession, stream: DataFrame, spec: TableSpec,
                   reduce: Callable[[DataFrame], DataFrame], root: str) -> DataFrame:
    """Append ``reduce(batch)`` of every micro-batch to ``spec``'s table below
    ``root``; return all rows appended so far."""
    store = Warehouse(spark, f"{root}/tables", [spec])
    run_to_end(stream, lambda batch, number: store.append(spec.name, reduce(batch), number),
               f"{root}/checkpoint")
    return store.table(spec.name)


def read_stream(spark: SparkSession, path: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A Parquet dataset read as a stream of arriving files.

    ``path`` is a folder of Parquet files, or a single Parquet file, which is
    streamed as its folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
