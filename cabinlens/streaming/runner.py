"""Running a stream to the end of its available input and reading what it wrote.

Streams here run with an ``availableNow`` trigger: each start processes what
has arrived since the last committed batch and stops, and progress lives in a
checkpoint folder, so stopping and starting again resumes where it left off.
Aggregating streams publish each batch's complete result as its own folder
(``batch=<id>``); a replayed batch overwrites its own folder, and readers take
the highest finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str, query_name: str | None = None) -> None:
    """Start ``writer`` with an availableNow trigger and wait until it has caught up."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def publish_batches(path: str):
    """A foreachBatch function writing each batch's complete result under ``path/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    return write


def latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The highest finished batch folder under ``path``, or an empty table of ``schema``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path}/{max(names)}")
