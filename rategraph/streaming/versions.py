"""What finished micro-batches have written: one committed folder per micro-batch.

A stream writes micro-batch N under ``batch_id=N/run=X``. A run that was interrupted leaves a folder without
Spark's ``_SUCCESS`` marker, and a micro-batch that is replayed after a restart writes another run. Readers
take one committed run per micro-batch, so that half-written and repeated runs do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def committed_runs(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of one committed run for each micro-batch under ``root``, found by listing folders."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id=*/run=*/_SUCCESS")
    files = marker.getFileSystem(spark._jsc.hadoopConfiguration())
    runs: dict[int, str] = {}
    for found in files.globStatus(marker) or []:
        run = found.getPath().getParent()
        batch_id = int(run.getParent().getName().split("=")[1])
        runs[batch_id] = min(run.toString(), runs.get(batch_id, run.toString()))
    return runs


def read_runs(spark: SparkSession, root: str, schema: str, after: int = -1, upto: int | None = None) -> DataFrame:
    """The rows of the micro-batches after ``after`` and up to ``upto``; an empty frame if there are none."""
    runs = committed_runs(spark, root)
    paths = [path for batch_id, path in sorted(runs.items()) if batch_id > after and (upto is None or batch_id <= upto)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int) -> DataFrame:
    """A stored Parquet table as a file stream, whether the table is one file or a folder of files."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if files.getFileStatus(where).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", where.getName()).parquet(where.getParent().toString())

