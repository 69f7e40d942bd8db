"""Reading and placing the keyed state that Structured Streaming keeps for a query."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so that it may outgrow an executor's memory."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def read_state(spark: SparkSession, checkpoint: str, schema: str, variable: str | None = None) -> DataFrame:
    """The state after the last finished micro-batch, as columns ``key`` and ``value``; empty before the first one.

    ``schema`` gives the types of both. ``variable`` names the state of a ``transformWithState``; without it the
    state is that of an aggregation.
    """
    reader = spark.read.format("statestore")
    if variable:
        reader = reader.option("stateVarName", variable)
    empty = spark.createDataFrame([], schema)
    try:
        found = reader.load(checkpoint)
    except PySparkException as error:
        if (error.getCondition() or "").startswith(("STDS_COMMITTED_BATCH_UNAVAILABLE", "STDS_OFFSET_LOG_UNAVAILABLE")):
            return empty
        raise
    key, value = F.col("key").getField(found.schema["key"].dataType.names[0]), F.col("value")
    if not variable:
        value = value.getField(found.schema["value"].dataType.names[0])
    return found.select(key.alias("key"), value.cast(empty.schema["value"].dataType).alias("value"))
