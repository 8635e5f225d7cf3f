"""Isolated Spark sessions that keep streaming settings from leaking into the caller's session."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

from salesprep.tuning import PARTITION_BYTES, PARTITIONS_SETTING, copy_session

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stream_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Clone the session and apply the given config overrides.

    Uses one shuffle partition per core unless the caller has configured a count. State store
    partitions are never coalesced or split, so Spark's default of 200 is too many for one machine
    and too few for a large cluster.
    """
    session = copy_session(
        spark, {PARTITIONS_SETTING: spark.sparkContext.defaultParallelism}
    )
    for key, value in (overrides or {}).items():
        session.conf.set(key, value)
    return session


def create_large_state_session(spark: SparkSession, table_bytes: int) -> SparkSession:
    """Create a session for a stream with roughly one state entry per row of a table of this size.

    State is kept on disk in RocksDB unless the caller has configured a state store, and partition
    size is bounded. The state store and partition count are fixed by the stream's first run.
    """
    session = create_stream_session(copy_session(spark, ROCKSDB_STATE_SETTINGS))
    min_partitions = math.ceil(table_bytes / PARTITION_BYTES)
    session.conf.set(
        PARTITIONS_SETTING,
        max(min_partitions, int(session.conf.get(PARTITIONS_SETTING))),
    )
    return session
