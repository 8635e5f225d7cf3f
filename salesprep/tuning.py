"""Spark settings that scale task count, rather than task size, with the input.

Spark sizes tasks by compressed bytes. A sales row compresses to under ten bytes, so by default
one task would sort or aggregate more than ten million rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from salesprep.sources.catalog import Table
from salesprep.storage.folders import Folder

Job = Callable[..., DataFrame]

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# On-disk bytes of the largest input per initial shuffle partition.
PARTITION_BYTES = 4 * 1024 * 1024

# Upper bounds: lower values configured on the session are preserved.
BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024,
}
# Applied only where the session has no explicit value.
DEFAULT_SETTINGS = {
    # Keep one writer open per output partition to avoid a sort in partitioned writes.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # The JVM won't JIT-compile larger methods. With this limit, Spark generates several small ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def with_tuned_session(*tables: Table) -> Callable[[Job], Job]:
    """Run a job in a session tuned for ``tables`` and bind its result to the caller's session."""

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(
            spark: SparkSession, source: str, *args: object, **kwargs: object
        ) -> DataFrame:
            result_df = job(
                create_tuned_session(spark, source, tables), source, *args, **kwargs
            )
            dataset_class = spark.sparkContext._jvm.org.apache.spark.sql.classic.Dataset
            plan = result_df._jdf.logicalPlan()
            return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)

        return wrapper

    return decorator


def create_tuned_session(
    spark: SparkSession, source: str, tables: Sequence[Table]
) -> SparkSession:
    """Clone the session with scan and shuffle parallelism scaled to the input table sizes."""
    session = copy_session(spark, DEFAULT_SETTINGS)
    folder = Folder(spark, source)
    parse_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    for key, limit in BYTE_LIMITS.items():
        session.conf.set(key, min(limit, parse_bytes(session.conf.get(key))))
    file_names = [
        name for table in tables for name in (f"{table.name}.parquet", table.file_name)
    ]
    min_partitions = math.ceil(
        max(map(folder.size_of, file_names), default=0) / PARTITION_BYTES
    )
    if min_partitions > int(session.conf.get(PARTITIONS_SETTING)):
        session.conf.set(PARTITIONS_SETTING, min_partitions)
    if min_partitions > int(
        session.conf.get(INITIAL_PARTITIONS_SETTING, None) or min_partitions
    ):
        session.conf.set(INITIAL_PARTITIONS_SETTING, min_partitions)
    return session


def copy_session(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> SparkSession:
    """Clone the session, applying ``defaults`` to any settings that are not explicitly set."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in defaults.items():
        if session.conf.get(key, None) is None:
            session.conf.set(key, value)
    return session
