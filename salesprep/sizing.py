"""Task sizing and DataFrame size estimation."""

from pyspark.sql import DataFrame, SparkSession

# Spark config key that overrides the number of rows per task for a single series or join key.
CHUNK_ROWS_SETTING = "spark.salesprep.chunkRows"

MIN_CHUNK_ROWS = 1_000
MAX_CHUNK_ROWS = 2_000_000
CHUNKS_PER_CORE = 8
# Sampling this many rows per chunk estimates its size with a relative error of about 1/8.
SAMPLES_PER_CHUNK = 64

# Typical on-disk input size for one task.
TASK_BYTES = 64 * 1024 * 1024


def get_configured_chunk_rows(spark: SparkSession) -> int | None:
    """Return the chunk size from the session config, or None if it is not set."""
    setting = spark.conf.get(CHUNK_ROWS_SETTING, None)
    if setting is None:
        return None
    if int(setting) < 1:
        raise ValueError(f"{CHUNK_ROWS_SETTING} must be at least 1, not {setting}")
    return int(setting)


def chunk_rows(spark: SparkSession, total_rows: int, at_least: int = 0) -> int:
    """Return the rows per chunk, sized to use every core and to sort within one task's memory."""
    rows_per_chunk = total_rows // (
        CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    clamped_rows = max(min(rows_per_chunk, MAX_CHUNK_ROWS), MIN_CHUNK_ROWS, at_least)
    return get_configured_chunk_rows(spark) or clamped_rows


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate the optimizer uses for broadcast joins, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_row_count(df: DataFrame) -> int | None:
    """Estimate the row count from the input file size, assuming one byte per value.

    Returns None unless the plan is a file scan with only filters and projections.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return None
    return int(plan.stats().sizeInBytes()) // plan.output().size()
