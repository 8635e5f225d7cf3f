"""Detection of skewed keys, which have too many rows for a single task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep import sizing
from salesprep.execution import cached
from salesprep.functions.columns import quote_identifiers
from salesprep.storage.outputs import materialize, union_all

# Upper limit on the keys that are collected and broadcast, regardless of table size.
MAX_SKEWED_KEYS = 100_000
# Up to this many matches per row, a task's output scales with its input, which Spark balances.
MAX_JOIN_FANOUT = 16
# A key that produces fewer row pairs than this is not worth a separate join.
MIN_EXPLODING_PAIRS = 20_000


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a table's rows over its keys, measured in task-sized chunks.

    ``crowded`` lists the skewed keys, those with more than one chunk, each with a unique
    ``_crowd_id`` and its number of ``_chunks``. It is bounded by ``MAX_SKEWED_KEYS`` and has a
    broadcast hint.
    """

    total_chunks: int
    crowded: DataFrame
    is_skewed: bool


def estimate_key_distribution(df: DataFrame, keys: Sequence[str]) -> KeyDistribution:
    """Estimate the number of chunks per key from a sample of the key columns."""
    spark, total_rows = df.sparkSession, df.count()
    chunk_rows = max(
        sizing.chunk_rows(spark, total_rows), math.ceil(total_rows / MAX_SKEWED_KEYS)
    )
    rate = min(1.0, sizing.SAMPLES_PER_CHUNK / chunk_rows)
    skewed_df = (
        df.select(*quote_identifiers(keys))
        .sample(rate, seed=0)
        .groupBy(*quote_identifiers(keys))
        .agg(F.ceil(F.count("*") / (rate * chunk_rows)).alias("_chunks"))
        .filter("_chunks > 1")
        .withColumn("_crowd_id", F.monotonically_increasing_id())
    )
    # Collect to the driver so that every plan that uses the list sees the same keys.
    arrow_table = skewed_df.toArrow()
    broadcast_df = F.broadcast(spark.createDataFrame(arrow_table, skewed_df.schema))
    return KeyDistribution(
        max(1, math.ceil(total_rows / chunk_rows)),
        broadcast_df,
        arrow_table.num_rows > 0,
    )


def find_exploding_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the join keys that produce too many row pairs for one task, or None if none do.

    Each key has a ``_crowd_id``, and the ``_left_parts`` and ``_right_parts`` bucket counts that
    split its pairs into chunks. The chunk size grows so that at most ``MAX_SKEWED_KEYS`` keys
    qualify. The left table is read only if some key has more than ``MAX_JOIN_FANOUT`` rows on
    the right.
    """
    key = F.struct(*quote_identifiers(keys)).alias("key")
    right_counts_df = right.groupBy(*quote_identifiers(keys)).agg(
        F.count("*").alias("_right")
    )
    high_fanout_df = right_counts_df.filter(F.col("_right") > MAX_JOIN_FANOUT).select(
        key, "_right"
    )
    if not high_fanout_df.take(1):
        return None
    left_keys_df = left.select(key, F.lit(1).alias("_left"))
    with cached(high_fanout_df):
        counts_df = materialize(
            union_all(
                [left_keys_df.join(high_fanout_df, "key", "semi"), high_fanout_df]
            )
            .groupBy("key")
            .agg(
                F.expr("greatest(count(_left), 1D) AS _left"),
                F.max("_right").alias("_right"),
            )
        )
    total_pairs = int(counts_df.selectExpr("sum(_left * _right)").first()[0])
    chunk_rows = max(
        sizing.chunk_rows(left.sparkSession, total_pairs), total_pairs / MAX_SKEWED_KEYS
    )
    min_pairs = (
        sizing.get_configured_chunk_rows(left.sparkSession) or MIN_EXPLODING_PAIRS
    )
    skewed_df = (
        counts_df.withColumn("_tiles", F.expr(f"ceil(_left * _right / {chunk_rows})"))
        .filter(f"_tiles > 1 AND _left * _right > {min_pairs}")
        .withColumn(
            "_left_parts", F.expr("least(ceil(sqrt(_tiles * _left / _right)), _tiles)")
        )
        .selectExpr(
            "key.*", "_left_parts", "ceil(_tiles / _left_parts) AS _right_parts"
        )
    )
    indexed_df = skewed_df.withColumn("_crowd_id", F.monotonically_increasing_id())
    return None if skewed_df.isEmpty() else materialize(indexed_df)
