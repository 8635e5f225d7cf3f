"""Deterministic, bounded-size sampling for model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_CLASSES = 256
SAMPLE_HASH_COLUMN = "_draw"
SAMPLE_HASH_RANGE = 1 << 48


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows by hashing ``id``, or all columns if it is null."""
    hashed_df = _with_sample_hash(df)
    id_count = hashed_df.agg(F.approx_count_distinct(SAMPLE_HASH_COLUMN)).first()[0]
    candidates_df = hashed_df.filter(
        F.col(SAMPLE_HASH_COLUMN) < _estimate_hash_cutoff(id_count, limit)
    ).distinct()
    return (
        candidates_df.orderBy(SAMPLE_HASH_COLUMN, F.xxhash64(*df.columns))
        .limit(limit)
        .drop(SAMPLE_HASH_COLUMN)
    )


def bounded_sample_by_label(df: DataFrame, limit: int) -> tuple[DataFrame, list]:
    """Sample up to ``limit`` distinct rows per non-null ``label``.

    Returns the stratified sample, with a 1-based ``rank`` within each label, and the list of
    labels. Raises ``ValueError`` if there are more than ``MAX_CLASSES`` labels.
    """
    hashed_df = _with_sample_hash(df.filter(F.isnotnull("label")))
    label_counts = (
        hashed_df.groupBy("label")
        .agg(F.approx_count_distinct(SAMPLE_HASH_COLUMN))
        .take(MAX_CLASSES + 1)
    )
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    cutoffs = [
        F.when(F.col("label") == label, _estimate_hash_cutoff(count, limit))
        for label, count in label_counts
    ]
    candidates_df = hashed_df.filter(
        F.col(SAMPLE_HASH_COLUMN) < F.coalesce(*cutoffs, F.lit(0))
    ).distinct()
    window = Window.partitionBy("label").orderBy(
        SAMPLE_HASH_COLUMN, F.xxhash64(*df.columns)
    )
    ranked_df = candidates_df.withColumn("rank", F.row_number().over(window)).drop(
        SAMPLE_HASH_COLUMN
    )
    return ranked_df.filter(F.col("rank") <= limit), [
        label for label, _ in label_counts
    ]


def _with_sample_hash(df: DataFrame) -> DataFrame:
    """Add the sampling hash column.

    Uses a union of two branches so that counting hashes reads other columns only for null ids.
    """

    def hash_columns(*columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(SAMPLE_HASH_RANGE))

    non_null_id_df = df.filter("id IS NOT NULL").withColumn(
        SAMPLE_HASH_COLUMN, hash_columns("id")
    )
    return non_null_id_df.union(
        df.filter("id IS NULL").withColumn(
            SAMPLE_HASH_COLUMN, hash_columns(*df.columns)
        )
    )


def _estimate_hash_cutoff(id_count: int, limit: int) -> int:
    """Estimate a hash cutoff that selects somewhat more than ``limit`` ids, to bound the shuffle."""
    if limit < 1:
        raise ValueError(f"a sample needs at least one row, not {limit}")
    return int(SAMPLE_HASH_RANGE * min(1.0, (1.25 * limit + 50) / max(id_count, 1)))
