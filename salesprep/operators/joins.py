"""Null-safe, skew-aware joins that add suffixes to overlapping column names.

Spark picks the join strategy: it broadcasts a side only below its size threshold, and adaptive
query execution splits skewed partitions. However, it detects skew from one side's input size,
while the cost per key is left rows times right rows. ``join_tables`` therefore detects keys that
cause a row explosion and handles them separately with a fragment-and-replicate join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import (
    as_name_tuple,
    nan_to_null,
    nan_as_null,
    quote_identifier,
    quote_identifiers,
    require_columns,
)
from salesprep.operators.skew import find_exploding_keys

SALT_COLUMN = "_salt"
# Default left and right suffixes for overlapping column names.
SUFFIXES = ("_x", "_y")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = True,
) -> DataFrame:
    """Equi-join on columns of the same name, keeping the left side's join keys.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. This plain join is intended for a right
    side with one row per key, such as a table of fitted statistics.
    """
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if match_nulls else "="
    condition = [
        F.expr(f"{quote_identifier(key)} {equality_op} {alias}")
        for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class Join(NamedTuple):
    """Join result: the output ``rows``, with ``explodes`` set if any key causes a row explosion."""

    rows: DataFrame
    explodes: bool


def join_tables(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    suffixes: tuple[str, str] = SUFFIXES,
    match_nulls: bool = True,
) -> DataFrame:
    """Left or inner join two business tables. Duplicate keys multiply rows.

    Null keys match each other unless ``match_nulls`` is false. Overlapping non-key columns
    get the left and right suffixes. The right table's keys are counted first, so pass the
    smaller table as ``right``.
    """
    return plan_join(left, right, keys, how, suffixes, match_nulls).rows


def plan_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    suffixes: tuple[str, str] = SUFFIXES,
    match_nulls: bool = True,
) -> Join:
    """Join as in ``join_tables``, and also report whether any key causes a row explosion."""
    keys = _validate_join_keys(left, right, keys, how)
    left, right = with_suffixes(
        nan_to_null(left, keys), nan_to_null(right, keys), keys, suffixes
    )
    if not match_nulls:
        right = right.dropna(subset=quote_identifiers(keys))
    is_batch = not (left.isStreaming or right.isStreaming)
    skewed_keys_df = find_exploding_keys(left, right, keys) if is_batch else None
    if skewed_keys_df is None:
        return Join(join_on(left, right, keys, how, match_nulls), False)
    non_skewed_dfs = [
        join_on(df, F.broadcast(skewed_keys_df), keys, "anti") for df in (left, right)
    ]
    skew_joined_df = _fragment_replicate_join(left, right, keys, skewed_keys_df)
    return Join(
        join_on(*non_skewed_dfs, keys, how, match_nulls).unionByName(skew_joined_df),
        True,
    )


def with_suffixes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = SUFFIXES,
) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames with suffixes added to overlapping non-key columns."""
    overlapping = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in overlapping}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in overlapping}),
    )


def salt_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    skewed_keys_df: DataFrame,
    salt_column: str = SALT_COLUMN,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column as an extra join key, spreading each skewed key over ``_chunks`` buckets.

    Each ``skewed_df`` row is hashed to one salt; ``other_df`` rows are replicated for every salt.
    """
    salt_counts_df = skewed_keys_df.select(*quote_identifiers(keys), "_chunks")
    num_salts = F.coalesce("_chunks", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*quote_identifiers(skewed_df.columns)), num_salts)
    salted_df = join_on(skewed_df, F.broadcast(salt_counts_df), keys).withColumn(
        salt_column, row_salt
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_df = join_on(other_df, F.broadcast(salt_counts_df), keys).withColumn(
        salt_column, all_salts
    )
    return salted_df.drop("_chunks"), replicated_df.drop("_chunks")


def _fragment_replicate_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], skewed_keys_df: DataFrame
) -> DataFrame:
    """Join skewed keys by fragmenting each side and replicating it across the other's fragments.

    The partition count is fixed, as Spark would otherwise coalesce or broadcast these small inputs.
    """
    num_partitions = skewed_keys_df.selectExpr(
        "sum(_left_parts * _right_parts)"
    ).first()[0]

    def fragment_and_replicate(
        df: DataFrame, fragment_column: str, replica_column: str
    ) -> DataFrame:
        partition_key = F.array("_crowd_id", "_left_part", "_right_part").alias("_tile")
        return (
            join_on(df, F.broadcast(skewed_keys_df), keys, "inner")
            .withColumn(
                fragment_column,
                F.pmod(
                    F.xxhash64(*quote_identifiers(df.columns)),
                    F.col(f"{fragment_column}s"),
                ),
            )
            .withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_column}s") - 1)),
            )
            .select(*quote_identifiers(df.columns), partition_key)
            .repartition(num_partitions, "_tile")
        )

    right_fragments_df = (
        fragment_and_replicate(right, "_right_part", "_left_part")
        .drop(*keys)
        .hint("merge")
    )
    return (
        fragment_and_replicate(left, "_left_part", "_right_part")
        .join(right_fragments_df, "_tile")
        .drop("_tile")
    )


def audit_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Return a one-row summary of unmatched rows, fan-out and null-key matches for ``join_tables``.

    Only per-key row counts are compared, so the audit is cheap even if the join would explode.
    """
    keys = _validate_join_keys(left, right, keys, how)

    def select_tagged_keys(df: DataFrame, is_left: bool) -> DataFrame:
        key_exprs = [nan_as_null(df, key).alias(key) for key in keys]
        return df.select(*key_exprs, F.lit(is_left).alias("_is_left"))

    has_null_key = " OR ".join(f"{quote_identifier(key)} IS NULL" for key in keys)
    metrics = {
        "left_rows": "_left",
        "unmatched_rows": "if(_right = 0, _left, 0)",
        "multiplied_rows": "if(_right > 1, _left, 0)",
        "null_key_rows": f"if(_right > 0 AND ({has_null_key}), _left, 0)",
        "unused_right_rows": "if(_left = 0, _right, 0)",
        "result_rows": (
            "_left * greatest(_right, 1)" if how == "left" else "_left * _right"
        ),
    }
    return (
        select_tagged_keys(left, True)
        .unionByName(select_tagged_keys(right, False))
        .groupBy(*quote_identifiers(keys))
        .agg(
            F.expr("count_if(_is_left) AS _left"),
            F.expr("count_if(NOT _is_left) AS _right"),
        )
        .selectExpr(
            *[f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items()]
        )
    )


def _validate_join_keys(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str
) -> tuple[str, ...]:
    if how not in ("left", "inner"):
        raise ValueError(f"unknown join type {how!r}: choose left or inner")
    keys = as_name_tuple(keys)
    if not keys:
        raise ValueError("a join needs at least one key")
    require_columns(left, keys, "the left table")
    require_columns(right, keys, "the right table")
    return keys
