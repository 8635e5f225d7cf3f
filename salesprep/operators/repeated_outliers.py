"""Iterative z-score outlier removal, run to convergence so large outliers cannot mask small ones.

Groups need different numbers of passes. Iterating over the whole table would rewrite it once
per pass, so non-skewed groups are shuffled once and run all their passes inside a task. Rows of
skewed groups are never shuffled: each of their passes is one distributed aggregation.
"""

import itertools
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.execution import cached
from salesprep.functions import moments
from salesprep.functions.columns import (
    as_name_tuple,
    column_by_name,
    number,
    quote_identifiers,
)
from salesprep.operators.joins import join_on
from salesprep.operators.outliers import ZSCORE_THRESHOLD
from salesprep.operators.skew import estimate_key_distribution

LIMITS_SCHEMA = "_crowd_id long, _limits array<struct<low: double, high: double>>"


def mark_repeated_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    threshold: float = ZSCORE_THRESHOLD,
    name: str = "removed_in_pass",
) -> DataFrame:
    """Add the one-based number of the pass that removes each row, or null for retained rows.

    Each pass removes values strictly more than ``threshold`` sample standard deviations from
    the mean of the group's remaining values. Missing values are never flagged.
    """
    key_exprs = [column_by_name(key) for key in as_name_tuple(by)] or [F.lit(True)]
    keys = [f"_key_{index}" for index in range(len(key_exprs))]
    keyed_df = df.select(
        *[expr.alias(key) for expr, key in zip(key_exprs, keys)],
        number(df, column).alias("_value"),
        F.struct(*quote_identifiers(df.columns)).alias("_row"),
    )
    distribution = estimate_key_distribution(keyed_df, keys)
    if not distribution.is_skewed:
        flagged_df = _flag_outliers_in_tasks(
            keyed_df, keys, threshold, distribution.total_chunks
        )
    else:
        non_skewed_df = join_on(keyed_df, distribution.crowded, keys, "anti")
        skewed_df = join_on(keyed_df, distribution.crowded, keys, "inner")
        flagged_df = _flag_outliers_in_tasks(
            non_skewed_df, keys, threshold, distribution.total_chunks
        ).unionByName(
            _flag_outliers_by_aggregation(skewed_df, threshold).drop(
                "_crowd_id", "_chunks"
            )
        )
    return flagged_df.select("_row.*", F.col("_pass").alias(name))


def _flag_outliers_in_tasks(
    df: DataFrame, keys: list[str], threshold: float, num_batches: int
) -> DataFrame:
    """Run all passes on chunk-sized batches of complete groups, vectorised across groups."""

    def flag_batch(table: pa.Table) -> pa.Table:
        keys_pdf = table.select(keys).to_pandas(types_mapper=pd.ArrowDtype)
        group_ids = keys_pdf.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        remaining = table["_value"].to_pandas().dropna()
        removal_pass = np.zeros(table.num_rows, dtype="int32")
        for pass_number in itertools.count(1):
            active_groups = group_ids[remaining.index]
            by_group = remaining.groupby(active_groups)
            stddev = by_group.transform("std")
            abs_deviation = (remaining - by_group.transform("mean")).abs()
            is_outlier = (stddev > 0) & (abs_deviation > threshold * stddev)
            if not is_outlier.any():
                break
            removal_pass[remaining.index[is_outlier]] = pass_number
            remaining = remaining[
                ~is_outlier & np.isin(active_groups, active_groups[is_outlier])
            ]
        return table.append_column(
            "_pass", pa.array(removal_pass, mask=removal_pass == 0)
        )

    batched_df = df.withColumn(
        "_batch", F.pmod(F.xxhash64(*quote_identifiers(keys)), F.lit(num_batches))
    )
    schema = batched_df.withColumn("_pass", F.lit(None).cast("int")).schema
    return batched_df.groupBy("_batch").applyInArrow(flag_batch, schema).drop("_batch")


def _flag_outliers_by_aggregation(df: DataFrame, threshold: float) -> DataFrame:
    """Compute inlier bounds per group and pass, then find the first pass to exclude each value."""
    spark = df.sparkSession
    value = F.col("_value")
    margin = F.nullif(moments.sample_stddev(value), F.lit(0.0)) * threshold
    low = F.avg(value) - margin
    high = F.avg(value) + margin
    bounds_exprs = [
        F.greatest(low, F.min(value)).alias("low"),
        F.least(high, F.max(value)).alias("high"),
        (~F.isnan(margin) & ((F.min(value) < low) | (F.max(value) > high))).alias(
            "shrinks"
        ),
    ]

    bounds_by_group = defaultdict(list)
    with cached(df.select("_crowd_id", value).where(value.isNotNull())) as values_df:
        remaining_df = values_df
        while True:
            new_bounds = (
                remaining_df.groupBy("_crowd_id")
                .agg(*bounds_exprs)
                .where("shrinks")
                .toArrow()
            )
            if not new_bounds.num_rows:
                break
            for group in new_bounds.to_pylist():
                bounds_by_group[group["_crowd_id"]].append(
                    (group["low"], group["high"])
                )
            active_df = values_df.join(
                F.broadcast(spark.createDataFrame(new_bounds)), "_crowd_id"
            )
            remaining_df = active_df.where("_value BETWEEN low AND high")

    bounds_df = spark.createDataFrame(list(bounds_by_group.items()), LIMITS_SCHEMA)
    passes_in_bounds = F.size(
        F.filter("_limits", lambda bounds: value.between(bounds.low, bounds.high))
    )
    is_outlier = value.isNotNull() & (passes_in_bounds < F.size("_limits"))
    return (
        df.join(F.broadcast(bounds_df), "_crowd_id", "left")
        .withColumn("_pass", F.when(is_outlier, passes_in_bounds + 1))
        .drop("_limits")
    )
