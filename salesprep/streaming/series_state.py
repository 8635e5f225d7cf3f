"""Streaming jobs that maintain per-series state across micro-batches.

A stateful group function would send all of a series' new rows to one Python task. Instead, these
jobs run the batch operators, which distribute long series across tasks, on each micro-batch and
persist their state in a table. This also keeps features consistent between training and serving.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.operators.filling import fill_forward
from salesprep.operators.joins import join_on
from salesprep.operators.ordering import last_rows
from salesprep.operators.series import Series
from salesprep.operators.series_features import SeriesFeature, add_series_features
from salesprep.storage.outputs import Output, materialize, read_parquet_paths, union_all
from salesprep.storage.versioned import ChangeLog
from salesprep.streaming.feeds import ArrivalFeed
from salesprep.streaming.sinks import append_batch, for_each_batch, read_batches


def forward_fill_stream(
    feed: ArrivalFeed, series: Series, column: str, output: Output
) -> DataFrame:
    """Forward-fill nulls per series, append the rows to ``filled``, and return that table.

    ``series`` is ordered by arrival. ``was_filled`` flags the nulls that were filled, and the
    ``last_values`` table persists state across batches and restarts. A row timestamped before
    its series' current state is ordered by that timestamp: it is filled from the stored rows
    that precede it and does not update the state.
    """
    keys = series.keys
    sort_key = series.sort_key()
    is_not_null = F.isnotnull(column)
    state_columns = [*series.columns, column]
    last_values = ChangeLog(
        output.subfolder("last_values"), feed.rows.select(*state_columns).schema, keys
    )
    schema = feed.rows.withColumn("was_filled", F.lit(True)).schema

    def get_prior_values(batch_df: DataFrame) -> DataFrame:
        first_nulls_df = (
            batch_df.filter(~is_not_null)
            .groupBy(*keys)
            .agg(F.min(sort_key).alias("_first_gap"))
        )
        state_df = materialize(
            join_on(last_values.read(), first_nulls_df, keys, "inner")
        )
        late_keys_df = state_df.filter(sort_key > F.col("_first_gap")).select(*keys)
        if late_keys_df.isEmpty():
            return state_df.select(*state_columns)
        history_df = read_batches(output, "filled", schema).filter(
            is_not_null & ~F.col("was_filled")
        )
        return union_all(
            [state_df, join_on(history_df, late_keys_df, keys, "semi")]
        ).select(*state_columns)

    def fill_batch(batch_df: DataFrame) -> DataFrame:
        flagged_df = batch_df.withColumn("_gap", ~is_not_null)
        if last_values.versions():
            flagged_df = union_all([flagged_df, get_prior_values(batch_df)])
        filled_df = fill_forward(flagged_df, series, [column]).filter(
            "_gap IS NOT NULL"
        )
        return filled_df.withColumn("was_filled", F.col("_gap") & is_not_null).drop(
            "_gap"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write rows before state: if the job fails in between, the replay still sees the old state.
        append_batch(output, "filled", batch_id, lambda: fill_batch(batch_df))
        latest_df = last_rows(
            batch_df.filter(is_not_null).select(*state_columns), series, 1
        )
        state_df = join_on(last_values.read(), latest_df.select(*keys), keys, "semi")
        last_values.upsert(
            batch_id, last_rows(state_df.unionByName(latest_df), series, 1)
        )

    for_each_batch(feed.stream(), output, process_batch, feed=feed)
    return read_batches(output, "filled", schema)


def maintain_latest_features(
    stream_df: DataFrame,
    series: Series,
    features: Sequence[SeriesFeature],
    output: Output,
) -> DataFrame:
    """Upsert each series' latest row and features into ``latest_features`` and return the table.

    Each stored row also buffers the ``recent`` rows that the features need. A late row is either
    merged into that buffer or too old to affect the result, so rows may arrive in any order.
    """
    window_size = 1 + max(feature.reach[0] for feature in features)
    tail_series = Series(series.keys, series.order, short=True)

    def compute_latest_features(df: DataFrame) -> DataFrame:
        features_df = add_series_features(
            last_rows(df, series, window_size), tail_series, *features
        )
        latest_row = F.max_by(F.struct(*features_df.columns), series.sort_key()).alias(
            "last"
        )
        recent_rows = F.collect_list(F.struct(*stream_df.columns)).alias("recent")
        return (
            features_df.groupBy(*series.keys)
            .agg(latest_row, recent_rows)
            .select("last.*", "recent")
        )

    schema = compute_latest_features(
        read_parquet_paths(output.spark, [], stream_df.schema)
    ).schema
    table = ChangeLog(output.subfolder("latest_features"), schema, series.keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys_df = batch_df.select(*series.keys).distinct()
        buffered_df = join_on(table.read(), batch_keys_df, series.keys, "semi").select(
            F.inline("recent")
        )
        table.upsert(
            batch_id, compute_latest_features(batch_df.unionByName(buffered_df))
        )

    for_each_batch(stream_df, output, process_batch)
    return table.read().drop("recent")
