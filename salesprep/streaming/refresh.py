"""Incrementally refresh stored series features for new and late-arriving rows."""

import math
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.operators.joins import join_on
from salesprep.operators.ordering import last_rows
from salesprep.operators.series import Series
from salesprep.operators.series_features import SeriesFeature, add_series_features
from salesprep.storage.folders import Folder
from salesprep.storage.outputs import materialize
from salesprep.storage.versioned import VersionedTable, by_month

# Estimated series density. Affects which partitions are scanned first for lookback, not the result.
TYPICAL_ROWS_PER_MONTH = 15


class FeatureTable:
    """A persisted table of rows with backward-looking features, partitioned by month.

    The first order column of ``series`` must be a date, and ``row_id`` is the primary key.
    """

    def __init__(
        self,
        folder: Folder,
        template_df: DataFrame,
        series: Series,
        features: Sequence[SeriesFeature],
    ) -> None:
        if any(feature.reach[1] for feature in features):
            raise ValueError("features that look ahead cannot be refreshed")
        self.inputs = template_df.columns
        self.series = series
        self.features = features
        schema_df = add_series_features(
            template_df, Series(series.keys, series.order, short=True), *features
        )
        self.table = VersionedTable(folder, schema_df.schema, by_month(series.order[0]))

    def read(self) -> DataFrame:
        """Read the table as of the latest batch."""
        return self.table.read()

    def add_batch(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert a batch of rows with their features. No-op if the batch is already committed.

        Each series in the batch is recomputed only from its earliest new row onward, using the
        preceding rows that the window frames need as lookback.
        """
        if self.table.has(batch_id):
            return
        if not self.table.versions():
            self.table.replace(
                batch_id, add_series_features(batch_df, self.series, *self.features)
            )
            return
        recomputed_df = add_series_features(
            self._affected(batch_df), self.series, *self.features
        )
        self.table.upsert(
            batch_id, recomputed_df.filter("_changes").drop("_changes"), ["row_id"]
        )

    def _affected(self, batch_df: DataFrame) -> DataFrame:
        """Return new rows and subsequent stored rows, flagged ``_changes``, plus lookback rows.

        For most series, the few months before the batch contain enough lookback rows. Only
        sparse and new series are looked up in the older partitions.
        """
        keys = self.series.keys
        sort_key = self.series.sort_key()
        lookback = max(feature.reach[0] for feature in self.features)
        old_months, recent_months = self._divide_history(batch_df, lookback)
        first_new_df = batch_df.groupBy(*keys).agg(F.min(sort_key).alias("_first_new"))
        recent_df = join_on(
            self.table.read(recent_months), first_new_df, keys, "inner"
        ).select(*self.inputs, (sort_key >= F.col("_first_new")).alias("_changes"))
        affected_df = materialize(
            last_rows(recent_df.filter("NOT _changes"), self.series, lookback)
            .unionByName(recent_df.filter("_changes"))
            .unionByName(batch_df.withColumn("_changes", F.lit(True)))
        )
        if not old_months:
            return affected_df

        lookback_counts_df = affected_df.groupBy(*keys).agg(
            F.expr("count_if(NOT _changes) AS _context")
        )
        sparse_keys_df = materialize(
            lookback_counts_df.filter(F.col("_context") < lookback).select(*keys)
        )
        older_df = join_on(
            self.table.read(old_months).select(*self.inputs),
            sparse_keys_df,
            keys,
            "semi",
        )
        extra_lookback_df = materialize(last_rows(older_df, self.series, lookback))
        return affected_df.unionByName(
            extra_lookback_df.withColumn("_changes", F.lit(False))
        )

    def _divide_history(
        self, batch_df: DataFrame, lookback: int
    ) -> tuple[list[int], list[int]]:
        """Split month partitions into (old, recent); old is empty unless pruning is worthwhile."""
        months = self.table.partitions()
        batch_months = self.table.partitions_of(batch_df)
        cutoff = bisect_left(months, min(batch_months, default=0)) - math.ceil(
            lookback / TYPICAL_ROWS_PER_MONTH
        )
        return (
            (months[:cutoff], months[cutoff:])
            if cutoff > 2 * len(batch_months)
            else ([], months)
        )
