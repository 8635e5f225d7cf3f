"""Statistics fitted on one DataFrame and applied to the same or a different DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import quote_identifiers
from salesprep.functions.literals import parse_literal, to_text
from salesprep.operators.joins import join_on
from salesprep.storage.outputs import materialize, union_all

FITTED_COLUMN = "_fitted"


@dataclass(frozen=True)
class FittedStatistics:
    """A table of statistics with one row per ``by`` group, or a single row if ungrouped.

    Statistics are aggregated and joined back rather than computed over a window, so a heavily
    skewed group costs no more than many small ones. They are computed once, on first use.
    ``stored`` indicates that the table is already backed by files.
    """

    table: DataFrame
    by: Sequence[str] = ()
    stored: bool = False

    @property
    def statistics(self) -> list[str]:
        """The names of the statistic columns."""
        return [name for name in self.table.columns if name not in self.by]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``FITTED_COLUMN`` struct read by ``fitted_statistic``; null for unseen groups."""
        if not self.by:
            return df.withColumn(FITTED_COLUMN, self._constant)
        if self._slot in df.columns:
            return df.withColumnRenamed(self._slot, FITTED_COLUMN)
        return join_on(df, self._per_group, self.by)

    @property
    def _slot(self) -> str:
        return f"{FITTED_COLUMN}_{id(self)}"

    @cached_property
    def _constant(self) -> Column:
        """The ungrouped statistics as a struct literal, which avoids a join or shuffle."""
        struct_df = self._packed(self.table)
        (serialized,) = struct_df.select(to_text(F.col(FITTED_COLUMN))).first()
        return parse_literal(serialized, struct_df.schema[FITTED_COLUMN].dataType)

    @cached_property
    def _per_group(self) -> DataFrame:
        """The statistics, materialized so Spark can use their real size to decide on a broadcast.

        Spark estimates an aggregate at close to its input size, so it would otherwise shuffle
        the large side of the join before discovering that a broadcast was possible.
        """
        return self._packed(self.table if self.stored else materialize(self.table))

    def _packed(self, df: DataFrame) -> DataFrame:
        stats_struct = F.struct(*quote_identifiers(self.statistics)).alias(
            FITTED_COLUMN
        )
        return df.select(*quote_identifiers(self.by), stats_struct)


def preload_statistics(df: DataFrame, *fitted: FittedStatistics) -> DataFrame:
    """Preload statistics with the same grouping keys in one join, for one later ``attach`` each.

    Consecutive joins on the same keys share a shuffle. To preserve that partitioning, adaptive
    query execution would leave a skewed key in one task, whereas it splits it for a single join.
    """
    by = tuple(fitted[0].by)
    if any(tuple(stats.by) != by for stats in fitted):
        raise ValueError(
            "statistics that are preloaded together must have the same groups"
        )
    if not by:
        return df
    combined_df = union_all(
        [
            stats._per_group.withColumnRenamed(FITTED_COLUMN, stats._slot)
            for stats in fitted
        ]
    )
    agg_exprs = [
        F.first(stats._slot, ignorenulls=True).alias(stats._slot) for stats in fitted
    ]
    return join_on(df, combined_df.groupBy(*quote_identifiers(by)).agg(*agg_exprs), by)


def fitted_statistic(name: str) -> Column:
    """Return the named statistic from the struct added by ``FittedStatistics.attach``."""
    return F.col(FITTED_COLUMN)[name]
