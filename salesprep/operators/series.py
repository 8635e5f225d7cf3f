"""Ordered series, and splitting of series too long for one task into chunks.

A window partitioned by the series keys sends each series to one task. That suits typical short
series but causes severe skew for a web shop, a null key or a whole table read as one series.
``Series.chunked`` therefore samples the table, sorts the sample and uses every n-th sampled row
of a series as a chunk boundary. Short series have too few sampled rows to get a boundary and
are not split; if no series is split, the plan is a plain window.

Window frames that cross a boundary need no second pass, because adjacent chunks overlap. The
sample is a subset of the table, so at least ``back`` rows lie between a boundary and the sampled
row ``back`` positions before it. Each boundary has three markers, and the number of markers at
or before a row determines which chunks the row is assigned to::

    ... chunk 0 ......|..................|..................|...... chunk 1 ...
               boundary - back        boundary       boundary + ahead
    marker count: 0   | 1, copied to 1   | 2, copied to 0   | 3

The sample affects only how the work is partitioned. Results never depend on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from salesprep import sizing
from salesprep.functions.columns import (
    as_name_tuple,
    with_pushdown_barrier,
    quote_identifier,
    quote_identifiers,
    require_columns,
)
from salesprep.functions.literals import parse_literal, to_text
from salesprep.operators.joins import join_on

CHUNK_COLUMN = "_chunk"
OVERLAP_COLUMN = "_borrowed"

# Upper limits, regardless of table size. The first bounds the collected boundaries and every
# broadcast per-chunk summary; the second bounds the sample that is sorted.
MAX_CHUNKS = 65_536
MAX_SAMPLE_ROWS = 20_000_000
# Each task sorts a range of the sample that yields about this many boundaries.
BOUNDARIES_PER_TASK = 512
# Boundaries based on an estimated row count are kept if the chunk size is within this factor
# of the target size.
ESTIMATE_ERROR_FACTOR = 3

# Minimum number of rows in a chunk per overlap row, and per sampled row.
ROWS_PER_OVERLAP_ROW = 10
ROWS_PER_SAMPLED_ROW = 10

# Map a row's marker count to its primary chunk, and to the chunks around the nearest boundary.
PRIMARY_CHUNK_SQL = "(_passed + 1) DIV 3"
ADJACENT_CHUNKS_SQL = "array(_passed DIV 3, _passed DIV 3 + 1)"


@dataclass(frozen=True)
class Series:
    """The partition keys and sort order that define a series.

    Rows with equal ``keys`` form one series, with null treated as a regular key value. Without
    keys the whole table is one series. ``order`` sorts ascending with nulls last and must be
    unique within a series, so end it with a row id. ``short`` skips detection of long series;
    set it only where series length is bounded by construction, as with one row per calendar day.
    """

    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    short: bool = field(default=False, kw_only=True)

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", as_name_tuple(self.keys))
        object.__setattr__(self, "order", as_name_tuple(self.order))
        if not self.order:
            raise ValueError(
                "a series needs at least one order column: tables have no row order"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The key and order columns."""
        return tuple(dict.fromkeys((*self.keys, *self.order)))

    def sort_key(self) -> Column:
        """Return a struct that sorts by the keys, then by the order columns with nulls last."""
        parts = quote_identifiers(self.keys)
        for name in self.order:
            parts += [f"{quote_identifier(name)} IS NULL", quote_identifier(name)]
        fields = ", ".join(f"{part} AS f{index}" for index, part in enumerate(parts))
        return F.expr(f"struct({fields})")

    def window(self, *extra_keys: str, reverse: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by the series keys and any ``extra_keys``."""
        direction = F.desc_nulls_first if reverse else F.asc_nulls_last
        return Window.partitionBy(
            *quote_identifiers([*self.keys, *extra_keys])
        ).orderBy(*[direction(quote_identifier(name)) for name in self.order])

    def chunked(self, df: DataFrame, back: int = 0, ahead: int = 0) -> ChunkedSeries:
        """Compute chunk boundaries for the long series in ``df`` with a column-pruned scan.

        The table is also counted, unless the estimate from its file sizes proves close enough.

        ``back`` and ``ahead`` are the numbers of preceding and following rows in a window frame.
        Operators call this internally; pass them the result to share one scan between them.
        The result is valid for any table, except that with ``back`` or ``ahead`` the table must
        still contain every row of ``df``, because the markers depend on those rows.
        """
        require_columns(df, self.columns)
        if self.short:
            return ChunkedSeries(self.keys, self.order)
        plan_for = partial(_plan_sample, df.sparkSession, back + ahead)
        estimated_rows = sizing.estimate_row_count(df) or 0
        if estimated_rows > (initial_plan := plan_for(estimated_rows)).chunk_rows:
            chunked, total = self._cut(df, initial_plan, back, ahead)
            if (
                chunked
                and 1 / ESTIMATE_ERROR_FACTOR
                <= plan_for(total).chunk_rows / initial_plan.chunk_rows
                <= ESTIMATE_ERROR_FACTOR
            ):
                return chunked
        total = df.count()
        if total <= plan_for(total).chunk_rows:
            return ChunkedSeries(self.keys, self.order)
        return self._cut(df, plan_for(total), back, ahead)[0]

    def _cut(
        self, df: DataFrame, plan: _SamplePlan, back: int, ahead: int
    ) -> tuple[ChunkedSeries | None, int]:
        """Return the chunked series (None if too many boundaries) and an estimated row count."""
        sample_df = df.select(*quote_identifiers(self.columns)).sample(
            plan.rate, seed=0
        )
        ranked_df = self._with_places(sample_df, plan.sorting_tasks, back, ahead)
        is_boundary = F.expr(
            f"(place - 1) % {plan.stride} = 0 AND place > 1 AND marks[2] IS NOT NULL"
        )
        sorted_markers = F.sort_array(
            F.flatten(F.collect_list(F.when(is_boundary, F.col("marks"))))
        )
        boundaries_expr = F.struct(
            F.transform(sorted_markers, to_text),
            F.collect_set(F.when(is_boundary, F.col("_series"))),
        )
        boundaries, sample_count = ranked_df.agg(
            F.when(F.count_if(is_boundary) <= MAX_CHUNKS, boundaries_expr),
            F.zeroifnull(F.sum("_copies")),
        ).first()
        markers_type = ranked_df.schema["marks"].dataType
        overlap = (back, ahead)
        chunked = boundaries and ChunkedSeries(
            self.keys, self.order, boundaries[0], markers_type, boundaries[1], overlap
        )
        return chunked, round(sample_count / plan.rate)

    def _with_places(
        self, sample_df: DataFrame, num_partitions: int, back: int, ahead: int
    ) -> DataFrame:
        """Deduplicate the sample and return each row's ``place``, ``marks`` and ``_series`` hash.

        ``place`` is the row number within the series. A large sample is range-partitioned for
        sorting, and row numbers restart in each partition.
        """
        key = self.sort_key()
        window = self.window("_series", "_range")
        sample_df = sample_df.withColumn(
            "_series", with_pushdown_barrier(_hash_series_keys(self.keys))
        )
        df = sample_df if num_partitions > 1 else sample_df.repartition("_series")
        df = df.groupBy(*quote_identifiers(df.columns)).agg(
            F.count("*").alias("_copies")
        )
        if num_partitions > 1:
            df = df.repartitionByRange(num_partitions, key)
        markers = F.array(
            F.lag(key, back).over(window), key, F.lead(key, ahead).over(window)
        )
        return df.withColumn("_range", F.spark_partition_id()).select(
            "_series",
            "_copies",
            F.row_number().over(window).alias("place"),
            markers.alias("marks"),
        )


class _SamplePlan(NamedTuple):
    chunk_rows: int
    stride: int
    rate: float
    sorting_tasks: int


def _plan_sample(spark: SparkSession, borrowed: int, total: int) -> _SamplePlan:
    """Plan the sampling of ``total`` rows, with a boundary at every ``stride``-th sampled row."""
    stride = max(sizing.SAMPLES_PER_CHUNK, ROWS_PER_OVERLAP_ROW * borrowed)
    max_chunks = max(1, min(MAX_CHUNKS // 2, MAX_SAMPLE_ROWS // stride))
    chunk_rows = sizing.chunk_rows(spark, total, at_least=ROWS_PER_SAMPLED_ROW * stride)
    chunk_rows = max(chunk_rows, math.ceil(total / max_chunks))
    stride = max(min(stride, chunk_rows), borrowed)
    rate = min(1.0, stride / chunk_rows)
    return _SamplePlan(
        chunk_rows,
        stride,
        rate,
        math.ceil(total * rate / (stride * BOUNDARIES_PER_TASK)),
    )


@dataclass(frozen=True, eq=False, repr=False)
class ChunkedSeries(Series):
    """A series definition with chunk boundaries. ``CHUNK_COLUMN`` is null for unsplit series."""

    marks: Sequence[str] = ()
    marks_type: ArrayType | None = None
    cut_fingerprints: Sequence[int] = ()
    reach: tuple[int, int] = (0, 0)

    @property
    def has_cuts(self) -> bool:
        """Whether any series is split into chunks."""
        return bool(self.marks)

    def chunked(self, df: DataFrame, back: int = 0, ahead: int = 0) -> ChunkedSeries:
        """Reuse these boundaries, unless their overlap is too small for the window frames."""
        if self.has_cuts and (back > self.reach[0] or ahead > self.reach[1]):
            return super().chunked(df, back, ahead)
        return self

    def within_chunk(self, reverse: bool = False) -> WindowSpec:
        """Return a window over the rows of each chunk."""
        return self.window(CHUNK_COLUMN, reverse=reverse)

    def across_chunks(self, reverse: bool = False) -> WindowSpec:
        """Return a window over a summary that has one row per chunk of each split series."""
        chunk_order = F.desc(CHUNK_COLUMN) if reverse else F.asc(CHUNK_COLUMN)
        # Without keys, the constant avoids a spurious single-partition warning in the log.
        return Window.partitionBy(
            *quote_identifiers(self.keys), F.isnull(CHUNK_COLUMN)
        ).orderBy(chunk_order)

    def cut_rows(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows of split series."""
        return df.filter(self._is_cut)

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's chunk id as ``CHUNK_COLUMN``."""
        if not self.has_cuts:
            return df.withColumn(CHUNK_COLUMN, F.lit(None).cast("long"))
        indexed_df = self._with_marks_passed(df)
        return indexed_df.withColumn(
            CHUNK_COLUMN, with_pushdown_barrier(F.expr(PRIMARY_CHUNK_SQL))
        ).drop("_passed")

    def label_and_lend(self, df: DataFrame) -> DataFrame:
        """Like ``label``, but also copy rows near a boundary into the adjacent chunk.

        The copies are flagged in ``OVERLAP_COLUMN``.
        """
        if not self.has_cuts:
            return self.label(df).withColumn(OVERLAP_COLUMN, F.lit(False))
        chunk_ids_sql = (
            f"if(_passed % 3 > 0, {ADJACENT_CHUNKS_SQL}, array({PRIMARY_CHUNK_SQL}))"
        )
        return (
            self._with_marks_passed(df)
            .withColumn(CHUNK_COLUMN, F.explode(F.expr(chunk_ids_sql)))
            .withColumn(
                OVERLAP_COLUMN, F.expr(f"NOT {CHUNK_COLUMN} <=> {PRIMARY_CHUNK_SQL}")
            )
            .drop("_passed")
        )

    def attach(self, chunked_df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Join each row to its chunk's summary. ``MAX_CHUNKS`` bounds the broadcast size."""
        return join_on(chunked_df, F.broadcast(summary_df), [*self.keys, CHUNK_COLUMN])

    @cached_property
    def _is_cut(self) -> Column:
        return _hash_series_keys(self.keys).isin(*self.cut_fingerprints)

    def _with_marks_passed(self, df: DataFrame) -> DataFrame:
        """Add ``_passed``, the number of markers at or before the row."""
        df = df.withColumns(
            {"_key": self.sort_key(), "_passed": F.when(self._is_cut, 0)}
        )
        for step in self._search_steps:
            df = df.withColumn("_passed", step)
        return df.drop("_key")

    @cached_property
    def _search_steps(self) -> list[Column]:
        """Binary search expressions, each of which computes one more bit of ``_passed``.

        Each step embeds only the markers it may compare against. A chain of projections
        benefits from code generation, whereas a fold over an array would be interpreted.
        """
        steps = []
        for bit in reversed(range(len(self.marks).bit_length())):
            midpoints = self.marks[2**bit - 1 :: 2 ** (bit + 1)]
            midpoint = F.get(
                parse_literal(f"[{','.join(midpoints)}]", self.marks_type), "_passed"
            )
            steps.append(
                F.expr("2 * _passed")
                + F.when(midpoint <= F.col("_key"), 1).otherwise(0)
            )
        return steps


def _hash_series_keys(keys: Sequence[str]) -> Column:
    """Hash the series keys. A collision only sends a short series down the chunked code path."""
    return F.xxhash64(F.lit(0), *quote_identifiers(keys))
