"""Cosine nearest-neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is assigned to a cell: the pair of centroids nearest to its two halves. A query probes
cells in order of summed distance, and their entries are reranked by exact similarity. Cells are
scanned in full, and the probe depth is calibrated against brute-force search rather than fixed.

Cells are laid out contiguously in shards of bounded size, and a large cell spans several shards.
A query is routed only to the shards containing its cells and scored against their entries.
Duplicate vectors that cannot reach the top k are pruned to avoid quadratic work.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesprep import sizing
from salesprep.functions.columns import column_by_name
from salesprep.llm.codebooks import Codebooks, lengths
from salesprep.llm.sampling import bounded_sample
from salesprep.llm.selection import prefilter_by_keys
from salesprep.llm.tasks import Columns, map_batches
from salesprep.storage.outputs import materialize

ROWS_PER_CELL = 8
# Limits the number of cell sizes that are collected and broadcast to 262,144.
MAX_CENTROIDS = 512
MAX_SHARD_COMPONENTS = 4_000_000
MATCH_FIELDS = "query_id long, id long, score double"


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index of materialized ``entries`` (id, vector, cell) and their codebooks.

    A row is excluded if its id is null or its vector is null, zero or contains a null or
    non-finite component. Shorter vectors are zero-padded. Identical rows are deduplicated, and
    rows that share an id are ranked by their best score. Other columns are ignored.
    """

    entries: DataFrame
    codebooks: Codebooks
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        sample_rows: int = 16_384,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> Self:
        """Fit the codebooks on at most ``sample_rows`` vectors, and index every valid row."""
        valid_df = materialize(_filter_valid_vectors(df, id_column, vector_column))
        n_vectors, max_dimension = valid_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        dimension = max(2, max_dimension or 0)
        sample = _to_scaled_matrix(
            bounded_sample(valid_df, sample_rows).toArrow()["vector"], dimension
        )
        n_centroids = min(MAX_CENTROIDS, math.isqrt(n_vectors // ROWS_PER_CELL) + 1)
        codebooks = Codebooks.fit(
            sample if n_vectors else np.ones((1, dimension)), n_centroids
        )
        schema = "id long, vector array<double>, cell int"
        entries_df = materialize(
            map_batches(valid_df, partial(_assign_cells, codebooks), schema)
        )
        return cls(entries_df, codebooks, id_column, vector_column)

    @cached_property
    def cell_sizes(self) -> np.ndarray:
        """The number of entries in each cell."""
        cell_counts = self.entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(self.codebooks.cell_count, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return sizes

    def search(self, queries: DataFrame, k: int, *, recall: float = 0.98) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, the id and ``score``.

        A query never matches its own id, and ties go to the smaller id. If there are fewer than
        ``k`` candidates, all are returned. ``recall`` is the target fraction of true neighbours;
        1 probes every cell and is exact. The result is empty if there are no queries or entries.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be at least 1, and recall above 0 and at most 1")
        return self.contenders(k)._search(queries, k, recall)

    def contenders(self, k: int) -> Self:
        """Return the index without duplicate vectors that cannot be in any query's top ``k``.

        Duplicates tie on score, so the ``k + 1`` smallest ids suffice even if one of them is the
        query itself. Each task shuffles at most that many, and other vectors are not shuffled.
        """
        vector_hash = F.xxhash64("vector")
        counts_df = self.entries.groupBy(vector_hash.alias("key")).count()
        duplicate_keys_df = materialize(
            counts_df.filter(F.col("count") > k + 1).select("key")
        )
        if duplicate_keys_df.isEmpty():
            return self
        row_number = F.row_number().over(
            Window.partitionBy("cell", "vector").orderBy("id")
        )
        duplicates_df = prefilter_by_keys(
            self.entries, vector_hash, duplicate_keys_df
        ).withColumn("place", row_number)
        top_duplicates_df = duplicates_df.filter(F.col("place") <= k + 1).drop("place")
        other_entries_df = prefilter_by_keys(
            self.entries, vector_hash, duplicate_keys_df, "anti"
        )
        return replace(
            self, entries=materialize(other_entries_df.union(top_duplicates_df))
        )

    def depth_for(self, k: int, recall: float, trials: int = 200) -> int:
        """Estimate how many entries a query must scan to reach the target ``recall``.

        The ground truth is a brute-force search of up to ``trials`` entries against all others.
        """
        sample = bounded_sample(self.entries, trials).toArrow()
        ground_truth_df = self._brute_force(sample, k).select("query_id", "id")
        neighbours_df = (
            F.broadcast(ground_truth_df)
            .join(self.entries, "id")
            .select("query_id", "id", "cell")
        )
        cells_df = neighbours_df.groupBy("query_id").agg(F.collect_list("cell"))
        cells_by_query = dict(cells_df.collect())
        depths = []
        vectors = _to_scaled_matrix(sample["vector"], self.codebooks.dimension)
        for query_id, vector in zip(sample["id"].to_pylist(), vectors):
            probe_order = np.fromiter(self.codebooks.traverse(vector), np.int64)
            entries_before = np.empty_like(probe_order)
            entries_before[probe_order] = (
                np.cumsum(self.cell_sizes[probe_order]) - self.cell_sizes[probe_order]
            )
            depths.extend(entries_before[cells_by_query.get(query_id, [])] + 1)
        return int(np.quantile(depths, recall, method="higher")) if depths else 0

    def measure_recall(
        self, queries: DataFrame, results_df: DataFrame, k: int, trials: int = 1000
    ) -> float:
        """Compute the recall@k of ``results_df`` on a sample of up to ``trials`` queries."""
        sample_df = bounded_sample(
            _filter_valid_vectors(queries, self.id_column, self.vector_column), trials
        )
        ground_truth_df = materialize(self._brute_force(sample_df.toArrow(), k))
        hits_df = ground_truth_df.join(
            results_df.withColumnRenamed(self.id_column, "id"),
            ["query_id", "id"],
            "semi",
        )
        return (
            hits_df.count() / n_expected
            if (n_expected := ground_truth_df.count())
            else 1.0
        )

    def _search(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        spark = self.entries.sparkSession
        n_entries = int(self.cell_sizes.sum())
        depth = n_entries if recall == 1 else max(k + 1, self.depth_for(k, recall))
        max_shard_rows = max(1, MAX_SHARD_COMPONENTS // self.codebooks.dimension)
        parallelism = spark.sparkContext.defaultParallelism
        shard_rows = sizing.get_configured_chunk_rows(spark) or min(
            n_entries // parallelism + 1, max_shard_rows
        )
        probes_df = map_batches(
            _filter_valid_vectors(
                queries, self.id_column, self.vector_column
            ).repartition(parallelism, "id"),
            partial(_probe, self.codebooks, self.cell_sizes, depth, shard_rows),
            "shard long, id long, vector array<double>, cells array<int>",
        )
        combined_df = self._sharded(shard_rows).unionByName(
            probes_df, allowMissingColumns=True
        )
        n_partitions = math.ceil((n_entries + 1) / shard_rows)
        partitioned_df = combined_df.repartitionById(
            n_partitions, F.col("shard").cast("int")
        )
        entries_first_df = partitioned_df.sortWithinPartitions(
            "shard", F.isnull("cell")
        )
        rerank_fn = partial(_rerank, self.codebooks.dimension, k)
        top_k_df = _top_k_matches(
            map_batches(entries_first_df, rerank_fn, MATCH_FIELDS), k
        )
        return top_k_df.withColumnRenamed("id", self.id_column)

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        search_fn = partial(
            _brute_force_search,
            queries.select(["id", "vector"]),
            self.codebooks.dimension,
            k,
        )
        return _top_k_matches(map_batches(self.entries, search_fn, MATCH_FIELDS), k)

    def _sharded(self, shard_rows: int) -> DataFrame:
        sizes = self.cell_sizes
        layout = {
            "cell": np.arange(len(sizes)),
            "size": sizes,
            "first": np.cumsum(sizes) - sizes,
        }
        layout_df = F.broadcast(
            self.entries.sparkSession.createDataFrame(pa.table(layout))
        )
        shard = F.expr(f"(first + pmod(xxhash64(id, vector), size)) DIV {shard_rows}")
        return self.entries.join(layout_df, "cell").select(
            shard.alias("shard"), *self.entries.columns
        )


class _ExactIndex:
    """An in-memory index for exact search over a subset of the entries."""

    def __init__(self, entries: pa.Table | pa.RecordBatch, dimension: int) -> None:
        self.ids = entries["id"].to_numpy()
        self.cells = entries["cell"].to_numpy()
        self.vectors = _to_scaled_matrix(entries["vector"], dimension)
        self.lengths = lengths(self.vectors)

    def best(self, queries: pa.Table | pa.RecordBatch, k: int) -> Columns:
        """Return each query's top ``k`` matches, limited to its ``cells`` if that column exists."""
        vectors = _to_scaled_matrix(queries["vector"], self.vectors.shape[1])
        result_columns = ([], [], [])
        for row, (query_id, query_norm) in enumerate(
            zip(queries["id"].to_pylist(), lengths(vectors))
        ):
            mask = self.ids != query_id
            if "cells" in queries.column_names:
                mask &= np.isin(self.cells, queries["cells"][row].values.to_numpy())
            # Unlike a matrix product, einsum scores equal vectors equally regardless of position.
            dot_products = np.einsum("ij,j->i", self.vectors[mask], vectors[row])
            ids = self.ids[mask]
            scores = dot_products / (self.lengths[mask] * query_norm)
            if len(scores) > k:
                top_mask = scores >= np.partition(scores, -k)[-k]
                ids, scores = ids[top_mask], scores[top_mask]
            top_indices = np.lexsort((ids, -scores))[:k]
            for column, values in zip(
                result_columns,
                ([query_id] * len(top_indices), ids[top_indices], scores[top_indices]),
            ):
                column.extend(values)
        return dict(zip(["query_id", "id", "score"], result_columns))


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = column_by_name(vector_column).cast("array<double>").alias("vector")
    return (
        df.select(column_by_name(id_column).cast("long").alias("id"), vector)
        .filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('infinity'))")
        .distinct()
    )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Stack the vectors as rows. Scaling each by a power of two is exact and prevents overflow."""
    sizes = pc.list_value_length(vectors).to_numpy()
    if (sizes > dimension).any():
        raise ValueError(
            f"a query has more than the {dimension} components of the index"
        )
    matrix = np.zeros((len(sizes), dimension))
    matrix[np.arange(dimension) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _top_k_matches(matches_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        matches_df.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )


def _assign_cells(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        cells = codebooks.assign(
            _to_scaled_matrix(batch["vector"], codebooks.dimension)
        )
        yield {"id": batch["id"], "vector": batch["vector"], "cell": cells}


def _brute_force_search(
    queries: pa.Table, dimension: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    return (_ExactIndex(batch, dimension).best(queries, k) for batch in batches)


def _probe(
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    depth: int,
    shard_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield one row per query and target shard, listing the cells to probe in that shard."""
    end_offsets = np.cumsum(cell_sizes)
    sizes = cell_sizes.tolist()
    first_shard = (end_offsets - cell_sizes) // shard_rows
    last_shard = (end_offsets - 1) // shard_rows
    all_shards = np.arange(last_shard[-1] + 1)
    for batch in batches if end_offsets[-1] else ():
        for row, vector in enumerate(
            _to_scaled_matrix(batch["vector"], codebooks.dimension)
        ):
            cells = np.sort(
                np.fromiter(
                    _iter_probe_cells(codebooks, sizes, depth, vector), np.int32
                )
            )
            starts = np.searchsorted(last_shard[cells], all_shards)
            stops = np.searchsorted(first_shard[cells], all_shards, side="right")
            shards = all_shards[starts < stops]
            query = batch.take([row] * len(shards))
            cells_per_shard = [cells[starts[shard] : stops[shard]] for shard in shards]
            yield {
                "shard": shards,
                "id": query["id"],
                "vector": query["vector"],
                "cells": cells_per_shard,
            }


def _iter_probe_cells(
    codebooks: Codebooks, cell_sizes: list[int], depth: int, vector: np.ndarray
) -> Iterator[int]:
    for cell in filter(cell_sizes.__getitem__, codebooks.traverse(vector)):
        yield cell
        depth -= cell_sizes[cell]
        if depth <= 0:
            return


def _rerank(
    dimension: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Load one shard's entries into memory at a time and score its query batches against them."""
    loaded_shard, shard_index = None, None
    for (shard, is_query), group in groupby(
        _split_shard_batches(batches), lambda item: item[0]
    ):
        shard_batches = (batch for _, batch in group)
        if not is_query:
            loaded_shard, shard_index = shard, _ExactIndex(
                pa.Table.from_batches(shard_batches), dimension
            )
        elif shard == loaded_shard:
            yield from (shard_index.best(batch, k) for batch in shard_batches)


def _split_shard_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split batches at shard boundaries and between each shard's entries and its queries."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + np.asarray(batch["cell"].is_null())
        for key, start, size in zip(
            *np.unique(keys, return_index=True, return_counts=True)
        ):
            yield divmod(int(key), 2), batch.slice(start, size)
