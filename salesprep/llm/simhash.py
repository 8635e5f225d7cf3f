"""Near-duplicate detection with SimHash and an anchor-point similarity join.

The anchors are the 64-bit words whose set bit positions XOR to zero: a Hamming code with one
free bit, which has covering radius 1. Every fingerprint therefore has a home anchor at most one
bit away. If two fingerprints are within Hamming distance ``d``, each is within ``1 + d`` bits of
the other's home anchor. Replicating each fingerprint to all anchors in that radius and comparing
it with the fingerprints assigned to them finds every matching pair (Afrati et al., 2014).

Fingerprints are deduplicated first, so at most 64 are assigned to an anchor, avoiding hot keys.
"""

from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.functions.columns import column_by_name
from salesprep.llm.components import connected_components
from salesprep.llm.selection import keep_representatives, prefilter_by_keys, row_key
from salesprep.llm.tasks import Columns, make_text_udf, text_or_empty, text_slices
from salesprep.storage.outputs import materialize

BITS = 64
HASH_SEED = 42
COVERING_RADIUS = 1
# The broadcast routing table has 43,745 rows at distance 2, and 679,121 at distance 3.
MAX_DISTANCE = 3
REPLICAS_PER_TASK = 8_000_000


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, SimHash ``fingerprint`` (a long) and ``component_id``.

    A-Z are lower-cased, text is split on ASCII whitespace, and each shingle of ``shingle_words``
    words is hashed with XXH64. A fingerprint bit is set if it is set in more than half the
    hashes, so ties give 0. Fingerprints within Hamming distance ``max_distance`` are linked, and
    ``component_id`` is the smallest id in the row's connected component.

    Texts shorter than a shingle form a single shingle. Null or blank texts have fingerprint 0 and
    are matched normally. Long texts are not truncated, and duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input gives an empty result.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    simhash_udf = make_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "bits long"
    )
    fingerprint = simhash_udf(text_or_empty(text_column))["bits"].alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(column_by_name(id_column).alias("id"), fingerprint)
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )

    roots_df = connected_components(
        find_similar_pairs(distinct_df.select("fingerprint"), max_distance)
    )
    with_roots_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = materialize(
        with_roots_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    # Materialize both sides of these joins so adaptive query execution can split skewed partitions.
    component_ids_df = materialize(
        members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    assignments_df = materialize(
        members_df.join(component_ids_df, "root").select("fingerprint", "component_id")
    )
    clustered_df = fingerprints_df.join(assignments_df, "fingerprint")
    return clustered_df.select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    If several rows share that id, exactly one is kept. See ``cluster_near_duplicates``.
    """
    key = row_key(id_column, text_column)
    keyed_df = docs.select(key.alias("id"), column_by_name(text_column).alias("text"))
    clustered_df = cluster_near_duplicates(
        keyed_df, shingle_words=shingle_words, max_distance=max_distance, id_column="id"
    )
    return keep_representatives(
        docs, key, clustered_df.selectExpr("id", "id = component_id AS kept")
    )


def find_similar_pairs(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return one (visitor, resident) row per pair of distinct fingerprints within ``max_distance``."""
    spark = fingerprints_df.sparkSession
    anchored_df = fingerprints_df.withColumn(
        "syndrome", _syndrome(F.col("fingerprint"))
    ).withColumn(
        "home", F.expr("fingerprint ^ if(syndrome = 0, 0L, shiftleft(1L, syndrome))")
    )
    routing_table = _build_routing_table(COVERING_RADIUS + max_distance)
    replica_count = fingerprints_df.count() * routing_table.num_rows // BITS
    replicas_df = (
        anchored_df.repartition(_task_count(spark, replica_count), "fingerprint")
        .join(F.broadcast(spark.createDataFrame(routing_table)), "syndrome")
        .withColumn("anchor", F.expr("fingerprint ^ flips"))
        # A similar pair matches at both home anchors, so only the larger one is needed.
        .filter("anchor >= home")
        .selectExpr("anchor", "flips")
    )
    anchor_index_df = anchored_df.selectExpr(
        "home AS anchor", "fingerprint AS resident"
    )
    # Nearly all anchors are empty. Drop their replicas with a bounded bitmap before the shuffle.
    replicas_df = prefilter_by_keys(
        replicas_df, F.col("anchor"), anchor_index_df.select("anchor")
    )
    candidate_pairs_df = replicas_df.join(
        anchor_index_df.hint("shuffle_hash"), "anchor"
    )
    is_home_anchor = F.expr("bit_count(flips) <= 1 AND flips != 1")
    return (
        candidate_pairs_df.withColumn("visitor", F.expr("anchor ^ flips"))
        .filter(F.bit_count(F.expr("visitor ^ resident")) <= max_distance)
        .filter(~is_home_anchor | (F.col("visitor") < F.col("resident")))
        .select("visitor", "resident")
    )


def _task_count(spark: SparkSession, replica_count: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, replica_count // REPLICAS_PER_TASK
    )


def _syndrome(fingerprint: Column) -> Column:
    """Return the XOR of a fingerprint's set bit positions, computed as six parity checks."""
    syndrome = F.lit(0)
    for bit in range(6):
        mask = (
            np.packbits(np.arange(BITS) >> bit & 1, bitorder="little")
            .view("<i8")
            .item()
        )
        syndrome += F.bit_count(fingerprint.bitwiseAND(F.lit(mask))) % 2 * (1 << bit)
    return syndrome


def _build_routing_table(radius: int) -> pa.Table:
    """Build all XOR masks of up to ``radius`` bits, each with the syndrome it maps to an anchor."""
    bit_combinations = [
        bits for count in range(radius + 1) for bits in combinations(range(BITS), count)
    ]
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    syndromes = np.array([reduce(xor, bits, 0) for bits in bit_combinations], np.int32)
    return pa.table({"syndrome": syndromes, "flips": flip_masks.view(np.int64)})


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> Columns:
    return {"bits": [_compute_simhash(text, shingle_words) for text in texts]}


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_votes = np.zeros(BITS, np.int64)
    words = []
    is_short = True
    for chunk in text_slices(text):
        words += chunk.lower().split()
        if len(words) >= shingle_words:
            bit_votes += _sum_bit_votes(words, shingle_words)
            words = words[len(words) - shingle_words + 1 :]
            is_short = False
    if is_short:
        bit_votes = _sum_bit_votes(words, len(words))
    return np.packbits(bit_votes > 0, bitorder="little").view("<i8").item()


def _sum_bit_votes(words: list[bytes], shingle_size: int) -> np.ndarray:
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
