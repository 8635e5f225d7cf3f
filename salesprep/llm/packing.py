"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece belongs to size class ``k`` if a sequence fits ``k`` copies of it but not ``k + 1``, and a
sequence of that class holds exactly ``k`` pieces. This requires no sorting by length or searching
for free space, so each partition is packed independently, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import column_by_name
from salesprep.llm.tasks import Columns, map_batches, text_or_empty, schema_with_id
from salesprep.llm.tokenizing import ID_BYTES, Encoder, pack_ids

PIECE_FIELDS = {
    "start": "long",
    "doc_tokens": "long",
    "ids": "binary",
    "length": "long",
    "sequence_id": "long",
    "offset": "long",
    "padded_length": "long",
}
# A sequence id is the partition id followed by a per-partition counter of this many bits.
SEQUENCE_BITS = 32
TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    id: object
    start: int
    doc_tokens: int
    ids: bytes
    length: int


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    *,
    capacity: int = 4096,
    max_padding: float = 0.03,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents and return one row per piece, with the document id and ``PIECE_FIELDS``.

    Each document is encoded as token ids followed by ``end_id``. ``start`` is the piece's token
    offset in the document and ``offset`` its offset in the sequence; ``ids`` holds its token ids
    as little-endian 32-bit integers. A sequence is padded to ``capacity`` unless its length is a
    power of two.

    A document is split if it exceeds ``capacity``, or if its size class would leave more than
    the ``max_padding`` fraction of a sequence empty; 1 disables the second rule. At the end of a
    partition, pieces from incomplete sequences are repacked using first fit.

    Null or empty text produces only ``end_id``, and long texts are not truncated. Duplicate rows
    and null ids are packed like any others, other columns are ignored, and empty input produces
    empty output. A task's output does not depend on row order, so retries are deterministic.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError("capacity must be positive and max_padding from 0 to 1")
    text = text_or_empty(text_column).cast("binary")
    texts_df = docs.select(column_by_name(id_column).alias("id"), text.alias("text"))
    pack_fn = partial(_pack_partition, encoder, end_id, capacity, max_padding)
    schema = schema_with_id(
        texts_df,
        ", ".join(f"{name} {data_type}" for name, data_type in PIECE_FIELDS.items()),
    )
    sorted_df = texts_df.sortWithinPartitions("id", "text").withColumn(
        "part", F.spark_partition_id()
    )
    return map_batches(sorted_df, pack_fn, schema).withColumnRenamed("id", id_column)


def assemble_sequences(pieces_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, padded ``ids`` and piece ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    pad_length = (F.max("padded_length") - F.sum("length")).cast("int").alias("missing")
    padding = F.unhex(F.repeat(F.lit(pack_ids([pad_id]).hex()), F.col("missing")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces, pad_length)
        .select(
            "sequence_id",
            F.concat(token_ids, padding).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def split_piece_lengths(
    n_tokens: int, capacity: int, max_padding: float
) -> Iterator[int]:
    """Yield a document's piece lengths. Each piece split off has its size class's maximum length."""
    while n_tokens:
        if n_tokens <= capacity and capacity % n_tokens <= max_padding * capacity:
            length = n_tokens
        else:
            length = capacity // (capacity // n_tokens + 1)
        yield length
        n_tokens -= length


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield sequences of ``k`` pieces from size class ``k``, then pack the rest using first fit."""
    open_bins = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)
    remaining_pieces = [
        piece for size_class in sorted(open_bins) for piece in open_bins[size_class]
    ]
    while remaining_pieces:
        sequence = []
        free_capacity = capacity
        skipped = []
        for piece in remaining_pieces:
            if piece.length <= free_capacity:
                sequence.append(piece)
                free_capacity -= piece.length
            else:
                skipped.append(piece)
        yield sequence
        remaining_pieces = skipped


def _pack_partition(
    encoder: Encoder,
    end_id: int,
    capacity: int,
    max_padding: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return

    def iter_pieces() -> Iterator[Piece]:
        end_token = pack_ids([end_id])
        for batch in chain([first_batch], batches):
            doc_ids = batch["id"].to_pylist()
            texts = batch["text"]
            # Permute the rows with a fixed seed to spread out duplicate documents.
            for row in np.random.default_rng(0).permutation(batch.num_rows).tolist():
                token_ids = encoder.encode(texts[row].as_py()) + end_token
                start = 0
                for length in split_piece_lengths(
                    len(token_ids) // ID_BYTES, capacity, max_padding
                ):
                    piece_bytes = token_ids[
                        start * ID_BYTES : (start + length) * ID_BYTES
                    ]
                    yield Piece(
                        doc_ids[row],
                        start,
                        len(token_ids) // ID_BYTES,
                        piece_bytes,
                        length,
                    )
                    start += length

    first_sequence_id = first_batch["part"][0].as_py() << SEQUENCE_BITS
    sequences = enumerate(
        pack_harmonic_bins(iter_pieces(), capacity), first_sequence_id
    )
    for sequence_batch in batched(sequences, max(1, TOKENS_PER_BATCH // capacity)):
        rows = [
            row
            for sequence_id, sequence in sequence_batch
            for row in _iter_piece_rows(sequence_id, sequence, capacity)
        ]
        yield dict(zip(["id", *PIECE_FIELDS], zip(*rows)))


def _iter_piece_rows(
    sequence_id: int, sequence: list[Piece], capacity: int
) -> Iterator[tuple]:
    n_tokens = sum(piece.length for piece in sequence)
    offset = 0
    for piece in sequence:
        yield *piece, sequence_id, offset, (
            n_tokens if n_tokens.bit_count() == 1 else capacity
        )
        offset += piece.length
