"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Exceeds the block size that the kernels use to read text.
LONG_TEXT = " ".join(f"Word{n % 997}x{n % 89}" for n in range(70_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "two  WORDS"),
    (6, "Ünïcode İ K ΣΑΣ é 🍋 no break\x00\x1c here"),
    (7, "the same row comes twice"),
    (7, "the same row comes twice"),
    (8, "one id with two texts"),
    (8, "and this is the other of them"),
    (None, "a row without an id"),
    (9, LONG_TEXT),
    (10, "x" * 20_000),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """id label rank row size score words word kept count fingerprint component_id
    spans held_out length start offset draw copies weight digest vector cell _page _bits _found"""


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], schema_suffix: str = ""
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with any extra columns declared in ``schema_suffix``."""
    return spark.createDataFrame(
        rows, f"doc_id long, text string{schema_suffix}"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES.split(), "a.b"]}
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a null-safe sort order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def read_parquet_rows(source: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def write_documents(path, rows: Sequence[tuple], **extra_columns: Sequence) -> None:
    """Write (doc_id, text) rows and any extra columns to a single Parquet file."""
    ids, texts = zip(*rows) if rows else ((), ())
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns | extra_columns), path)


def generate_text(
    seed: int, num_words: int = 60, syllables: str = "an be co du el fi go hu"
) -> str:
    """Generate reproducible random words from the given syllables."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
