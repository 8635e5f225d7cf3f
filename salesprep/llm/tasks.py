"""Helpers for running Python kernels on bounded-size blocks inside Spark tasks."""

import pickle
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesprep.functions.columns import column_by_name

# Each task holds several off-heap copies of a batch. At Spark's default of 64 MB per batch,
# they would use more memory than any model in this package.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 21
BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 256
WHITESPACE = re.compile(rb"\s")

Columns = Mapping[str, Sequence]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column_by_name(column).cast("string"), F.lit(""))


def make_text_udf(
    spark: SparkSession, kernel: Callable[[list[bytes]], Columns], fields_ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps a text column to a struct with the given fields.

    ``kernel`` receives a block of complete UTF-8 texts, with nulls as empty bytes, and returns
    one value per text for each field. It is broadcast once, along with any model it references.
    """
    schema = StructType.fromDDL(fields_ddl)
    arrow_schema = to_arrow_schema(schema)
    kernel_broadcast = _broadcast_kernel(spark, kernel)

    @F.arrow_udf(schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(kernel_broadcast.value(block), arrow_schema)
            for block in text_blocks(texts)
        ]
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return lambda text: apply_kernel(text.cast("binary"))


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches. The kernel is broadcast once."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    kernel_broadcast = _broadcast_kernel(df.sparkSession, kernel)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel_broadcast.value(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    return df.mapInArrow(apply_kernel, schema)


def schema_with_id(df: DataFrame, fields_ddl: str) -> StructType:
    """Build a schema from the ``id`` field of ``df``, preserving its type, and the given fields."""
    return StructType([df.schema["id"], *StructType.fromDDL(fields_ddl)])


def text_blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield blocks of complete texts, flushing once ``BLOCK_ROWS`` or ``BLOCK_BYTES`` is reached."""
    block, size_bytes = [], 0
    for text in texts:
        block.append(text.as_py() or b"")
        size_bytes += len(block[-1])
        if size_bytes >= BLOCK_BYTES or len(block) == BLOCK_ROWS:
            yield block
            block, size_bytes = [], 0
    if block:
        yield block


def text_slices(text: bytes) -> Iterator[bytes]:
    """Split text at word boundaries into chunks of about ``BLOCK_BYTES``."""
    start = 0
    while start < len(text):
        boundary = WHITESPACE.search(text, start + BLOCK_BYTES)
        end = boundary.end() if boundary else len(text)
        yield text[start:end]
        start = end


class _ClosureWrapper:
    """Serialise a closure with cloudpickle, since broadcasts only use the standard pickler."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def _broadcast_kernel(spark: SparkSession, kernel: Callable) -> Broadcast:
    """Broadcast a kernel and lower the session's Arrow batch size unless it is already set."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return spark.sparkContext.broadcast(_ClosureWrapper(kernel))
