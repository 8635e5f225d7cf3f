"""Streaming sources for stored tables and delivery folders."""

import math
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from salesprep.functions.columns import nan_to_null
from salesprep.functions.literals import parse_literal, to_text
from salesprep.sources.catalog import Table
from salesprep.sources.deliveries import (
    BINARY_FILE_SCHEMA,
    FILES_TABLE,
    extract_file_metadata,
    warn_on_hidden_folders,
)
from salesprep.sources.scans import FILE_URI, build_file_filter
from salesprep.sources.tables import read_tables
from salesprep.storage.folders import Folder, as_pattern
from salesprep.storage.outputs import materialize, read_parquet_paths
from salesprep.streaming.sessions import create_stream_session

MIN_BATCHES = 2
MAX_BATCHES = 1_000
BATCH_ROWS_PER_CORE = 1_000_000
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# Spark skips a new file that is this much older than the newest one seen (default: one week).
MAX_FILE_AGE = "1000000d"

# Identifies the source file of a row. A rewritten file gets a new ID.
FILE_ID_COLUMN = "_file"
FILE_ID_EXPR = f"xxhash64({FILE_URI}, _metadata.file_size, _metadata.file_modification_time) AS {FILE_ID_COLUMN}"
LATE_ARRIVAL = "late_arrival"
TIMESTAMP_ARRAY_TYPE = "array<timestamp_ntz>"


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Stream the files of the Parquet table ``{name}.parquet``, in no particular order."""
    folder = Folder(spark, source)
    parquet_name = f"{name}.parquet"
    if not folder.has(parquet_name):
        raise FileNotFoundError(f"{folder.path_of(parquet_name)} does not exist")
    path = folder.path_of(parquet_name)
    return nan_to_null(stream_parquet(spark, path, spark.read.parquet(path).schema))


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder as a file stream."""
    parent, _, name = Folder(spark, path).path.rpartition("/")
    # Using a glob lets the path refer to a single file as well as a folder.
    return _create_stream_reader(spark).schema(schema).parquet(f"{parent}/{{{name}}}")


def stream_deliveries(spark: SparkSession, source: str, file_name: str) -> DataFrame:
    """Stream the ID and location of each new file named ``file_name``, for ``fetch_deliveries``."""
    folder = Folder(spark, source)
    uri = F.col(FILE_URI).alias("uri")
    if folder.has(FILES_TABLE):
        files = stream_table(spark, source, FILES_TABLE.removesuffix(".parquet"))
        matching_files = files.filter(F.col("file_name") == file_name)
        return matching_files.select("file_id", uri, "_metadata.row_index")
    warn_on_hidden_folders(folder)
    reader = _create_stream_reader(spark).options(
        recursiveFileLookup=True, pathGlobFilter=as_pattern(file_name)
    )
    return extract_file_metadata(
        reader.load(folder.path, "binaryFile", BINARY_FILE_SCHEMA), folder, uri
    )


def read_tables_with_file_listing(
    spark: SparkSession, source: str, *tables: Table
) -> tuple[list[DataFrame], DataFrame | None]:
    """Return the tables with ``FILE_ID_COLUMN`` added, and a file listing, for an ``ArrivalFeed``.

    The listing is None if any table is read from a CSV file.
    """
    folder = Folder(spark, source)
    names = [f"{table.name}.parquet" for table in tables]
    if not all(map(folder.has, names)):
        return [
            df.withColumn(FILE_ID_COLUMN, F.lit(0))
            for df in read_tables(spark, source, *tables)
        ], None
    paths = list(map(folder.path_of, names))
    dfs = [
        nan_to_null(spark.read.parquet(path).selectExpr("*", FILE_ID_EXPR))
        for path in paths
    ]
    return dfs, spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True
    ).selectExpr(FILE_ID_EXPR)


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for files of any age, capping batch size so a restart loses little work."""
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = create_stream_session(spark).readStream
    return reader.options(maxBytesPerTrigger=max_bytes, maxFileAge=MAX_FILE_AGE)


class ArrivalFeed:
    """Delivers a table's rows in batches of ascending ``received_at``.

    The files of a stored table have no ordering that a watermark or forward fill could rely on.
    The feed partitions a backlog into batches in a single write, then moves them into its inbox
    one at a time. This also bounds the state size and the work lost to an interruption.

    Later runs on the same folder deliver the rows added to the table since. Given the ``files``
    listing from ``read_tables_with_file_listing``, only new files are read. Without a listing, or
    if a processed file was replaced, all rows must be compared with those already delivered.

    With ``tolerance``, a row at least that much older than the latest row of earlier runs is
    late. It is written to ``rejects`` in the feed's folder instead of being delivered.

    A large backlog is split into more than ``min_batches`` batches, up to ``max_batches``.
    """

    def __init__(
        self,
        folder: Folder,
        df: DataFrame,
        min_batches: int = MIN_BATCHES,
        files: DataFrame | None = None,
        tolerance: timedelta | None = None,
        max_batches: int = MAX_BATCHES,
    ) -> None:
        if min_batches < 1:
            raise ValueError(f"a feed needs at least one batch, not {min_batches}")
        self.rows = df.drop(FILE_ID_COLUMN)
        self._located = df
        self._files = files
        self.min_batches = min_batches
        self.max_batches = max_batches
        self.tolerance = tolerance
        self.inbox = folder.subfolder("inbox")
        self.backlog = folder.subfolder("backlog")
        self.rejects = folder.subfolder("rejects")
        self.inbox.create()

    def stream(self) -> DataFrame:
        """Read the inbox as a stream."""
        reader = create_stream_session(self.inbox.spark).readStream.schema(
            self.rows.schema
        )
        return reader.parquet(self.inbox.path, recursiveFileLookup=True)

    def read(self, batch_id: int) -> DataFrame:
        """Read one delivered batch."""
        path = self.inbox.path_of(f"batch={batch_id}")
        return read_parquet_paths(self.inbox.spark, [path], self.rows.schema)

    def deliver(self) -> Iterator[int]:
        """Yield every batch ID, oldest first, as soon as that batch is in the inbox."""
        yield from self.inbox.numbered("batch")
        num_runs = len(self.backlog.numbered("run"))
        last_run = self.backlog.subfolder(f"run={num_runs - 1}") if num_runs else None
        if last_run:
            yield from self._release(num_runs - 1)
        pending_df = self._new_rows(last_run) if last_run else self.rows
        if pending_df is not None:
            self.backlog.publish(
                f"run={num_runs}", partial(self._sort, pending_df, last_run)
            )
            yield from self._release(num_runs)

    def _release(self, run_id: int) -> Iterator[int]:
        run_folder = self.backlog.subfolder(f"run={run_id}")
        if run_folder.has("late"):
            self.rejects.create()
            self.rejects.move_in(run_folder.path_of("late"), f"run={run_id}")
        for batch_id in run_folder.numbered("batch"):
            self.inbox.move_in(
                run_folder.path_of(f"batch={batch_id}"), f"batch={batch_id}"
            )
            yield batch_id

    def _new_rows(self, last_run: Folder) -> DataFrame | None:
        if self._files is not None and last_run.has("files"):
            processed_files = read_parquet_paths(
                last_run.spark, [last_run.path_of("files")], self._files.schema
            )
            if processed_files.join(self._files, FILE_ID_COLUMN, "anti").isEmpty():
                new_files = materialize(
                    self._files.join(processed_files, FILE_ID_COLUMN, "anti")
                )
                if new_files.isEmpty():
                    return None
                pruned_df = self._located.filter(
                    build_file_filter(F.col(FILE_ID_COLUMN), new_files)
                )
                return pruned_df.join(new_files, FILE_ID_COLUMN, "semi").select(
                    *self.rows.columns
                )
        delivered_df = read_parquet_paths(
            self.inbox.spark, [self.inbox.path], self.rows.schema
        )
        return materialize(self.rows.exceptAll(delivered_df))

    def _sort(self, df: DataFrame, last_run: Folder | None, path: str) -> None:
        """Write the batches, late rows, and the file listing and high-water mark for the next run."""
        run_folder = Folder(self.inbox.spark, path)
        received_at = F.col("received_at")
        previous_latest = parse_literal(
            last_run.read_json("latest") if last_run else "[null]", TIMESTAMP_ARRAY_TYPE
        )[0]
        is_late = F.lit(False)
        if self.tolerance is not None:
            is_late = F.coalesce(
                received_at <= previous_latest - F.lit(self.tolerance), is_late
            )
        row_count, late_count, latest = df.agg(
            F.count("*"),
            F.count_if(is_late),
            to_text(F.array(F.greatest(F.max(received_at), previous_latest))),
        ).first()
        if row_count > late_count:
            batched_df = self._with_batch(df.filter(~is_late), row_count - late_count)
            batched_df.write.partitionBy("batch").parquet(path)
        if late_count:
            rejects = df.filter(is_late).withColumn("reason", F.lit(LATE_ARRIVAL))
            rejects.write.parquet(run_folder.path_of("late"))
        if self._files is not None:
            self._files.write.parquet(run_folder.path_of("files"))
        run_folder.write_json("latest", latest)

    def _with_batch(self, df: DataFrame, row_count: int) -> DataFrame:
        """Assign each row's ``batch`` by binary search over the batch boundary timestamps."""
        rows_per_batch = (
            BATCH_ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        num_batches = max(
            self.min_batches,
            min(self.max_batches, math.ceil(row_count / rows_per_batch)),
        )
        quantiles = [(index + 1) / num_batches for index in range(num_batches)]
        received_at = F.col("received_at")
        (boundaries,) = df.agg(
            to_text(F.percentile_approx(received_at, quantiles, 100 * num_batches))
        ).first()
        df = df.withColumn("batch", F.lit(0))
        batch_index = F.col("batch")
        for bit in reversed(range(num_batches.bit_length())):
            boundary = F.get(
                parse_literal(boundaries, TIMESTAMP_ARRAY_TYPE),
                batch_index + (2**bit - 1),
            )
            df = df.withColumn(
                "batch",
                batch_index + F.when(boundary < received_at, 2**bit).otherwise(0),
            )
        return df.withColumn(
            "batch", max(self.inbox.numbered("batch"), default=-1) + 1 + batch_index
        )
