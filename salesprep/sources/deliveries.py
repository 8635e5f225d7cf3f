"""Read delivered CSV files into a DataFrame with one row per file.

A source folder contains either a ``csv_files.parquet`` table, which is preferable for many small
files, or the raw files in one subfolder per delivery. Following Spark's convention, a folder
whose name starts with ``_`` or ``.`` is treated as still being written and is skipped with a
warning.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.operators.fitted import FITTED_COLUMN, FittedStatistics, fitted_statistic
from salesprep.sources.records import MISSING_FILE, LARGE_FILE
from salesprep.sources.scans import FILE_URI, build_file_filter, list_input_paths
from salesprep.storage.folders import Folder, as_pattern
from salesprep.storage.outputs import materialize, union_all

logger = logging.getLogger(__name__)

FILES_TABLE = "csv_files.parquet"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Files up to this size are read whole; larger files are split across tasks.
WHOLE_FILE_BYTES = 64 * 1024 * 1024


def read_deliveries(
    spark: SparkSession,
    source: str,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read delivered files by exact name, or all .csv files if no names are given.

    Raises ``FileNotFoundError`` if the source is a folder of raw files and a required file is
    not found anywhere under it.
    """
    folder = Folder(spark, source)
    file_names = [*required, *optional]
    if folder.has(FILES_TABLE):
        files = spark.read.parquet(folder.path_of(FILES_TABLE))
        file_name = F.col("file_name")
        return files.filter(
            file_name.isin(file_names) if file_names else file_name.endswith(".csv")
        )
    if not folder.has("."):
        raise FileNotFoundError(f"{folder.path} does not exist")
    warn_on_hidden_folders(folder)
    pattern = (
        "{" + ",".join(map(as_pattern, file_names)) + "}" if file_names else "*.csv"
    )
    files = read_files(folder, folder.path, pattern)
    for file_name in required:
        require_any_file(files, source, [file_name])
    return files


def require_any_file(files: DataFrame, source: str, file_names: Sequence[str]) -> None:
    """Raise ``FileNotFoundError`` if a folder of raw files contains none of ``file_names``."""
    if (
        LARGE_FILE in files.columns
        and files.filter(F.col("file_name").isin(*file_names)).isEmpty()
    ):
        raise FileNotFoundError(
            f"{source} holds neither {FILES_TABLE} nor {' or '.join(file_names)}"
        )


def warn_on_hidden_folders(source: Folder) -> None:
    """Log a warning for each hidden folder under the source, since these are skipped."""
    for path in source.hidden_folders():
        logger.warning("%s is not read: rename it once its files are complete", path)


def read_files(root: Folder, path: str, pattern: str = "*") -> DataFrame:
    """Read the files at a path under ``root``. Large files have a location instead of content.

    Zero-byte files are included, with null content and arrival time.
    """
    binary_files = _scan_binary_files(root.spark, path, pattern)
    empty_file_paths = list_input_paths(binary_files).join(
        binary_files.select("path"), "path", "anti"
    )
    empty_files = extract_file_metadata(
        union_all([empty_file_paths, binary_files.limit(0)]), root
    )
    return union_all([_with_text_or_location(binary_files, root, path), empty_files])


def fetch_deliveries(source: str, batch_df: DataFrame) -> DataFrame:
    """Read the files referenced by a ``stream_deliveries`` micro-batch."""
    spark = batch_df.sparkSession
    folder = Folder(batch_df.sparkSession, source)
    file_filter = build_file_filter(F.col(FILE_URI), batch_df.select("uri"))
    if folder.has(FILES_TABLE):
        table = spark.read.parquet(folder.path_of(FILES_TABLE)).filter(file_filter)
        indexed_files = table.selectExpr(
            "*", f"{FILE_URI} AS uri", "_metadata.row_index"
        )
        return indexed_files.join(batch_df, ["uri", "row_index"], "semi")
    binary_files = _scan_binary_files(spark, folder.path).filter(file_filter)
    files = _with_text_or_location(binary_files, folder, folder.path)
    return files.join(batch_df, ["folder", "file_name"], "semi")


def extract_file_metadata(
    binary_files: DataFrame, root: Folder, *extra_columns: Column
) -> DataFrame:
    """Select file metadata and any ``extra_columns`` from Spark ``binaryFile`` rows.

    ``file_id`` is a hash of the path relative to ``root``, the modification time and the length.
    It is stable across runs and changes when a file is redelivered to the same path.
    ``received_at`` is the modification time in UTC.
    """
    relative_path = F.substr("path", F.lit(len(root.path) + 2))
    epoch_offset_args = (
        "unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return binary_files.select(
        F.xxhash64(relative_path, "modificationTime", "length").alias("file_id"),
        F.regexp_replace(relative_path, "/?[^/]*$", "").alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.expr(f"timestampadd(MICROSECOND, {epoch_offset_args}) AS received_at"),
        *extra_columns,
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Deduplicate files by folder and file name, keeping the highest ``file_id``."""
    keys = ["folder", "file_name"]
    latest_ids = files.groupBy(*keys).agg(
        F.max("file_id").alias("newest"), F.count("*").alias("n")
    )
    # Redeliveries are rare, so this lookup is usually broadcast and file content is not shuffled.
    redeliveries = FittedStatistics(latest_ids.filter("n > 1"), keys)
    is_latest = F.coalesce(F.col("file_id") == fitted_statistic("newest"), F.lit(True))
    return redeliveries.attach(files).filter(is_latest).drop(FITTED_COLUMN)


def filter_complete_folders(
    files: DataFrame, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return files from folders with every required file, and a reject record per missing file."""
    missing_names = F.array_except(F.lit(list(required)), F.collect_set("file_name"))
    rejects = materialize(
        files.groupBy("folder")
        .agg(F.explode(missing_names).alias("file_name"))
        .withColumns(
            {"reason": F.lit(MISSING_FILE), "detail": F.lit("the folder is left out")}
        )
    )
    return files.join(rejects, "folder", "anti"), rejects


def _scan_binary_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    return spark.read.load(as_pattern(path), "binaryFile", **options)


def _with_text_or_location(
    binary_files: DataFrame, root: Folder, path: str
) -> DataFrame:
    is_large = F.col("length") > WHOLE_FILE_BYTES
    location = F.struct(F.lit(path).alias("root"), F.col(FILE_URI).alias("uri")).alias(
        LARGE_FILE
    )
    small_files = extract_file_metadata(
        binary_files.filter(~is_large), root, F.col("content").cast("string")
    )
    return union_all(
        [
            small_files,
            extract_file_metadata(binary_files.filter(is_large), root, location),
        ]
    )
