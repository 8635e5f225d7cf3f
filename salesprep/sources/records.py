"""Parsing CSV files into typed rows, with a reason for every rejected record or file.

A *files* DataFrame has ``FILE_COLUMNS`` and the text in ``content``. ``split_into_records``
splits it into *records*, and ``validate_records`` casts and validates them. Every file, even an
empty one, has a header record numbered 0, so file-level errors can be reported on that row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep import sizing
from salesprep.functions.columns import with_pushdown_barrier, quote_identifier
from salesprep.functions.csv_text import (
    split_fields,
    split_records,
    parse_value,
    missing_to_null_sql,
)
from salesprep.sources.catalog import Table
from salesprep.sources.large_csv import MAX_RECORD_BYTES, read_large_files
from salesprep.storage.outputs import materialize

FILE_COLUMNS = ("file_id", "folder", "file_name", "received_at")
FILES_SCHEMA = "file_id long, folder string, file_name string, received_at timestamp_ntz, content string"
REJECT_COLUMNS = (*FILE_COLUMNS, "record_number", "reason", "detail", "record")
# Optional column of a files DataFrame: the path and URI of a file too large to store inline.
LARGE_FILE = "large_file"
# Prevents name collisions between typed columns and validation result columns.
VALUE_PREFIX = "value_"

# Values of ``reason``.
MISSING_FILE = "absent_file"
MISSING_COLUMN = "absent_column"
TOO_MANY_FIELDS = "overlong_record"
OVERSIZED_RECORD = "oversized_record"
INVALID_VALUE = "unfit_value"
MISSING_KEY = "missing_key"

# The ``_verdict`` CASE branches that apply to every record, and the columns derived from it.
STRUCTURE_CHECK_CASES = f"""
    WHEN record_number = 0 THEN NULL
    WHEN record IS NULL THEN array('{OVERSIZED_RECORD}', 'over {MAX_RECORD_BYTES} bytes')
    WHEN size(fields) > size(header) THEN array('{TOO_MANY_FIELDS}', size(fields) || ' fields')"""
VALIDATION_RESULT_EXPRS = (
    "_verdict[0] AS reason",
    "_verdict[1] AS detail",
    "nvl2(_verdict, record, NULL) AS record",
)


class BadRecordError(ValueError):
    """Raised when a strict load encounters an invalid record or file."""


def split_into_records(files: DataFrame) -> DataFrame:
    """Return one row per record: its file, ``header``, ``record_number``, ``record`` and ``fields``."""
    records = _split_inline_files(files)
    if LARGE_FILE in files.columns:
        large_files = files.filter(F.isnotnull(LARGE_FILE)).select(
            *FILE_COLUMNS, f"{LARGE_FILE}.*"
        )
        if first_large_file := large_files.select("root").first():
            inline_records = _split_inline_files(files.filter(F.isnull(LARGE_FILE)))
            records = inline_records.unionByName(
                _split_large_files(large_files.drop("root"), first_large_file.root)
            )
    return records.withColumn(
        "fields", with_pushdown_barrier(split_fields(F.col("record")))
    )


def _split_inline_files(files: DataFrame) -> DataFrame:
    raw_records = with_pushdown_barrier(split_records(F.col("content")))
    records = (
        files.select(*FILE_COLUMNS, raw_records.alias("_records"))
        .withColumn("header", with_pushdown_barrier(split_fields(F.get("_records", 0))))
        .selectExpr(
            *FILE_COLUMNS, "header", "posexplode_outer(_records) AS (_place, record)"
        )
        .withColumn("record_number", F.expr("bigint(coalesce(_place, 0))"))
        .drop("_place")
    )
    # Repartition small scans only: one large file can skew a scan of few tasks, but not of many.
    cores = files.sparkSession.sparkContext.defaultParallelism
    if sizing.estimate_size_bytes(files) < cores * sizing.TASK_BYTES:
        return records.repartition(cores, "file_id", F.expr("record_number DIV 1000"))
    return records


def _split_large_files(files: DataFrame, root: str) -> DataFrame:
    records = read_large_files(root, files.select("uri"))
    header_records = records.filter("record_number = 0").select("uri", "record")
    headers = materialize(
        files.join(header_records, "uri", "left").withColumn(
            "header", split_fields(F.col("record"))
        )
    )
    data_records = records.filter("record_number > 0").join(
        headers.drop("record"), "uri"
    )
    return data_records.unionByName(headers.withColumn("record_number", F.lit(0))).drop(
        "uri"
    )


def validate_records(records: DataFrame, *tables: Table) -> DataFrame:
    """Cast the declared columns and add ``reason`` and ``detail``, both null for valid records.

    Each record is validated against the table matching its file name, in a single pass. Columns
    are matched by exact name against the file's header. Missing columns and the trailing fields
    of short records become null. A file whose header lacks a required column is rejected entirely.
    Only record 0 retains the ``header``, and only rejects retain their ``record``.
    """
    types = {name: dtype for table in tables for name, dtype in table.columns.items()}
    if any(
        types[name] != dtype
        for table in tables
        for name, dtype in table.columns.items()
    ):
        raise ValueError(
            "tables that are checked together must agree on their column types"
        )
    raw_columns = {name: f"_text_{index}" for index, name in enumerate(types)}
    formats = [pattern for table in tables for pattern in table.date_formats]
    typed_columns = {
        VALUE_PREFIX + name: parse_value(raw_columns[name], types[name], formats)
        for name in types
    }

    def extract_field(name: str) -> Column:
        value = F.get("fields", F.array_position("header", name).cast("int") - 1)
        file_names = [table.file_name for table in tables if name in table.columns]
        return (
            F.when(F.col("file_name").isin(file_names), value)
            if len(tables) > 1
            else value
        )

    invalid_columns = [
        F.when(F.expr(f"{raw_column} IS NOT NULL AND {value_of(name)} IS NULL"), name)
        for name, raw_column in raw_columns.items()
    ]
    missing_columns = [
        F.when(
            (F.col("file_name") == table.file_name) & ~F.array_contains("header", name),
            name,
        )
        for table in tables
        for name in table.required
    ]
    validation_sql = f"""CASE
        WHEN _absent != '' THEN array('{MISSING_COLUMN}', _absent)
        {STRUCTURE_CHECK_CASES}
        WHEN _unfit != '' THEN array('{INVALID_VALUE}', _unfit)
    END"""
    return (
        records.withColumn("header", F.expr("coalesce(header, array())"))
        .withColumns(
            {
                raw_column: extract_field(name)
                for name, raw_column in raw_columns.items()
            }
        )
        .withColumns(
            {
                raw_column: F.expr(missing_to_null_sql(raw_column))
                for raw_column in raw_columns.values()
            }
        )
        .withColumns(typed_columns)
        .withColumns(
            {
                "_unfit": F.concat_ws(", ", *invalid_columns),
                "_absent": F.concat_ws(", ", *missing_columns),
            }
        )
        .withColumn("_verdict", with_pushdown_barrier(F.expr(validation_sql)))
        .selectExpr(
            *FILE_COLUMNS,
            "record_number",
            *map(value_of, types),
            *VALIDATION_RESULT_EXPRS,
            "if(record_number = 0, header, NULL) AS header",
        )
    )


def value_of(name: str) -> str:
    """Return the quoted SQL identifier of a declared column in validated records."""
    return quote_identifier(VALUE_PREFIX + name)


def reject_missing_keys(validated_df: DataFrame, table: Table) -> DataFrame:
    """Reject otherwise valid records that have a null in any of the table's key columns."""
    null_keys = F.concat_ws(
        ", ", *[F.when(F.isnull(value_of(key)), key) for key in table.key]
    )
    should_reject = F.expr("reason IS NULL AND record_number > 0") & (null_keys != "")
    record_csv = F.to_csv(F.struct(*map(value_of, table.columns)), {"escape": '"'})
    reject_fields = {
        "reason": F.lit(MISSING_KEY),
        "detail": null_keys,
        "record": record_csv,
    }
    return validated_df.withColumns(
        {
            name: F.when(should_reject, value).otherwise(F.col(name))
            for name, value in reject_fields.items()
        }
    )


def get_valid_records(
    validated_df: DataFrame, table: Table, *provenance: str
) -> DataFrame:
    """Return a table's valid records: the ``provenance`` expressions, then its typed columns."""
    valid_df = validated_df.filter("reason IS NULL AND record_number > 0")
    table_df = valid_df.filter(F.col("file_name") == table.file_name)
    return table_df.selectExpr(
        *provenance, *[f"{value_of(n)} AS {quote_identifier(n)}" for n in table.columns]
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return rejected records with their reason and text. Record 0 represents the whole file."""
    return validated_df.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)


def raise_on_rejects(rejects: DataFrame) -> None:
    """Raise ``BadRecordError`` for one of the rejects, if there are any."""
    reject = rejects.first()
    if reject is not None:
        location = f"{reject.folder}/{reject.file_name}".lstrip("/")
        if reject.record_number:
            location += f", record {reject.record_number}"
        raise BadRecordError(f"{location}: {reject.reason} ({reject.detail})")
