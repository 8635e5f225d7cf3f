"""Jobs that validate delivered CSV files and prepare each folder as a separate dataset."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.functions.columns import as_name_tuple
from salesprep.operators.joins import join_on
from salesprep.operators.ordering import add_row_index
from salesprep.operators.row_features import add_calendar, add_weekend_flag
from salesprep.operators.series import Series
from salesprep.plans import retail
from salesprep.sources import catalog, open_schema, records
from salesprep.sources.catalog import Table
from salesprep.sources.deliveries import (
    filter_complete_folders,
    get_latest_files,
    read_deliveries,
    require_any_file,
)
from salesprep.sources.inference import infer_column_types
from salesprep.storage.outputs import materialize, union_all
from salesprep.storage.runs import open_run

logger = logging.getLogger(__name__)

# The tables of a delivery that is to be joined. Each file's header must contain its join keys.
WEEKLY_DELIVERY = (
    replace(catalog.DEPT_SALES, required=("store", "date")),
    catalog.DEPT_HORIZON,
    replace(catalog.STORE_FEATURES, required=("store", "date")),
    replace(catalog.STORES, required=("store",)),
)
DAILY_DELIVERY = (
    replace(catalog.PRODUCT_SALES, required=("date", "product_id")),
    replace(catalog.PRODUCTS, required=("product_id",)),
)
FOLDER_KEY = ("folder",)


def infer_csv_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer the column types of every delivered CSV file to detect schema drift."""
    return infer_column_types(
        records.split_into_records(read_deliveries(spark, source))
    )


def delivery_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Count invalid records, missing keys and duplicate keys in each sales and inventory file."""
    tables = [
        replace(table, required=())
        for table in (catalog.PRODUCT_SALES, catalog.INVENTORY)
    ]
    key_columns = catalog.PRODUCT_SALES.key
    files_df = read_deliveries(
        spark, source, optional=[table.file_name for table in tables]
    )
    validated_df = records.validate_records(
        records.split_into_records(files_df), *tables
    )
    key_values = [records.value_of(name) for name in key_columns]
    is_valid = "is_record AND reason IS NULL"
    key_is_missing = " OR ".join(f"{value} IS NULL" for value in key_values)
    has_keys = F.array_size(F.array_except(F.lit(list(key_columns)), "header")) == 0

    def count_where(condition: str, weight: str = "copies") -> Column:
        return F.expr(f"sum(if({condition}, {weight}, 0))")

    return (
        validated_df.withColumn("is_record", F.col("record_number") > 0)
        .groupBy("file_id", "file_name", "is_record", "reason", *key_values)
        .agg(F.count("*").alias("copies"), F.max(has_keys).alias("has_keys"))
        .groupBy("file_id", "file_name")
        .agg(
            F.max("has_keys").alias("has_keys"),
            count_where("is_record").alias("records"),
            count_where(f"reason = '{records.TOO_MANY_FIELDS}'").alias(
                "overlong_records"
            ),
            count_where(f"reason != '{records.TOO_MANY_FIELDS}'").alias(
                "unfit_records"
            ),
            count_where(f"{is_valid} AND ({key_is_missing})").alias(
                "missing_key_records"
            ),
            count_where(is_valid, weight="copies - 1").alias("duplicate_key_records"),
        )
    )


def prepare_delivered_store_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Prepare weekly sales from raw files, processing each delivered folder independently.

    Uses the latest version of each of a folder's four files, and skips folders that lack a
    file or a join key. Missing values are filled in record order, given by ``position``. Writes
    ``prepared_store_sales`` and ``rejects``.
    """
    file_names = [table.file_name for table in WEEKLY_DELIVERY]
    files_df, missing_files_df = filter_complete_folders(
        read_deliveries(spark, source, file_names), file_names
    )
    validated_df = _validate_files(get_latest_files(files_df), WEEKLY_DELIVERY)

    def prepare() -> DataFrame:
        train_df, _, features_df, stores_df = _get_valid_records_with_folder(
            validated_df, WEEKLY_DELIVERY
        )
        rejected_headers_df = records.get_rejected_records(validated_df).filter(
            "record_number = 0"
        )
        train_df = join_on(
            train_df, rejected_headers_df.select("folder"), FOLDER_KEY, "anti"
        )
        record_order = Series(FOLDER_KEY, retail.WEEKLY_ID_COLUMNS)
        joined_df, series = retail.join_weekly_sales(
            train_df, features_df, stores_df, record_order, 0, FOLDER_KEY
        )
        prepared_df = retail.prepare_weekly_sales(joined_df, series)
        value_columns = prepared_df.drop(*series.columns).columns
        return add_row_index(prepared_df, series).select(
            "folder", "position", *value_columns
        )

    run = open_run(spark, output, "prepare_delivered_store_sales", source)
    output_tables = run.tables(
        prepared_store_sales=prepare,
        rejects=union_all(
            [records.get_rejected_records(validated_df), missing_files_df]
        ),
    )
    _log_rejected_files(output_tables["rejects"])
    return output_tables["prepared_store_sales"]


def prepare_delivered_product_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Prepare daily sales from raw files, processing each delivered folder independently.

    Uses each folder's latest sales file and, if present, its latest products file. Missing
    values are imputed with per-folder means, excluding the key columns. Writes
    ``prepared_product_sales`` and ``rejects``.
    """
    sales_file, products_file = (table.file_name for table in DAILY_DELIVERY)
    files_df = read_deliveries(spark, source, [sales_file], optional=[products_file])
    validated_df = _validate_files(get_latest_files(files_df), DAILY_DELIVERY)

    def prepare() -> DataFrame:
        sales_df, products_df = _get_valid_records_with_folder(
            validated_df, DAILY_DELIVERY
        )
        prepared_df = retail.prepare_daily_sales(
            sales_df, products_df, FOLDER_KEY, exclude=retail.STORE_PRODUCT_KEY
        )
        return prepared_df.drop(*retail.DAILY_ID_COLUMNS)

    run = open_run(spark, output, "prepare_delivered_product_sales", source)
    output_tables = run.tables(
        prepared_product_sales=prepare,
        rejects=records.get_rejected_records(validated_df),
    )
    _log_rejected_files(output_tables["rejects"])
    return output_tables["prepared_product_sales"]


def prepare_open_schema_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    file_names: Sequence[str] = ("sales.csv", "sales.csv.bak"),
    date_formats: Sequence[str] = ("yyyy-M-d", "M/d/yyyy", "yyyyMMdd"),
) -> DataFrame:
    """Load, profile and prepare sales exports with arbitrary schemas, each file independently.

    A column is numeric if all its values are, in which case missing values are imputed with the
    per-file mean. Dates may include a time of day. Writes ``column_profile`` (computed before
    imputation), ``rejects``, and ``prepared_sales`` with the original column names. The returned
    DataFrame has the same rows with the values in arrays, so its schema does not depend on the
    files.
    """
    names = as_name_tuple(file_names)
    formats = as_name_tuple(date_formats)
    files_df = read_deliveries(spark, source, optional=names)
    require_any_file(files_df, source, names)
    validated_df = materialize(
        open_schema.validate_dated_records(
            records.split_into_records(files_df), formats
        )
    )
    valid_df = validated_df.filter("reason IS NULL AND record_number > 0")
    run = open_run(
        spark, output, "prepare_open_schema_sales", source, names=names, formats=formats
    )
    profile_df = run.tables(
        column_profile=open_schema.profile_files(valid_df),
        rejects=records.get_rejected_records(validated_df),
    )["column_profile"]
    indexed_df = add_row_index(valid_df, Series("file_id", "record_number"))
    filled_df = open_schema.with_filled_values(indexed_df, profile_df).select(
        "file_id", "position", "date", "numeric_names", "numbers", "text_names", "texts"
    )
    prepared_df = materialize(add_weekend_flag(add_calendar(filled_df)))
    run.table(
        "prepared_sales",
        lambda: open_schema.expand_arrays_to_columns(prepared_df, profile_df),
    )
    return prepared_df


def _validate_files(files_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    return materialize(
        records.validate_records(records.split_into_records(files_df), *tables)
    )


def _get_valid_records_with_folder(
    validated_df: DataFrame, tables: Sequence[Table]
) -> list[DataFrame]:
    return [
        records.get_valid_records(
            validated_df, table, "folder", "record_number AS row_id"
        )
        for table in tables
    ]


def _log_rejected_files(rejects_df: DataFrame) -> None:
    file_rejects_df = rejects_df.filter("coalesce(record_number, 0) = 0")
    for file_name, reason, count in (
        file_rejects_df.groupBy("file_name", "reason").count().collect()
    ):
        logger.error("%s is unusable in %d folder(s): %s", file_name, count, reason)
