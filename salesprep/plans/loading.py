"""Load delivered CSV files into typed tables.

Each job writes its valid rows and a ``rejects`` table listing what was rejected and why. With
``strict``, any reject raises ``BadRecordError`` and nothing is written. Duplicate records and
redelivered files are not deduplicated.

Dates must be in yyyy-MM-dd format unless ``date_formats`` lists Spark date patterns, in which
case a trailing time is accepted and dropped. To keep times and undeclared columns, see
``prepare_open_schema_sales``.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.execution import cached
from salesprep.functions.columns import as_name_tuple
from salesprep.sources import records
from salesprep.sources.catalog import (
    INVENTORY,
    PRODUCT_SALES,
    PRODUCTS,
    WEEKLY_TABLES,
    Table,
)
from salesprep.sources.deliveries import filter_complete_folders, read_deliveries
from salesprep.storage.outputs import union_all
from salesprep.storage.runs import open_run

logger = logging.getLogger(__name__)


def load_sales_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    strict: bool = False,
    file_name: str = PRODUCT_SALES.file_name,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load every sales file into the ``product_sales`` table, with parsed dates."""
    table = replace(
        PRODUCT_SALES, file_name=file_name, date_formats=as_name_tuple(date_formats)
    )
    return _load_table(spark, source, output, table, strict)


def load_inventory_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    strict: bool = False,
    file_name: str = INVENTORY.file_name,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load every inventory file into the ``inventory`` table, with parsed dates."""
    table = replace(
        INVENTORY, file_name=file_name, date_formats=as_name_tuple(date_formats)
    )
    return _load_table(spark, source, output, table, strict)


def load_product_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    strict: bool = False,
    file_name: str = PRODUCTS.file_name,
) -> DataFrame:
    """Load every products file into the ``products`` table, preserving multi-line text."""
    return _load_table(
        spark, source, output, replace(PRODUCTS, file_name=file_name), strict
    )


def load_store_dataset(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Load folders of train, test, features and stores files into the four weekly tables.

    Dates remain strings. A folder missing any of the files is reported as an error and skipped.
    Returns the union of the four saved tables, with each row's ``file_name``.
    """
    file_names = [table.file_name for table in WEEKLY_TABLES]
    files, missing_files = filter_complete_folders(
        read_deliveries(spark, source, file_names), file_names
    )
    if incomplete_count := missing_files.select("folder").distinct().count():
        logger.error(
            "%d folder(s) lack one of %s and are left out",
            incomplete_count,
            ", ".join(file_names),
        )

    saved_tables = _write_tables_and_rejects(
        files, WEEKLY_TABLES, source, output, strict, [missing_files]
    )
    return union_all(
        [
            df.select(
                "file_id", F.lit(table.file_name).alias("file_name"), *table.columns
            )
            for table, df in zip(WEEKLY_TABLES, saved_tables)
        ]
    )


def _load_table(
    spark: SparkSession, source: str, output: str | None, table: Table, strict: bool
) -> DataFrame:
    files = read_deliveries(spark, source, [table.file_name])
    return _write_tables_and_rejects(files, [table], source, output, strict)[0]


def _write_tables_and_rejects(
    files: DataFrame,
    tables: Sequence[Table],
    source: str,
    output: str | None,
    strict: bool,
    extra_rejects: Sequence[DataFrame] = (),
) -> list[DataFrame]:
    """Write each table's valid records and all rejects, parsing the CSV text only once."""
    with cached(
        records.validate_records(records.split_into_records(files), *tables)
    ) as validated:
        rejects = union_all([records.get_rejected_records(validated), *extra_rejects])
        if strict:
            records.raise_on_rejects(rejects)
        valid_by_table = {
            table.name: records.get_valid_records(validated, table, "file_id")
            for table in tables
        }
        file_config = {
            table.file_name: [table.name, *table.date_formats] for table in tables
        }
        run = open_run(files.sparkSession, output, "load", source, files=file_config)
        saved_tables = run.tables(**valid_by_table, rejects=rejects)
    return [saved_tables[table.name] for table in tables]
