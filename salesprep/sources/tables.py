"""Reading input tables from a source folder, in Parquet or CSV format."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesprep.execution import run_concurrently
from salesprep.functions.columns import nan_to_null, quote_identifiers
from salesprep.sources import records
from salesprep.sources.catalog import Table
from salesprep.sources.deliveries import read_files
from salesprep.storage.folders import Folder
from salesprep.storage.outputs import materialize, read_parquet_paths

PROVENANCE_COLUMNS = {"row_id": "record_number", "received_at": "received_at"}


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read the table from ``{name}.parquet`` in the source folder, falling back to its CSV file.

    NaN is converted to null. Raises ``FileNotFoundError`` if neither exists. A CSV file with an
    invalid record or a missing key column raises ``BadRecordError``; the loading jobs quarantine
    such records instead.
    """
    folder = Folder(spark, source)
    parquet_name = f"{table.name}.parquet"
    if folder.has(parquet_name):
        return nan_to_null(spark.read.parquet(folder.path_of(parquet_name)))
    if not folder.has(table.file_name):
        raise FileNotFoundError(
            f"{folder.path} holds neither {parquet_name} nor {table.file_name}"
        )

    # Materialize because operators scan their input repeatedly, and reparsing CSV is too slow.
    keyed_table = replace(table, required=table.key)
    validated_df = materialize(
        records.validate_records(read_records(folder, table.file_name), keyed_table)
    )
    records.raise_on_rejects(records.get_rejected_records(validated_df))
    provenance = [name for name in table.provenance if name not in table.columns]
    df = records.get_valid_records(
        validated_df,
        table,
        *[f"{PROVENANCE_COLUMNS[name]} AS {name}" for name in provenance],
    )
    trailing_columns = ["received_at"] if "received_at" in provenance else []
    return df.selectExpr(
        *quote_identifiers(df.drop(*trailing_columns).columns), *trailing_columns
    )


def read_stored_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read the table from ``{name}.parquet``, or return an empty DataFrame if it does not exist."""
    if Folder(spark, source).has(f"{table.name}.parquet"):
        return read_table(spark, source, table)
    column_types = {"row_id": "bigint", **table.columns, "received_at": "timestamp_ntz"}
    column_names = [
        name for name in column_types if name in (*table.columns, *table.provenance)
    ]
    schema = StructType.fromDDL(
        ", ".join(f"{name} {column_types[name]}" for name in column_names)
    )
    return read_parquet_paths(spark, [], schema)


def read_tables(spark: SparkSession, source: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from one folder concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, source, table) for table in tables]
    )


def read_records(folder: Folder, file_name: str) -> DataFrame:
    """Read the records of one CSV file, numbered in file order."""
    path = folder.path_of(file_name)
    if not folder.has(file_name):
        raise FileNotFoundError(f"{path} does not exist")
    return records.split_into_records(read_files(folder, path))
