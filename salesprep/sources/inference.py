"""Schema inference for CSV files without a declared schema, based on every record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.functions.csv_text import parse_value_sql, missing_to_null_sql
from salesprep.sources.catalog import Table
from salesprep.sources.tables import read_records
from salesprep.storage.folders import Folder

# A missing value rules out bigint and boolean, and an all-null column is inferred as double.
NARROWEST_TYPE = """CASE
    WHEN missing_values = 0 AND all_bigint THEN 'bigint'
    WHEN all_double THEN 'double'
    WHEN missing_values = 0 AND all_boolean THEN 'boolean'
    ELSE 'string'
END"""


def infer_column_types(records: DataFrame) -> DataFrame:
    """Return ``missing_values`` and ``data_type`` for each column of each file with data records.

    Records with more fields than their header are ignored.
    """
    values_df = (
        records.filter("record_number > 0 AND size(fields) <= size(header)")
        .selectExpr(
            "file_id", "fields", "posexplode(header) AS (position, column_name)"
        )
        .withColumn("value", F.expr(missing_to_null_sql("get(fields, position)")))
    )
    type_checks = [
        F.expr(
            f"every(value IS NULL OR {parse_value_sql('value', dtype)} IS NOT NULL) AS all_{dtype}"
        )
        for dtype in ("bigint", "double", "boolean")
    ]
    group_columns = ["file_id", "position", "column_name"]
    return (
        values_df.groupBy(*group_columns)
        .agg(F.expr("count_if(value IS NULL) AS missing_values"), *type_checks)
        .selectExpr(*group_columns, "missing_values", f"{NARROWEST_TYPE} AS data_type")
    )


def infer_table(spark: SparkSession, source: str, file_name: str) -> Table:
    """Infer a table definition with all columns of a CSV file, for use with ``read_table``."""
    types_df = infer_column_types(read_records(Folder(spark, source), file_name))
    columns: dict[str, str] = {}
    for field in types_df.orderBy("position").collect():
        columns.setdefault(field.column_name, field.data_type)
    return Table(file_name.removesuffix(".csv"), file_name, columns, key=())
