"""CSV records with a date column and an otherwise unknown schema that varies between files.

Each record stores its values as an array in header order. A single aggregation over all values
infers the column types of each file, and the small result is joined back to the records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import with_pushdown_barrier
from salesprep.functions.csv_text import (
    MISSING_TOKENS,
    parse_value,
    missing_to_null_sql,
)
from salesprep.functions.dates import parse_datetime
from salesprep.operators.fitted import FITTED_COLUMN, FittedStatistics, fitted_statistic
from salesprep.sources import records

DATE = "date"
MAX_COLUMNS = 2_000


def validate_dated_records(
    records_df: DataFrame, date_formats: Sequence[str]
) -> DataFrame:
    """Return the records with their ``date``, ``header``, ``values`` and any reject ``reason``.

    A file is rejected if it has no date column, and a record if its date cannot be parsed.
    """
    raw_date_sql = missing_to_null_sql(
        f"get(fields, int(array_position(header, '{DATE}')) - 1)"
    )
    validation_sql = f"""CASE
        WHEN NOT coalesce(array_contains(header, '{DATE}'), false)
            THEN array('{records.MISSING_COLUMN}', '{DATE}')
        {records.STRUCTURE_CHECK_CASES}
        WHEN _written IS NOT NULL AND {DATE} IS NULL THEN array('{records.INVALID_VALUE}', '{DATE}')
    END"""
    values = F.transform(
        "fields", lambda field: F.when(~field.isin(*MISSING_TOKENS), field)
    )
    return (
        records_df.withColumn("_written", with_pushdown_barrier(F.expr(raw_date_sql)))
        .withColumn(
            DATE, with_pushdown_barrier(parse_datetime(F.col("_written"), date_formats))
        )
        .withColumns({"_verdict": F.expr(validation_sql), "values": values})
        .selectExpr(
            *records.FILE_COLUMNS,
            "record_number",
            DATE,
            "header",
            "values",
            *records.VALIDATION_RESULT_EXPRS,
        )
    )


def profile_files(df: DataFrame) -> DataFrame:
    """Compute the type, null count and summary statistics of each column of each file.

    If a header repeats a column name, only the first occurrence is used.
    """
    value = F.col("value")
    number = F.col("number")
    day = F.col("day")
    is_date = F.col("column_name") == DATE
    cells = (
        df.selectExpr("*", "posexplode(header) AS (place, column_name)")
        .filter("array_position(header, column_name) = place + 1")
        .withColumns(
            {"value": F.get("values", "place"), "day": F.when(is_date, F.col(DATE))}
        )
        .withColumn(
            "number",
            with_pushdown_barrier(F.when(~is_date, parse_value("value", "double"))),
        )
    )
    is_numeric = F.count(number) == F.count(value)
    dtype = (
        F.when(is_date, "timestamp_ntz").when(is_numeric, "double").otherwise("string")
    )
    aggregations = {"min": F.min, "max": F.max, "mean": F.avg, "std": F.stddev_samp}
    return cells.groupBy("file_id", "place", "column_name").agg(
        dtype.alias("data_type"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("missing_values"),
        *[
            F.when(is_numeric, agg_func(number)).alias(name)
            for name, agg_func in aggregations.items()
        ],
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


def with_filled_values(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Add the ``numbers`` and ``texts`` arrays and their column names.

    Missing numbers are imputed with the column's mean within the same file.
    """

    def collect_columns(dtype: str) -> Column:
        column = F.when(
            F.col("data_type") == dtype, F.struct("place", "column_name", "mean")
        )
        return F.sort_array(F.collect_list(column)).alias(dtype)

    def get_text(column: Column) -> Column:
        return F.get("values", column["place"])

    def get_imputed_number(column: Column) -> Column:
        return F.coalesce(get_text(column).try_cast("double"), column["mean"])

    file_schemas = profile.groupBy("file_id").agg(
        collect_columns("double"), collect_columns("string")
    )
    array_columns = {
        "numeric_names": fitted_statistic("double")["column_name"],
        "numbers": F.transform(fitted_statistic("double"), get_imputed_number),
        "text_names": fitted_statistic("string")["column_name"],
        "texts": F.transform(fitted_statistic("string"), get_text),
    }
    return (
        FittedStatistics(file_schemas, ["file_id"])
        .attach(df)
        .withColumns(array_columns)
        .drop(FITTED_COLUMN)
    )


def expand_arrays_to_columns(imputed_df: DataFrame, profile: DataFrame) -> DataFrame:
    """Expand the value arrays into one named column per source column.

    A column is a string if it is a string in any file. Case-insensitive name collisions are
    resolved by appending underscores.
    """
    is_numeric = F.every(F.col("data_type") == "double")
    types_df = (
        profile.filter(F.col("column_name") != DATE)
        .groupBy("column_name")
        .agg(is_numeric)
    )
    numeric_flags = dict(types_df.take(MAX_COLUMNS + 1))
    if len(numeric_flags) > MAX_COLUMNS:
        raise ValueError(f"the files have more than {MAX_COLUMNS} different columns")
    fixed_columns = imputed_df.drop(
        "numeric_names", "numbers", "text_names", "texts"
    ).columns
    used_names, columns = {"", *fixed_columns}, []
    for name in sorted(numeric_flags, key=lambda name: (name != name.lower(), name)):
        number = F.get(
            "numbers", F.array_position("numeric_names", name).cast("int") - 1
        )
        text = F.get("texts", F.array_position("text_names", name).cast("int") - 1)
        alias = name
        while alias.lower() in used_names:
            alias += "_"
        used_names.add(alias.lower())
        columns.append(
            (
                number if numeric_flags[name] else F.nvl(text, number.cast("string"))
            ).alias(alias)
        )
    return imputed_df.select(*fixed_columns, *columns)
