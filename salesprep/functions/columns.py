"""Helpers for referencing columns and normalizing NaN to null.

Spark treats NaN as a value: it is counted, propagates through averages and sorts above every
number. In sales exports it means "unknown", so operators read their input through these helpers.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name for SQL."""
    return [quote_identifier(name) for name in names]


def column_by_name(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote_identifier(name))


def as_name_tuple(names: str | Iterable[str]) -> tuple[str, ...]:
    """Normalize a single name or an iterable of names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the table"
) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks the column(s) {', '.join(missing)}")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return numeric column names, including keys. Booleans, strings and dates are not numeric."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in as_name_tuple(exclude)
    ]


def _can_be_nan(df: DataFrame, name: str) -> bool:
    require_columns(df, [name])
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def nan_as_null_sql(df: DataFrame, name: str) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    return (
        f"nanvl({quote_identifier(name)}, NULL)"
        if _can_be_nan(df, name)
        else quote_identifier(name)
    )


def nan_as_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, preserving its data type."""
    return F.expr(nan_as_null_sql(df, name))


def number(df: DataFrame, name: str) -> Column:
    """Cast the column to double, replacing NaN with null."""
    return F.expr(f"CAST({nan_as_null_sql(df, name)} AS DOUBLE)")


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = column_by_name(name).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given columns (all columns by default)."""
    names = [name for name in columns or df.columns if _can_be_nan(df, name)]
    return (
        df.withColumns({name: nan_as_null(df, name) for name in names}) if names else df
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown.

    Spark pushes a filter through a projection by inlining the expression at every reference,
    but cannot push it below a generator it depends on. Use the result as a top-level column.
    """
    return F.explode(F.array(value))
