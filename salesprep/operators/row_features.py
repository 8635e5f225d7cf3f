"""Row-level features: parsed dates, calendar features and interaction terms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StringType

from salesprep.functions.columns import column_by_name, number, require_columns
from salesprep.functions.dates import (
    is_weekend,
    parse_iso_date,
    parse_timestamp_ntz,
    encode_cyclical,
)

# Calendar features use the calendar year and the ISO week, with Monday as day 0.
CALENDAR_FEATURES = {
    "year": F.year,
    "month": F.month,
    "week": F.weekofyear,
    "day_of_week": F.weekday,
    "quarter": F.quarter,
}
SEASONAL_FEATURES = {
    "day_of_year": F.dayofyear,
    "week_of_year": F.weekofyear,
    "month": F.month,
    "quarter": F.quarter,
    "day_of_week": F.weekday,
}
# Periods of the seasonal features that also get a cyclical (sine/cosine) encoding.
CYCLE_PERIODS = {"month": 12, "day_of_week": 7}


def parse_date_column(
    df: DataFrame,
    column: str = "date",
    *,
    to: str = "date",
    pattern: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse a string column as ``date`` or ``timestamp_ntz``; other types are left unchanged.

    Values must match yyyy-MM-dd exactly unless a Spark datetime ``pattern`` is given. Invalid
    values become null or, with ``strict``, fail the job that evaluates them.
    """
    if to not in ("date", "timestamp_ntz"):
        raise ValueError(f"cannot parse dates to {to!r}: choose date or timestamp_ntz")
    require_columns(df, [column])
    if not isinstance(df.schema[column].dataType, StringType):
        return df
    text = column_by_name(column)
    parsed = (
        parse_timestamp_ntz(text, pattern) if pattern else parse_iso_date(text)
    ).cast(to)
    if strict:
        parse_error = F.raise_error(
            F.concat(F.lit(f"unreadable date in {column}: "), text)
        )
        parsed = F.when(text.isNotNull(), F.coalesce(parsed, parse_error))
    return df.withColumn(column, parsed)


def add_calendar(df: DataFrame, column: str = "date") -> DataFrame:
    """Add ``year``, ``month``, ``week``, ``day_of_week`` and ``quarter``; null for null dates."""
    date = column_by_name(column)
    features = {name: extract(date) for name, extract in CALENDAR_FEATURES.items()}
    return parse_date_column(df, column).withColumns(features)


def add_weekend_flag(df: DataFrame, column: str = "date") -> DataFrame:
    """Add ``is_weekend``: 1 for Saturday and Sunday, 0 for other days and null dates."""
    return parse_date_column(df, column).withColumn(
        "is_weekend", is_weekend(column_by_name(column))
    )


def add_cycles(df: DataFrame, periods: Mapping[str, float]) -> DataFrame:
    """Add cyclical encodings ``{column}_sin`` and ``{column}_cos`` for each ``column: period``."""
    features = {}
    for name, period in periods.items():
        features[f"{name}_sin"], features[f"{name}_cos"] = encode_cyclical(
            column_by_name(name), period
        )
    return df.withColumns(features)


def add_seasons(df: DataFrame, column: str = "date") -> DataFrame:
    """Add seasonal date features, including cyclical encodings of month and day of week."""
    date = column_by_name(column)
    features = {name: extract(date) for name, extract in SEASONAL_FEATURES.items()}
    return add_cycles(
        parse_date_column(df, column).withColumns(features), CYCLE_PERIODS
    )


def add_interactions(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add the product ``{a}_x_{b}`` of each column pair; later pairs may use earlier products.

    Pairs that reference a missing column are skipped, so one list can be reused across tables.
    Integer and boolean operands are cast to long, all others to double.
    """
    for a, b in pairs:
        if a in df.columns and b in df.columns:
            df = df.withColumn(
                f"{a}_x_{b}", _numeric_operand(df, a) * _numeric_operand(df, b)
            )
    return df


def _numeric_operand(df: DataFrame, name: str) -> Column:
    is_int_or_bool = isinstance(df.schema[name].dataType, (IntegralType, BooleanType))
    return column_by_name(name).cast("long") if is_int_or_bool else number(df, name)
