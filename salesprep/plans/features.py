"""Feature tables for forecasting.

Series are ordered by date (nulls last), then by row id. The ``whole_table`` jobs treat all
rows as a single series, so their windows span store and product boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.operators import row_features
from salesprep.operators.series import Series
from salesprep.operators.series_features import (
    DEFAULT_LAGS,
    DEFAULT_TREND_WINDOW,
    DEFAULT_WINDOWS,
    Lags,
    Rolling,
    Trend,
    add_series_features,
)
from salesprep.plans import retail
from salesprep.plans.retail import (
    GLOBAL_DATE_SERIES,
    STORE_DEPT_SERIES,
    STORE_PRODUCT_SERIES,
    DAILY_BASE_COLUMNS,
    WEEKLY_BASE_COLUMNS,
)
from salesprep.sources.catalog import (
    DEPT_SALES,
    INVENTORY,
    PRODUCT_SALES,
    STORE_FEATURES,
    STORES,
)
from salesprep.sources.tables import read_table, read_tables
from salesprep.storage.runs import open_run
from salesprep.tuning import with_tuned_session

INTERACTION_PAIRS = (
    ("quantity", "unit_price"),
    ("unit_price", "discount"),
    ("quantity_x_unit_price", "discount"),
    ("quantity", "quantity"),
    ("quantity", "footfall"),
)
LONG_WINDOW_SIZES = (91, 365)


def calendar_features(spark: SparkSession, source: str) -> DataFrame:
    """Add year, month, ISO week, weekday, quarter and the weekend flag to every daily sale."""
    dates = read_table(spark, source, PRODUCT_SALES).select("row_id", "date")
    return row_features.add_weekend_flag(row_features.add_calendar(dates))


def seasonal_features(spark: SparkSession, source: str) -> DataFrame:
    """Add date parts and their cyclical encodings to every daily sale."""
    dates = read_table(spark, source, PRODUCT_SALES).select("row_id", "date")
    return row_features.add_seasons(dates)


def interaction_features(
    spark: SparkSession,
    source: str,
    *,
    pairs: Sequence[tuple[str, str]] = INTERACTION_PAIRS,
) -> DataFrame:
    """Multiply pairs of daily sales columns, skipping pairs that reference a missing column."""
    sales = read_table(spark, source, PRODUCT_SALES)
    input_columns = [name for name in sales.columns if name != "row_id"]
    return row_features.add_interactions(sales, pairs).drop(*input_columns)


def lag_features(
    spark: SparkSession, source: str, *, lags: Sequence[int] = DEFAULT_LAGS
) -> DataFrame:
    """Add lags of weekly sales per store and department."""
    return add_series_features(
        _read_weekly_sales(spark, source), STORE_DEPT_SERIES, Lags("weekly_sales", lags)
    )


def lead_targets(
    spark: SparkSession, source: str, *, leads: Sequence[int] = DEFAULT_LAGS
) -> DataFrame:
    """Add leads of quantity per store and product as forecast targets."""
    lags = Lags("quantity", [0, *[-lead for lead in leads]])
    targets = add_series_features(
        _read_daily_sales(spark, source, "quantity"), STORE_PRODUCT_SERIES, lags
    )
    rename_map = {f"quantity_lag_{-lead}": f"quantity_lead_{lead}" for lead in leads}
    return targets.drop("quantity").withColumnsRenamed(rename_map)


def rolling_features(
    spark: SparkSession, source: str, *, windows: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """Add rolling mean, standard deviation, min and max of quantity per store and product."""
    daily_sales = _read_daily_sales(spark, source, "quantity")
    return add_series_features(
        daily_sales, STORE_PRODUCT_SERIES, Rolling("quantity", windows)
    )


def past_only_rolling_features(
    spark: SparkSession, source: str, *, windows: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """Add rolling weekly sales statistics that exclude the current row to avoid target leakage."""
    lagged_rolling = Rolling("weekly_sales", windows, lag=1)
    return add_series_features(
        _read_weekly_sales(spark, source), STORE_DEPT_SERIES, lagged_rolling
    ).drop("weekly_sales")


def long_window_features(
    spark: SparkSession, source: str, *, windows: Sequence[int] = LONG_WINDOW_SIZES
) -> DataFrame:
    """Add quarter-long and year-long rolling statistics of revenue per store and product."""
    daily_sales = _read_daily_sales(spark, source, "revenue")
    return add_series_features(
        daily_sales, STORE_PRODUCT_SERIES, Rolling("revenue", windows)
    )


def rolling_trend(
    spark: SparkSession, source: str, *, window: int = DEFAULT_TREND_WINDOW
) -> DataFrame:
    """Add the rolling slope of weekly sales per store and department."""
    trend = Trend("weekly_sales", window)
    return add_series_features(
        _read_weekly_sales(spark, source), STORE_DEPT_SERIES, trend
    )


def lag_features_whole_table(
    spark: SparkSession, source: str, *, lags: Sequence[int] = DEFAULT_LAGS
) -> DataFrame:
    """Add lags of revenue, treating all daily sales as a single series."""
    return add_series_features(
        _read_daily_revenue(spark, source), GLOBAL_DATE_SERIES, Lags("revenue", lags)
    )


def rolling_features_whole_table(
    spark: SparkSession, source: str, *, windows: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """Add rolling statistics of revenue, treating all daily sales as a single series."""
    return add_series_features(
        _read_daily_revenue(spark, source),
        GLOBAL_DATE_SERIES,
        Rolling("revenue", windows),
    )


def rolling_trend_whole_table(
    spark: SparkSession, source: str, *, window: int = DEFAULT_TREND_WINDOW
) -> DataFrame:
    """Add the rolling slope of revenue, treating all daily sales as a single series."""
    return add_series_features(
        _read_daily_revenue(spark, source), GLOBAL_DATE_SERIES, Trend("revenue", window)
    )


def store_daily_features(spark: SparkSession, source: str) -> DataFrame:
    """Sum quantity by store and date, then add lag, rolling and trend features."""
    daily_totals = (
        read_table(spark, source, PRODUCT_SALES)
        .filter("date IS NOT NULL")
        .groupBy("store_id", "date")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return add_series_features(
        daily_totals,
        Series("store_id", "date", short=True),
        Lags("quantity", [1, 7]),
        Rolling("quantity", [7], ["mean", "std"]),
        Trend("quantity"),
    )


def sales_stock_features(
    spark: SparkSession, source: str, *, match_nulls: bool = True
) -> DataFrame:
    """Compute days of cover: inventory quantity divided by rolling mean demand.

    The rolling mean is computed before the join so it includes days with no inventory record.
    """
    rolling_demand = Rolling("quantity", [7], ["mean"])
    (mean_column,) = rolling_demand.names
    sales = add_series_features(
        _read_daily_sales(spark, source, "quantity"),
        STORE_PRODUCT_SERIES,
        rolling_demand,
    )
    return retail.with_inventory(
        sales, read_table(spark, source, INVENTORY), match_nulls
    ).selectExpr(
        *DAILY_BASE_COLUMNS,
        "quantity_x",
        "quantity_y",
        mean_column,
        f"if({mean_column} > 0, quantity_y / {mean_column}, NULL) AS days_of_cover",
    )


def weekly_feature_table(
    spark: SparkSession, source: str, output: str | None = None, *, window: int = 30
) -> DataFrame:
    """Write ``weekly_features``: sales with store, calendar, lag, rolling and trend features."""

    def build_features() -> DataFrame:
        tables = read_tables(spark, source, DEPT_SALES, STORE_FEATURES, STORES)
        joined, series = retail.join_weekly_sales(
            *tables, retail.JOINED_STORE_DEPT_SERIES, window - 1
        )
        weekly_sales = joined.drop(
            *retail.CONDITION_COLUMNS, "is_holiday", "is_holiday_features"
        )
        return add_series_features(
            row_features.add_calendar(retail.zero_fill_markdowns(weekly_sales)),
            series,
            Lags("weekly_sales", [1]),
            Rolling("weekly_sales", [window], ["mean", "std"]),
            Trend("weekly_sales", window),
        )

    run = open_run(spark, output, "weekly_feature_table", source, window=window)
    return run.table("weekly_features", build_features)


@with_tuned_session(PRODUCT_SALES)
def product_feature_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``product_features``: all default quantity features per store and product."""
    daily_sales = _read_daily_sales(spark, source, "quantity", "discount")
    run = open_run(spark, output, "product_feature_table", source)
    return run.table(
        "product_features",
        lambda: retail.add_demand_features(daily_sales).drop("discount"),
    )


def _read_weekly_sales(spark: SparkSession, source: str) -> DataFrame:
    sales = read_table(spark, source, DEPT_SALES)
    return row_features.parse_date_column(sales).select(
        *WEEKLY_BASE_COLUMNS, "weekly_sales"
    )


def _read_daily_sales(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return read_table(spark, source, PRODUCT_SALES).select(
        *DAILY_BASE_COLUMNS, *columns
    )


def _read_daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, PRODUCT_SALES).select("row_id", "date", "revenue")
