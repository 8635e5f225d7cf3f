"""Series definitions and DataFrame preparation steps for the weekly and daily datasets.

Steps that take ``group_by`` process each group, such as a delivery folder, as an independent
dataset. Joins are null-safe unless ``match_nulls`` is false.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import quote_identifiers
from salesprep.operators.filling import (
    fill_both_ways,
    fill_constant,
    fill_mean,
    join_and_fill_mean,
)
from salesprep.operators.joins import Join, join_tables, plan_join
from salesprep.operators.row_features import (
    add_calendar,
    add_interactions,
    add_seasons,
    add_weekend_flag,
    parse_date_column,
)
from salesprep.operators.series import ChunkedSeries, Series
from salesprep.operators.series_features import (
    Lags,
    Rolling,
    Trend,
    add_series_features,
)
from salesprep.sources.catalog import (
    INVENTORY,
    MARKDOWN_COLUMNS,
    PRODUCTS,
    STORE_FEATURES,
    STORES,
)

STORE_DEPT_KEY = ("store", "dept")
STORE_PRODUCT_KEY = ("store_id", "product_id")
WEEKLY_ID_COLUMNS = ("row_id", "features_row_id", "stores_row_id")
DAILY_ID_COLUMNS = ("row_id", "products_row_id")

# Columns that identify a row in weekly and daily outputs.
WEEKLY_BASE_COLUMNS = ("row_id", *STORE_DEPT_KEY, "date")
DAILY_BASE_COLUMNS = ("row_id", *STORE_PRODUCT_KEY, "date")

# Store conditions that carry over from week to week, unlike markdowns and holidays.
CONDITION_COLUMNS = ("temperature", "fuel_price", "cpi", "unemployment")

DATE_ORDER = ("date", "row_id")
STORE_DEPT_SERIES = Series(STORE_DEPT_KEY, DATE_ORDER)
JOINED_STORE_DEPT_SERIES = Series(STORE_DEPT_KEY, ("date", *WEEKLY_ID_COLUMNS))
WEEKLY_STORE_SERIES = Series("store", DATE_ORDER)
STORE_PRODUCT_SERIES = Series(STORE_PRODUCT_KEY, DATE_ORDER)
DAILY_STORE_SERIES = Series("store_id", DATE_ORDER)
GLOBAL_DATE_SERIES = Series(order=DATE_ORDER)
FILE_ORDER_SERIES = Series(order="row_id")
JOINED_FILE_ORDER_SERIES = Series(order=WEEKLY_ID_COLUMNS)


def with_conditions(
    weekly_df: DataFrame,
    features: DataFrame,
    strict: bool = False,
    match_nulls: bool = True,
) -> DataFrame:
    """Parse the dates in both tables and join the store features on store and date."""
    return _move_id_columns_first(
        _plan_conditions_join(weekly_df, features, (), strict, match_nulls).rows
    )


def with_stores(
    weekly_df: DataFrame, stores: DataFrame, match_nulls: bool = True
) -> DataFrame:
    """Join store master data to the weekly rows."""
    return _move_id_columns_first(
        _plan_stores_join(weekly_df, stores, (), match_nulls).rows
    )


def join_weekly_sales(
    sales: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    series: Series,
    lookback: int = 0,
    group_by: Sequence[str] = (),
    strict: bool = False,
    match_nulls: bool = True,
) -> tuple[DataFrame, ChunkedSeries]:
    """Join weekly sales to features and stores; return the result and its chunked ``series``.

    Chunk boundaries are computed from the sales alone to avoid executing the joins. If a join
    key fans out, expanding a few sales rows into a long series, the joined rows are used instead.
    """
    sales = parse_date_column(sales, strict=strict)
    conditions_join = _plan_conditions_join(
        sales, features, group_by, strict, match_nulls
    )
    stores_join = _plan_stores_join(conditions_join.rows, stores, group_by, match_nulls)
    joined = _move_id_columns_first(stores_join.rows)
    if conditions_join.explodes or stores_join.explodes:
        return joined, series.chunked(joined, lookback)
    null_ids = {
        name: F.lit(None).cast(joined.schema[name].dataType)
        for name in WEEKLY_ID_COLUMNS[1:]
    }
    # A boundary sale's joined rows sort at or before the boundary, so look back one extra sale.
    return joined, series.chunked(sales.withColumns(null_ids), lookback + 1)


def with_products(
    sales: DataFrame, products: DataFrame, match_nulls: bool = True
) -> DataFrame:
    """Join product master data to the sales."""
    products = products.withColumnRenamed("row_id", "products_row_id")
    return _move_id_columns_first(
        join_tables(sales, products, PRODUCTS.key, match_nulls=match_nulls)
    )


def with_inventory(
    sales: DataFrame, inventory: DataFrame, match_nulls: bool = True
) -> DataFrame:
    """Inner join sales to inventory on store, product and date."""
    return join_tables(
        sales, inventory, INVENTORY.key, "inner", match_nulls=match_nulls
    )


def zero_fill_markdowns(weekly_df: DataFrame) -> DataFrame:
    """Fill missing values with zero (no spend) in whichever markdown columns are present."""
    return fill_constant(weekly_df, MARKDOWN_COLUMNS, 0)


def prepare_weekly_sales(joined: DataFrame, series: Series) -> DataFrame:
    """Forward- and backward-fill joined weekly rows per series and add calendar features.

    Markdowns are zero-filled first so that one week's promotion is not carried into the next.
    """
    return add_calendar(fill_both_ways(zero_fill_markdowns(joined), series))


def prepare_daily_sales(
    sales: DataFrame,
    products: DataFrame | None = None,
    group_by: Sequence[str] = (),
    exclude: Sequence[str] = (),
    match_nulls: bool = True,
) -> DataFrame:
    """Join the products, if given, mean-impute numeric columns and add calendar features.

    Means are computed after the join, so product attributes are weighted by sales row count.
    Numeric keys are also imputed unless they are listed in ``exclude``.
    """
    excluded_columns = [*DAILY_ID_COLUMNS, *exclude]
    if products is None:
        filled = fill_mean(sales, by=group_by, exclude=excluded_columns)
    else:
        products = products.withColumnRenamed("row_id", "products_row_id")
        keys = [*group_by, *PRODUCTS.key]
        filled = join_and_fill_mean(
            sales, products, keys, group_by, excluded_columns, match_nulls
        )
    return add_weekend_flag(add_calendar(_move_id_columns_first(filled)))


def add_demand_features(
    sales: DataFrame, series: Series = STORE_PRODUCT_SERIES
) -> DataFrame:
    """Add default lag, rolling, trend and seasonal features and a lag-7 x discount interaction."""
    features = Lags("quantity"), Rolling("quantity"), Trend("quantity")
    features_df = add_seasons(add_series_features(sales, series, *features))
    return add_interactions(features_df, [("quantity_lag_7", "discount")])


def _plan_conditions_join(
    weekly_df: DataFrame,
    features: DataFrame,
    group_by: Sequence[str],
    strict: bool,
    match_nulls: bool,
) -> Join:
    weekly_df, features = (
        parse_date_column(df, strict=strict) for df in (weekly_df, features)
    )
    features = features.withColumnRenamed("row_id", "features_row_id")
    keys = [*group_by, *STORE_FEATURES.key]
    return plan_join(
        weekly_df, features, keys, suffixes=("", "_features"), match_nulls=match_nulls
    )


def _plan_stores_join(
    weekly_df: DataFrame, stores: DataFrame, group_by: Sequence[str], match_nulls: bool
) -> Join:
    stores = stores.withColumnRenamed("row_id", "stores_row_id")
    return plan_join(
        weekly_df, stores, [*group_by, *STORES.key], match_nulls=match_nulls
    )


def _move_id_columns_first(df: DataFrame) -> DataFrame:
    id_columns = [
        name for name in df.columns if name in (*WEEKLY_ID_COLUMNS, *DAILY_ID_COLUMNS)
    ]
    return df.selectExpr(
        *id_columns,
        *quote_identifiers(name for name in df.columns if name not in id_columns)
    )
