"""Join and prepare the weekly and daily datasets.

Inputs in the source folder can be Parquet tables or CSV files; see ``read_table``.
Joins are null-safe (null keys match each other) unless ``match_nulls`` is false.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.functions.columns import require_columns
from salesprep.operators.filling import fill_forward
from salesprep.operators.row_features import add_calendar, parse_date_column
from salesprep.operators.series import Series
from salesprep.plans import retail
from salesprep.plans.profiling import validation_report
from salesprep.sources.catalog import (
    DEPT_HORIZON,
    DEPT_SALES,
    INVENTORY,
    PRODUCT_SALES,
    PRODUCTS,
    STORE_FEATURES,
    STORES,
)
from salesprep.sources.tables import read_table, read_tables
from salesprep.storage.outputs import union_all
from salesprep.storage.runs import open_run
from salesprep.tuning import with_tuned_session

# Output tables of run_all_preparation, mapped to the amount column checked in its summary.
AMOUNT_COLUMN_BY_TABLE = {
    "prepared_store_sales": "weekly_sales",
    "prepared_product_sales": "revenue",
    "sales_inventory": "revenue",
}


def store_department_history(
    spark: SparkSession, source: str, *, store: int = 1, dept: int = 1
) -> DataFrame:
    """Return the raw weekly sales rows for one store and department."""
    sales = read_table(spark, source, DEPT_SALES)
    return sales.filter((F.col("store") == store) & (F.col("dept") == dept))


def join_features(
    spark: SparkSession, source: str, *, strict: bool = False, match_nulls: bool = True
) -> DataFrame:
    """Join weekly sales to store features on store and date, without filling nulls."""
    tables = read_tables(spark, source, DEPT_SALES, STORE_FEATURES)
    return retail.with_conditions(*tables, strict, match_nulls)


def join_stores(
    spark: SparkSession, source: str, *, strict: bool = False, match_nulls: bool = True
) -> DataFrame:
    """Join weekly sales to store features and the store master, without filling nulls."""
    weekly_sales = join_features(spark, source, strict=strict, match_nulls=match_nulls)
    return retail.with_stores(
        weekly_sales, read_table(spark, source, STORES), match_nulls
    )


def join_products(
    spark: SparkSession, source: str, *, match_nulls: bool = True
) -> DataFrame:
    """Join daily sales to the product master, without filling nulls."""
    return retail.with_products(
        *read_tables(spark, source, PRODUCT_SALES, PRODUCTS), match_nulls
    )


def merge_sales_inventory(
    spark: SparkSession, source: str, *, match_nulls: bool = True
) -> DataFrame:
    """Join daily sales to inventory on store, product and date."""
    return retail.with_inventory(
        *read_tables(spark, source, PRODUCT_SALES, INVENTORY), match_nulls
    )


def prepare_store_sales(
    spark: SparkSession, source: str, *, strict: bool = False, match_nulls: bool = True
) -> DataFrame:
    """Join the weekly tables, forward-fill in file order and add calendar features.

    All nulls, including keys and dates, are forward-filled, even across stores. With
    ``strict``, an unparseable date fails the job instead of being treated as null.
    """
    return _read_and_prepare_weekly_sales(
        spark, source, retail.JOINED_FILE_ORDER_SERIES, strict, match_nulls
    )


def prepare_store_sales_by_series(
    spark: SparkSession, source: str, *, strict: bool = False, match_nulls: bool = True
) -> DataFrame:
    """Join weekly tables and fill nulls per store and department to avoid cross-series leakage."""
    return _read_and_prepare_weekly_sales(
        spark, source, retail.JOINED_STORE_DEPT_SERIES, strict, match_nulls
    )


def prepare_product_sales(
    spark: SparkSession,
    source: str,
    *,
    exclude: Sequence[str] = (),
    match_nulls: bool = True,
) -> DataFrame:
    """Join daily sales to products, mean-impute numeric columns and add calendar features."""
    tables = read_tables(spark, source, PRODUCT_SALES, PRODUCTS)
    return retail.prepare_daily_sales(*tables, exclude=exclude, match_nulls=match_nulls)


def prepare_sales_without_products(
    spark: SparkSession, source: str, *, exclude: Sequence[str] = ()
) -> DataFrame:
    """Mean-impute numeric daily sales columns and add calendar features, with no product join."""
    return retail.prepare_daily_sales(
        read_table(spark, source, PRODUCT_SALES), exclude=exclude
    )


def prepare_forecast_horizon(spark: SparkSession, source: str) -> DataFrame:
    """Add the store, condition and calendar columns used in training to the forecast horizon.

    Indicators such as CPI are not yet published for those weeks, so the condition columns are
    forward-filled per store before the join.
    """
    features = parse_date_column(read_table(spark, source, STORE_FEATURES))
    features = fill_forward(
        features, retail.WEEKLY_STORE_SERIES, retail.CONDITION_COLUMNS
    )
    horizon = retail.with_conditions(read_table(spark, source, DEPT_HORIZON), features)
    horizon = retail.with_stores(horizon, read_table(spark, source, STORES))
    return add_calendar(retail.zero_fill_markdowns(horizon)).drop(
        *retail.WEEKLY_ID_COLUMNS
    )


@with_tuned_session(DEPT_SALES, STORE_FEATURES, PRODUCT_SALES, INVENTORY)
def run_all_preparation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate and prepare both datasets, write the results and summarise the saved tables.

    Nothing is written if an input or one of its key columns is missing. The job writes the three
    tables in ``AMOUNT_COLUMN_BY_TABLE`` plus ``validation_report``. Rerun with the same output
    folder to resume an interrupted run.
    """
    weekly_specs = (DEPT_SALES, STORE_FEATURES, STORES)
    daily_specs = (PRODUCT_SALES, INVENTORY, PRODUCTS)
    tables = read_tables(spark, source, *weekly_specs, *daily_specs)
    inputs = {table.name: df for table, df in zip(weekly_specs + daily_specs, tables)}
    for table in weekly_specs + daily_specs:
        order_columns = ["row_id"] if table in weekly_specs else []
        require_columns(inputs[table.name], [*order_columns, *table.key], table.name)
    *weekly_tables, sales, inventory, products = tables

    def build_store_sales() -> DataFrame:
        return retail.prepare_weekly_sales(
            *retail.join_weekly_sales(*weekly_tables, retail.JOINED_FILE_ORDER_SERIES)
        )

    run = open_run(spark, output, "run_all_preparation", source)
    saved_tables = run.tables(
        validation_report=lambda: validation_report(inputs),
        prepared_store_sales=build_store_sales,
        prepared_product_sales=lambda: retail.prepare_daily_sales(sales, products),
        sales_inventory=lambda: retail.with_inventory(sales, inventory),
    )
    return union_all(
        [
            saved_tables[name].selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"count(*) - count({amount_column}) AS missing_amounts",
                f"sum({amount_column}) AS amount_total",
            )
            for name, amount_column in AMOUNT_COLUMN_BY_TABLE.items()
        ]
    )


def _read_and_prepare_weekly_sales(
    spark: SparkSession, source: str, series: Series, strict: bool, match_nulls: bool
) -> DataFrame:
    tables = read_tables(spark, source, DEPT_SALES, STORE_FEATURES, STORES)
    joined, partitioned_series = retail.join_weekly_sales(
        *tables, series, strict=strict, match_nulls=match_nulls
    )
    return retail.prepare_weekly_sales(joined, partitioned_series)
