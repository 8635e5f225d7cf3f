"""Single-step cleaning jobs: date parsing and missing value imputation."""

from pyspark.sql import DataFrame, SparkSession

from salesprep.operators.filling import fill_backward, fill_forward, fill_mean
from salesprep.operators.row_features import parse_date_column
from salesprep.plans import retail
from salesprep.sources.catalog import (
    DEPT_SALES,
    INVENTORY,
    PRODUCT_SALES,
    STORE_FEATURES,
)
from salesprep.sources.tables import read_table


def parse_dates(spark: SparkSession, source: str, *, strict: bool = False) -> DataFrame:
    """Parse weekly date strings as timestamps. Flag invalid values, or fail if ``strict``."""
    dates_df = read_table(spark, source, DEPT_SALES).selectExpr(
        "row_id", "date AS date_text", "date AS parsed"
    )
    return parse_date_column(
        dates_df, "parsed", to="timestamp_ntz", strict=strict
    ).selectExpr("*", "date_text IS NOT NULL AND parsed IS NULL AS unreadable")


def fill_markdowns(spark: SparkSession, source: str) -> DataFrame:
    """Fill missing markdowns in the store features with 0, since no record means no spend."""
    return retail.zero_fill_markdowns(read_table(spark, source, STORE_FEATURES))


def forward_fill(spark: SparkSession, source: str) -> DataFrame:
    """Forward-fill missing quantity, price and discount values for each store and product."""
    columns = ["quantity", "unit_price", "discount"]
    sales_df = read_table(spark, source, PRODUCT_SALES).select(
        *retail.DAILY_BASE_COLUMNS, *columns
    )
    return fill_forward(sales_df, retail.STORE_PRODUCT_SERIES, columns)


def backward_fill(spark: SparkSession, source: str) -> DataFrame:
    """Backward-fill missing values in each store's weekly conditions."""
    features_df = parse_date_column(read_table(spark, source, STORE_FEATURES))
    weekly_df = features_df.select(
        "row_id", "store", "date", *retail.CONDITION_COLUMNS, "is_holiday"
    )
    return fill_backward(weekly_df, retail.WEEKLY_STORE_SERIES)


def mean_fill(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing numeric inventory values with column means, excluding the key columns."""
    return fill_mean(read_table(spark, source, INVENTORY), exclude=INVENTORY.key)


def mean_fill_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing quantity, price and revenue values with the per-product mean."""
    columns = ["quantity", "unit_price", "revenue"]
    sales_df = read_table(spark, source, PRODUCT_SALES).select(
        *retail.DAILY_BASE_COLUMNS, *columns
    )
    return fill_mean(sales_df, columns, by=["product_id"])
