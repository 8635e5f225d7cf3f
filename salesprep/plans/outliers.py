"""Outlier detection and treatment. Bounds are fitted once, before any values are modified."""

from pyspark.sql import DataFrame, SparkSession

from salesprep.operators.outliers import (
    IQR_MULTIPLIER,
    ZSCORE_THRESHOLD,
    add_zscores,
    compare_outlier_rules,
    iqr_bounds,
    treat_outliers,
    zscore_bounds,
)
from salesprep.operators.repeated_outliers import mark_repeated_outliers
from salesprep.plans import retail
from salesprep.sources.catalog import (
    DEPT_SALES,
    INVENTORY,
    PRODUCT_SALES,
    STORE_FEATURES,
)
from salesprep.sources.tables import read_table


def flag_outliers_iqr(
    spark: SparkSession, source: str, *, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Flag weekly sales outside the exact global interquartile range (IQR) bounds."""
    sales = read_table(spark, source, DEPT_SALES).select("row_id", "weekly_sales")
    bounds = iqr_bounds(sales, "weekly_sales", multiplier=multiplier)
    return bounds.flag(sales, keep=["lower_bound", "upper_bound"])


def flag_outliers_zscore(
    spark: SparkSession, source: str, *, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Flag daily revenues more than ``threshold`` standard deviations from the global mean."""
    sales = read_table(spark, source, PRODUCT_SALES).select("row_id", "revenue")
    return add_zscores(sales, "revenue", threshold=threshold)


def remove_outliers_iqr(spark: SparkSession, source: str) -> DataFrame:
    """Drop daily sales whose quantity is outside the per-product IQR bounds."""
    sales = read_table(spark, source, PRODUCT_SALES).select(
        *retail.DAILY_BASE_COLUMNS, "quantity"
    )
    return treat_outliers(sales, "quantity", "iqr", "remove", by=["product_id"])


def remove_outliers_zscore(spark: SparkSession, source: str) -> DataFrame:
    """Drop inventory rows with a quantity over three standard deviations from the global mean."""
    return treat_outliers(
        read_table(spark, source, INVENTORY), "quantity", "zscore", "remove"
    )


def cap_outliers_iqr(
    spark: SparkSession, source: str, *, method: str = "iqr", action: str = "cap"
) -> DataFrame:
    """Treat daily revenue outliers using global bounds; by default, clamp to the IQR bounds."""
    sales = read_table(spark, source, PRODUCT_SALES).select(
        *retail.DAILY_BASE_COLUMNS, "revenue"
    )
    return treat_outliers(
        sales, "revenue", method, action, series=retail.GLOBAL_DATE_SERIES
    )


def cap_outliers_zscore(spark: SparkSession, source: str) -> DataFrame:
    """Clamp weekly sales to three standard deviations from the mean per store and department."""
    sales = read_table(spark, source, DEPT_SALES).select(
        *retail.WEEKLY_BASE_COLUMNS, "weekly_sales"
    )
    return treat_outliers(
        sales, "weekly_sales", "zscore", "cap", by=retail.STORE_DEPT_KEY
    )


def ffill_outliers_iqr(spark: SparkSession, source: str) -> DataFrame:
    """Forward-fill outlier and null quantities from the last inlier per store and product."""
    sales = read_table(spark, source, PRODUCT_SALES).select(
        *retail.DAILY_BASE_COLUMNS, "quantity"
    )
    bounds = iqr_bounds(sales, "quantity", by=retail.STORE_PRODUCT_KEY)
    return bounds.fill_forward(sales, retail.STORE_PRODUCT_SERIES, flag="was_outlier")


def ffill_outliers_zscore(spark: SparkSession, source: str) -> DataFrame:
    """Forward-fill outlier and null temperatures from the last inlier in file order."""
    features = read_table(spark, source, STORE_FEATURES)
    temperatures = features.select("row_id", "store", "date", "temperature")
    bounds = zscore_bounds(temperatures, "temperature")
    return bounds.fill_forward(
        temperatures, retail.FILE_ORDER_SERIES, flag="was_outlier"
    )


def outlier_summary_by_store(spark: SparkSession, source: str) -> DataFrame:
    """Compare the IQR and z-score rules on each store's quantities to help choose a treatment."""
    return compare_outlier_rules(
        read_table(spark, source, PRODUCT_SALES), "quantity", ["store_id"]
    )


def remove_outliers_until_stable(
    spark: SparkSession, source: str, *, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Iterate z-score removal per store and department, marking each outlier's removal round."""
    sales = read_table(spark, source, DEPT_SALES)
    return mark_repeated_outliers(
        sales.select("row_id", *retail.STORE_DEPT_KEY, "weekly_sales"),
        "weekly_sales",
        by=retail.STORE_DEPT_KEY,
        threshold=threshold,
        name="removed_in_round",
    )


def approx_iqr_bounds_by_store(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate IQR bounds for revenue per store in a single pass."""
    sales = read_table(spark, source, PRODUCT_SALES)
    return iqr_bounds(sales, "revenue", by=["store_id"], approximate=True).fitted.table


def approx_cap_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Clamp weekly sales to approximate IQR bounds computed in a single pass."""
    sales = read_table(spark, source, DEPT_SALES).select("row_id", "weekly_sales")
    bounds = iqr_bounds(sales, "weekly_sales", approximate=True)
    return bounds.cap(sales, "capped_sales", keep=["q1", "q3"])
