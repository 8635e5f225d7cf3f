"""Jobs that fit, save, apply and invert scalers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.operators.fitted import preload_statistics
from salesprep.operators.row_features import parse_date_column
from salesprep.operators.scaling import KINDS, Scaler
from salesprep.operators.splitting import TEST_SHARE, TRAIN, mark_split, side_of
from salesprep.plans import retail
from salesprep.sources.catalog import (
    DEPT_SALES,
    INVENTORY,
    PRODUCT_SALES,
    STORE_FEATURES,
)
from salesprep.sources.tables import read_table
from salesprep.storage.outputs import Output, union_all
from salesprep.storage.runs import open_run


def standard_scale(spark: SparkSession, source: str) -> DataFrame:
    """Standardise every numeric store feature column except ``row_id``."""
    features = read_table(spark, source, STORE_FEATURES)
    return Scaler("standard").fit(features.drop("row_id")).transform(features)


def minmax_scale(
    spark: SparkSession,
    source: str,
    *,
    columns: Sequence[str] = ("quantity", "on_order", "unit_cost"),
) -> DataFrame:
    """Min-max scale the given inventory columns to [0, 1]."""
    inventory = read_table(spark, source, INVENTORY)
    return Scaler("minmax").fit(inventory, columns).transform(inventory)


def fit_scalers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    kinds: Sequence[str] = tuple(KINDS),
    columns: Sequence[str] = ("quantity", "unit_price", "discount", "revenue"),
) -> DataFrame:
    """Fit scalers on daily sales, save each as ``{kind}_scaler`` and return the saved parameters."""
    sales = read_table(spark, source, PRODUCT_SALES)
    fitted_scalers = Scaler.fit_kinds(kinds, sales, columns)
    run_output = open_run(
        spark, output, "fit_scalers", source, kinds=kinds, columns=columns
    )
    return union_all(
        [s.describe() for s in save_and_reload_scalers(run_output, *fitted_scalers)]
    )


def standard_scale_holdout(
    spark: SparkSession, source: str, *, test_share: float = TEST_SHARE
) -> DataFrame:
    """Fit a standard scaler on the chronological training split and apply it to both splits."""
    columns = ["quantity", "unit_price", "revenue"]
    sales = mark_split(
        read_table(spark, source, PRODUCT_SALES), retail.GLOBAL_DATE_SERIES, test_share
    )
    scaler = Scaler("standard").fit(side_of(sales, TRAIN), columns)
    return scaler.transform(sales.select("row_id", "date", "split", *columns))


def minmax_scale_future_weeks(
    spark: SparkSession, source: str, *, first_future_day: str = "2023-01-01"
) -> DataFrame:
    """Scale store conditions in the forecast weeks with a min-max scaler fitted on past weeks."""
    features = parse_date_column(read_table(spark, source, STORE_FEATURES))
    weekly_df = features.select("row_id", "store", "date", *retail.CONDITION_COLUMNS)
    is_past = F.col("date") < F.lit(first_future_day).cast("date")
    scaler = Scaler("minmax").fit(weekly_df.filter(is_past), retail.CONDITION_COLUMNS)
    return scaler.transform(weekly_df.filter(~is_past))


def inverse_scale(spark: SparkSession, source: str) -> DataFrame:
    """Scale the weekly sales with both scalers, then inverse-transform the scaled values."""
    sales = read_table(spark, source, DEPT_SALES).select("row_id", "weekly_sales")
    for scaler in Scaler.fit_kinds(list(KINDS), sales, ["weekly_sales"]):
        scaled_col = f"{scaler.kind}_scaled"
        restored_col = f"{scaler.kind}_restored"
        sales = scaler.transform(sales, into={"weekly_sales": scaled_col})
        sales = scaler.inverse_transform(
            sales, {scaled_col: "weekly_sales"}, into={scaled_col: restored_col}
        )
    return sales.drop("weekly_sales")


def scale_by_series(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Scale quantity per store and product, saving the scalers to inverse-transform forecasts."""
    sales = read_table(spark, source, PRODUCT_SALES).select(
        *retail.DAILY_BASE_COLUMNS, "quantity"
    )
    fitted_scalers = Scaler.fit_kinds(
        list(KINDS), sales, ["quantity"], by=retail.STORE_PRODUCT_KEY
    )
    run_output = open_run(spark, output, "scale_by_series", source)
    scalers = save_and_reload_scalers(run_output, *fitted_scalers)
    sales = preload_statistics(sales, *[scaler.fitted for scaler in scalers])
    for scaler in scalers:
        sales = scaler.transform(sales, into={"quantity": f"quantity_{scaler.kind}"})
    return sales.drop("quantity")


def save_and_reload_scalers(run_output: Output, *scalers: Scaler) -> list[Scaler]:
    """Save fitted scalers of distinct kinds as ``{kind}_scaler`` tables and reload them."""
    saved_tables = run_output.tables(
        **{f"{scaler.kind}_scaler": scaler.table for scaler in scalers}
    )
    return [Scaler.from_table(table) for table in saved_tables.values()]
