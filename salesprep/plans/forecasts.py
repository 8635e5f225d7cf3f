"""Baseline backtesting, model training and forecasting on the prepared data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.forecasting import demand, weekly
from salesprep.operators.filling import fill_fitted
from salesprep.operators.fitted import FittedStatistics
from salesprep.operators.joins import join_on
from salesprep.operators.row_features import parse_date_column
from salesprep.operators.series_features import Lags, Rolling, add_series_features
from salesprep.operators.splitting import TEST, TEST_SHARE, mark_split, side_of
from salesprep.plans import retail
from salesprep.plans.preparation import (
    prepare_forecast_horizon,
    prepare_store_sales_by_series,
)
from salesprep.plans.retail import (
    STORE_DEPT_KEY,
    STORE_DEPT_SERIES,
    WEEKLY_BASE_COLUMNS,
)
from salesprep.sources.catalog import (
    DEPT_HORIZON,
    DEPT_SALES,
    PRODUCT_SALES,
    STORE_FEATURES,
)
from salesprep.sources.tables import read_table, read_tables
from salesprep.storage.runs import open_run
from salesprep.tuning import with_tuned_session


def baseline_forecast_backtest(
    spark: SparkSession,
    source: str,
    *,
    windows: Sequence[int] = (7, 30),
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Evaluate lag-1 and rolling-mean baseline forecasts on the test split of each series."""
    sales = parse_date_column(read_table(spark, source, DEPT_SALES))
    lag_1 = Lags("weekly_sales", [1])
    rolling_means = Rolling("weekly_sales", windows, ["mean"], lag=1)
    method_by_column = dict(
        zip(
            lag_1.names + rolling_means.names,
            ["lag_1", *[f"mean_{n}" for n in windows]],
        )
    )
    forecasts = add_series_features(sales, STORE_DEPT_SERIES, lag_1, rolling_means)
    error = F.col("forecast") - F.col("weekly_sales")
    return (
        side_of(mark_split(forecasts, STORE_DEPT_SERIES, test_share), TEST)
        .withColumnsRenamed(method_by_column)
        .unpivot(
            ["dept", "weekly_sales"],
            list(method_by_column.values()),
            "method",
            "forecast",
        )
        .filter(error.isNotNull())
        .groupBy("dept", "method")
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def train_weekly_sales_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    holdout_from: str = "2022-06-01",
) -> DataFrame:
    """Train and save ``weekly_model``, then predict each holdout week one step ahead.

    ``naive`` is the baseline forecast: the most recent prior sales value.
    """
    run = open_run(
        spark, output, "train_weekly_sales_model", source, holdout_from=holdout_from
    )
    is_holdout = F.col("date") >= F.lit(holdout_from).cast("date")
    sales, features = read_tables(spark, source, DEPT_SALES, STORE_FEATURES)
    valid_sales = parse_date_column(sales).dropna(
        subset=[*DEPT_SALES.key, "weekly_sales"]
    )
    samples = run.table(
        "weeks",
        lambda: weekly.with_history(
            weekly.deduplicate_weeks(retail.with_conditions(valid_sales, features))
        ),
    )
    model = weekly.train(samples.filter(~is_holdout), run)
    predictions = weekly.predict(model, samples.filter(is_holdout)).select(
        *DEPT_SALES.key, F.element_at("history", -1).alias("naive"), "predicted"
    )
    holdout_sales = valid_sales.filter(is_holdout).select(
        *WEEKLY_BASE_COLUMNS, "weekly_sales"
    )
    return join_on(holdout_sales, predictions, DEPT_SALES.key, "inner")


@with_tuned_session(PRODUCT_SALES)
def train_multistep_demand_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    holdout_from: str = "2024-08-01",
) -> DataFrame:
    """Train and save ``demand_model``, then predict 7 holdout quantities from the previous 30.

    Training samples fall entirely before ``holdout_from``. Holdout samples have all their
    targets on or after that date.
    """
    run = open_run(
        spark, output, "train_multistep_demand_model", source, holdout_from=holdout_from
    )
    holdout_start = F.lit(holdout_from).cast("date")
    valid_sales = read_table(spark, source, PRODUCT_SALES).dropna(
        subset=[*PRODUCT_SALES.key, "quantity"]
    )
    samples = run.table(
        "samples",
        lambda: demand.summarise_samples(valid_sales, retail.STORE_PRODUCT_SERIES),
    )
    model = demand.train(
        samples.filter(F.array_max("targets.date") < holdout_start), run
    )
    holdout_samples = samples.filter(F.array_min("targets.date") >= holdout_start)
    return demand.predict(model, holdout_samples).select(
        *retail.STORE_PRODUCT_KEY,
        "sample_id",
        F.col("targets.quantity").alias("y"),
        "predicted",
    )


def forecast_dept_horizon(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train on all prepared weekly history and write a forecast for every row of the horizon.

    ``basis`` records how each forecast was produced. Dated rows of a known series use the
    ``model`` recursively, with each forecast feeding the next week's lags. Rows without a valid
    date fall back to their series' recent ``level``. Series without history use the mean level
    of their ``peers``: the department mean, then the store mean, then the global mean.
    """
    run = open_run(spark, output, "forecast_dept_horizon", source)
    saved_tables = run.tables(
        past_weeks=lambda: weekly.deduplicate_weeks(
            prepare_store_sales_by_series(spark, source)
        ),
        future_weeks=lambda: weekly.deduplicate_weeks(
            prepare_forecast_horizon(spark, source)
        ),
    )
    model = weekly.train(weekly.with_history(saved_tables["past_weeks"]), run)
    latest_history = run.table(
        "latest_history", weekly.latest_history(saved_tables["past_weeks"])
    )

    def build_forecasts() -> DataFrame:
        levels = latest_history.select(
            *STORE_DEPT_KEY, weekly.baseline_level(F.col("history")).alias("level")
        )
        model_forecasts = weekly.forecast(
            model, latest_history, saved_tables["future_weeks"]
        )
        horizon = parse_date_column(read_table(spark, source, DEPT_HORIZON))
        horizon = join_on(
            join_on(horizon, model_forecasts, DEPT_HORIZON.key), levels, STORE_DEPT_KEY
        )
        basis = F.expr("nvl2(forecast, 'model', nvl2(level, 'level', 'peers'))")
        horizon = horizon.withColumns(
            {"forecast": F.coalesce("forecast", "level"), "basis": basis}
        )
        for group_keys in (["dept"], ["store"], []):
            mean_levels = levels.groupBy(*group_keys).agg(
                F.avg("level").alias("forecast")
            )
            horizon = fill_fitted(horizon, FittedStatistics(mean_levels, group_keys))
        return horizon.drop("level")

    return run.table("forecasts", build_forecasts)
