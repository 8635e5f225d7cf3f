"""Forecast weekly department sales from lag, calendar, holiday and markdown features."""

from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.execution import cached
from salesprep.forecasting.relative import (
    clip_uplift,
    apply_uplift,
    build_robust_target,
    load_or_fit_model,
    uplift,
)
from salesprep.functions.columns import with_pushdown_barrier
from salesprep.functions.dates import encode_cyclical
from salesprep.operators.fitted import FITTED_COLUMN, FittedStatistics, fitted_statistic
from salesprep.operators.joins import join_on
from salesprep.operators.ordering import last_rows
from salesprep.operators.series import Series
from salesprep.sources.catalog import MARKDOWN_COLUMNS
from salesprep.storage.outputs import Output

# With one row per date, the length of a series is bounded by its date range.
WEEKLY_SERIES = Series(("store", "dept"), "date", short=True)

HISTORY_WEEKS = 26
LEVEL_WEEKS = 8
LAGS = (1, 2, 3, 4)
# Clip lagged uplift to limit the influence of a single outlier week.
LAG_UPLIFT_LIMIT = 0.25
# Weeks with uplift outside these bounds are likely data entry errors and are downweighted.
UPLIFT_BOUNDS = (-0.7, 2.0)

HISTORY_FEATURES = (*[f"lag_{lag}" for lag in LAGS], "long_level")
SEASONAL_FEATURES = ("holiday", "year_sin", "year_cos")
WEEK_FEATURES = (*SEASONAL_FEATURES, "local_holiday", "has_markdown", "markdown_size")
# Shrinks per-department effects towards 0, like adding this many weeks with zero residual.
SEASONAL_RIDGE_PENALTY = 10


class WeeklyModel(NamedTuple):
    """A global regression model and a table of per-department seasonal and holiday effects."""

    shared: LinearRegressionModel
    seasons: DataFrame

    def with_uplift(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_uplift``. Unseen departments use only the global model."""
        dept_effect = sum(
            fitted_statistic("effects")[i] * F.col(name)
            for i, name in enumerate(SEASONAL_FEATURES)
        )
        scored_df = self.shared.transform(_assemble_features(df))
        joined_df = FittedStatistics(self.seasons, ["dept"], stored=True).attach(
            scored_df
        )
        total_uplift = F.col("predicted_uplift") + F.zeroifnull(dept_effect)
        return joined_df.withColumn("predicted_uplift", total_uplift).drop(
            FITTED_COLUMN
        )


def deduplicate_weeks(rows: DataFrame) -> DataFrame:
    """Deduplicate by series and non-null date, keeping the last sales value in file order."""
    markdown_sql = " + ".join(
        ["0D", *[f"greatest({m}, 0)" for m in MARKDOWN_COLUMNS if m in rows.columns]]
    )
    agg_exprs = [
        F.expr("double(coalesce(max(is_holiday), false)) AS holiday"),
        F.expr("double(coalesce(max(is_holiday_features), false)) AS local_holiday"),
        F.expr(f"max({markdown_sql}) AS markdown"),
    ]
    if "weekly_sales" in rows.columns:
        rows = rows.filter("weekly_sales IS NOT NULL")
        agg_exprs.append(F.max_by("weekly_sales", "row_id").alias("weekly_sales"))
    return (
        rows.filter("date IS NOT NULL").groupBy(*WEEKLY_SERIES.columns).agg(*agg_exprs)
    )


def with_history(weekly_df: DataFrame) -> DataFrame:
    """Add a ``history`` array of prior sales, oldest first, and drop weeks with no history."""
    lookback_window = WEEKLY_SERIES.window().rowsBetween(-HISTORY_WEEKS, -1)
    history = F.collect_list("weekly_sales").over(lookback_window)
    return weekly_df.withColumn("history", history).filter("size(history) > 0")


def latest_history(weekly_df: DataFrame) -> DataFrame:
    """Return one row per series with the ``history`` needed to forecast its next week."""
    sorted_weeks = F.sort_array(F.collect_list(F.struct("date", "weekly_sales")))
    recent_df = last_rows(weekly_df, WEEKLY_SERIES, HISTORY_WEEKS)
    return recent_df.groupBy(*WEEKLY_SERIES.keys).agg(
        sorted_weeks["weekly_sales"].alias("history")
    )


def baseline_level(history: Column) -> Column:
    """Return the median of the last ``LEVEL_WEEKS`` values in ``history``."""
    return _median(_tail(history, LEVEL_WEEKS))


def train(weekly_df: DataFrame, out: Output) -> WeeklyModel:
    """Fit on weeks that have a ``history``, and save ``weekly_model`` and ``department_seasons``.

    Per-department seasonal effects are fitted to the residuals of the global model.
    """
    training_df = (
        _with_features(weekly_df)
        .withColumns(
            build_robust_target(
                uplift(F.col("weekly_sales"), F.col("level")), UPLIFT_BOUNDS
            )
        )
        .select("dept", *HISTORY_FEATURES, *WEEK_FEATURES, "uplift", "weight")
    )
    with cached(training_df):
        global_model = load_or_fit_model(
            out, "weekly_model", training_df, _assemble_features
        )
        scored_df = global_model.transform(_assemble_features(training_df))
        effects = [
            F.expr(f"sum(weight * {name} * (uplift - predicted_uplift))")
            / F.expr(f"sum(weight * {name} * {name}) + {SEASONAL_RIDGE_PENALTY}")
            for name in SEASONAL_FEATURES
        ]
        effects_df = scored_df.groupBy("dept").agg(F.array(*effects).alias("effects"))
        return WeeklyModel(global_model, out.table("department_seasons", effects_df))


def load(out: Output) -> WeeklyModel:
    """Load the model saved by ``train``."""
    global_model = LinearRegressionModel.load(out.path_of("weekly_model"))
    return WeeklyModel(global_model, out.read("department_seasons"))


def predict(model: WeeklyModel, weekly_df: DataFrame) -> DataFrame:
    """Add ``predicted``, the one-step-ahead forecast from each week's ``history``."""
    predicted = apply_uplift(F.col("level"), F.col("predicted_uplift")).alias(
        "predicted"
    )
    return model.with_uplift(_with_features(weekly_df)).select(
        *weekly_df.columns, predicted
    )


def forecast(
    model: WeeklyModel, history_df: DataFrame, future_df: DataFrame
) -> DataFrame:
    """Compute a recursive ``forecast`` for each future week of the series in ``history_df``.

    The model is linear, so calendar and markdown effects can be precomputed. The autoregressive
    part is a fold over each series' future weeks, so any horizon runs in a single job.
    """
    zero_history = dict.fromkeys(HISTORY_FEATURES, F.lit(0.0))
    exogenous_df = model.with_uplift(
        future_df.withColumns(zero_history | _week_features())
    )
    horizon_df = exogenous_df.groupBy(*WEEKLY_SERIES.keys).agg(
        F.sort_array(F.collect_list(F.struct("date", "predicted_uplift"))).alias(
            "weeks"
        )
    )

    def append_forecast(acc: Column, week: Column) -> Column:
        def predict_next_week(level: Column) -> Column:
            features = _history_features(_tail(acc, HISTORY_WEEKS), level).values()
            history_effect = sum(
                x * float(coef) for x, coef in zip(features, model.shared.coefficients)
            )
            return apply_uplift(level, week["predicted_uplift"] + history_effect)

        return F.concat(
            acc, F.transform(F.array(baseline_level(acc)), predict_next_week)
        )

    return (
        join_on(horizon_df, history_df, WEEKLY_SERIES.keys, "inner")
        .withColumn(
            "known",
            F.aggregate(
                "weeks", F.col("history").cast("array<double>"), append_forecast
            ),
        )
        .withColumn("forecast", F.expr("slice(known, size(history) + 1, size(weeks))"))
        .withColumn("date", F.col("weeks.date"))
        .select(*WEEKLY_SERIES.keys, F.inline(F.arrays_zip("date", "forecast")))
    )


def _with_features(weekly_df: DataFrame) -> DataFrame:
    history = F.col("history")
    baseline_df = weekly_df.withColumn(
        "level", with_pushdown_barrier(baseline_level(history))
    )
    return baseline_df.withColumns(
        _history_features(history, F.col("level")) | _week_features()
    )


def _history_features(history: Column, level: Column) -> dict[str, Column]:
    values = [
        *[F.try_element_at(history, F.lit(-lag)) for lag in LAGS],
        _median(history),
    ]
    return {
        name: clip_uplift(uplift(value, level), LAG_UPLIFT_LIMIT)
        for name, value in zip(HISTORY_FEATURES, values)
    }


def _week_features() -> dict[str, Column]:
    year_sin, year_cos = encode_cyclical(F.dayofyear("date"), 365.25)
    return {
        "year_sin": year_sin,
        "year_cos": year_cos,
        "has_markdown": F.expr("double(markdown > 0)"),
        "markdown_size": F.sqrt("markdown"),
    }


def _assemble_features(rows: DataFrame) -> DataFrame:
    feature_cols = [*HISTORY_FEATURES, *WEEK_FEATURES]
    return VectorAssembler(inputCols=feature_cols, outputCol="features").transform(rows)


def _tail(values: Column, count: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
