"""Forecast daily product demand from recent quantities, weekday and discount."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.forecasting.relative import (
    clip_uplift,
    apply_uplift,
    build_robust_target,
    load_or_fit_model,
    uplift,
)
from salesprep.operators.samples import (
    LOOKAHEAD,
    LOOKBACK,
    consecutive_runs,
    run_values,
)
from salesprep.operators.series import Series
from salesprep.storage.outputs import Output

RECENT_ROWS = 7
# Values trimmed from each tail to exclude returns and bulk orders from the baseline level.
TRIMMED_ROWS = 2
RECENT_UPLIFT_LIMIT = 1.0
# Days with uplift outside these bounds are treated as returns or bulk orders and downweighted.
UPLIFT_BOUNDS = (-1.0, 5.0)

DAY_COLUMNS = ("date", "discount", "quantity")
FEATURE_COLUMNS = (
    "recent",
    "extra_discount",
    *[f"weekday_{day}" for day in range(1, 7)],
)


def summarise_samples(sales: DataFrame, series: Series) -> DataFrame:
    """Return each sample's ``targets`` (date, discount and quantity) and lookback statistics.

    The statistics are the baseline ``level``, ``recent`` uplift and ``usual_discount`` (the mean).
    """
    daily_sales = sales.withColumns(
        {
            "quantity": F.col("quantity").cast("double"),
            "discount": clip_uplift(F.col("discount"), 1.0),
        }
    )
    runs = consecutive_runs(daily_sales, series, DAY_COLUMNS, LOOKBACK + LOOKAHEAD)
    quantities = run_values("quantity", range(LOOKBACK))
    samples = runs.select(
        *series.keys,
        "sample_id",
        F.sort_array(F.array(*quantities)).alias("_inputs"),
        F.sort_array(F.array(*quantities[-RECENT_ROWS:])).alias("_last"),
        (sum(run_values("discount", range(LOOKBACK))) / LOOKBACK).alias(
            "usual_discount"
        ),
        F.array(*[_target_struct(LOOKBACK + step) for step in range(LOOKAHEAD)]).alias(
            "targets"
        ),
    )
    recent_uplift = uplift(_trimmed_mean("_last", RECENT_ROWS, 1), F.col("level"))
    return samples.withColumn(
        "level", _trimmed_mean("_inputs", LOOKBACK, TRIMMED_ROWS)
    ).select(
        *series.keys,
        "sample_id",
        "level",
        clip_uplift(recent_uplift, RECENT_UPLIFT_LIMIT).alias("recent"),
        "usual_discount",
        "targets",
    )


def train(samples: DataFrame, out: Output) -> LinearRegressionModel:
    """Fit a model on all sample targets and save it as ``demand_model``.

    Features are rounded to two decimals. Examples with identical features are then aggregated
    into one weighted example, which preserves the least-squares solution with far fewer rows.
    """
    target = F.col("target")
    mean_uplift = F.expr("sum(uplift * weight) / sum(weight)")
    training_df = (
        samples.withColumn("target", F.explode("targets"))
        .withColumns(
            build_robust_target(
                uplift(target["quantity"], F.col("level")), UPLIFT_BOUNDS
            )
        )
        .withColumns(_inputs(target))
        .groupBy(*FEATURE_COLUMNS)
        .agg(mean_uplift.alias("uplift"), F.sum("weight").alias("weight"))
    )
    vectorise = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform
    return load_or_fit_model(out, "demand_model", training_df, vectorise)


def predict(model: LinearRegressionModel, samples: DataFrame) -> DataFrame:
    """Add a ``predicted`` array with one quantity per target. Scoring per row avoids a shuffle."""

    def predict_quantity(target: Column) -> Column:
        features = _inputs(target).values()
        effects = sum(
            value * float(coef) for value, coef in zip(features, model.coefficients)
        )
        return apply_uplift(F.col("level"), model.intercept + effects)

    return samples.withColumn("predicted", F.transform("targets", predict_quantity))


def _inputs(target: Column) -> dict[str, Column]:
    ratios = F.col("recent"), target["discount"] - F.col("usual_discount")
    weekday = F.weekday(target["date"])
    values = [F.rint(ratio * 100) / 100 for ratio in ratios]
    return dict(
        zip(
            FEATURE_COLUMNS,
            values + [(weekday == day).cast("int") for day in range(1, 7)],
        )
    )


def _target_struct(index: int) -> Column:
    return F.struct(*[F.col("run")[index][name].alias(name) for name in DAY_COLUMNS])


def _trimmed_mean(sorted_col: str, length: int, trim_count: int) -> Column:
    indices = range(trim_count, length - trim_count)
    return sum(F.get(sorted_col, index) for index in indices) / len(indices)
