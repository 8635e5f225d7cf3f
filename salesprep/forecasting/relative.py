"""A global linear model fitted on sales normalized by each series' recent baseline level.

Dividing by a robust baseline lets high- and low-volume series share coefficients and limits
the impact of bulk orders and data entry errors. The model predicts *uplift*: 0 means no change
from the baseline, and 0.2 means a 20% increase.
"""

from collections.abc import Callable

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.execution import cached
from salesprep.storage.outputs import Output

RIDGE_PENALTY = 1e-3
# Lower bound on the scale, so that uplift still affects series with a near-zero baseline.
MIN_SCALE = 1.0


def uplift(value: Column, level: Column) -> Column:
    """Return the relative change of a value from the baseline level."""
    return (value - level) / _scale(level)


def apply_uplift(level: Column, ratio: Column) -> Column:
    """Convert an uplift ratio back to a value on the original scale."""
    return level + ratio * _scale(level)


def build_robust_target(
    ratio: Column, bounds: tuple[float, float]
) -> dict[str, Column]:
    """Return the ``uplift`` label, clipped to ``bounds``, and its sample ``weight``.

    Outliers are downweighted according to their distance from the nearest bound.
    """
    clipped = F.greatest(F.least(ratio, F.lit(bounds[1])), F.lit(bounds[0]))
    return {"uplift": clipped, "weight": 1 / (1 + F.abs(ratio - clipped))}


def clip_uplift(ratio: Column, limit: float) -> Column:
    """Clip a ratio to ``[-limit, limit]``, replacing null with 0."""
    return F.greatest(
        F.least(F.coalesce(ratio, F.lit(0.0)), F.lit(limit)), F.lit(-limit)
    )


def load_or_fit_model(
    out: Output,
    name: str,
    training_df: DataFrame,
    vectorise: Callable[[DataFrame], DataFrame],
) -> LinearRegressionModel:
    """Load the named model if it exists; otherwise fit it on ``training_df`` and save it.

    The data must have numeric features, an ``uplift`` and a ``weight``; ``vectorise`` adds the
    ``features`` vector. The normal equations are accumulated in a single distributed pass.
    """
    if out.has(name):
        return LinearRegressionModel.load(out.path_of(name))
    # A dummy row with zero features and zero uplift gives a usable model even without history.
    dummy_df = out.spark.range(1, numPartitions=1).select(
        *[
            F.lit(int(column == "weight")).alias(column)
            for column in training_df.columns
        ]
    )
    regression = LinearRegression(
        labelCol="uplift",
        weightCol="weight",
        predictionCol="predicted_uplift",
        regParam=RIDGE_PENALTY,
        solver="normal",
    )
    with cached(training_df.unionByName(dummy_df)) as df:
        model = regression.fit(vectorise(df))
    out.publish(name, model.save)
    return model


def _scale(level: Column) -> Column:
    return F.greatest(F.abs(level), F.lit(MIN_SCALE))
