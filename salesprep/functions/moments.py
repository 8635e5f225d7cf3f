"""Mean and standard deviation aggregates that are exact for constant data.

Merging partial aggregates leaves a floating-point error of about 1e-16 in the standard deviation
of equal values. Dividing by it would flag values in a constant column as outliers, so these
aggregates detect constant data by comparing the minimum and maximum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_equal(value: Column) -> Column:
    """Return whether all non-null values in a group are equal, or null if there are none."""
    return F.min(value) == F.max(value)


def mean(value: Column) -> Column:
    """Return a group's mean, with no rounding error when all values are equal."""
    return F.when(all_equal(value), F.min(value)).otherwise(F.avg(value))


def sample_stddev(value: Column) -> Column:
    """Return a group's sample standard deviation: null for fewer than two values, 0 if constant."""
    return F.when((F.count(value) > 1) & all_equal(value), 0.0).otherwise(
        F.stddev_samp(value)
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values in a group."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))
