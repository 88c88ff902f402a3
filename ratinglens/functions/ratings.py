"""Expressions for validating and cleaning ratings.

Spark orders NaN above every number, so ``rating > 0`` alone would not filter it out.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating of 0 is implicit feedback with no score; explicit ratings range from 1 to 10.
UNSCORED, LOWEST_SCORE, HIGHEST_SCORE = 0, 1, 10


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def is_finite(value: Column) -> Column:
    """Check whether the value is neither NaN nor infinite."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(rating: Column) -> Column:
    """Check whether the rating is finite and above 0. The recommender uses only these ratings."""
    return (rating > UNSCORED) & (rating < math.inf)


def is_valid_rating(rating: Column) -> Column:
    """Check whether the rating is between 0 and 10, inclusive."""
    return rating.between(UNSCORED, HIGHEST_SCORE)


def is_explicit_rating(rating: Column) -> Column:
    """Check whether the rating is between 1 and 10, inclusive."""
    return rating.between(LOWEST_SCORE, HIGHEST_SCORE)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))
