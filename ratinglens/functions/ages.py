"""Expressions for validating reader ages and bucketing them into five-year or broad bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ages outside these bounds are treated as data entry errors.
YOUNGEST, OLDEST = 10, 100

# Inclusive bounds of the broad bands, and the label for all other ages.
BROAD_BANDS = ((10, 20), (21, 30), (31, 40), (41, 50))
LAST_BAND = "51+"
BROAD_LABELS = [*(f"{low}-{high}" for low, high in BROAD_BANDS), LAST_BAND]

NARROW_BAND_YEARS = 5


def is_plausible_age(age: Column) -> Column:
    """Check whether the age is between 10 and 100, inclusive."""
    return age.between(YOUNGEST, OLDEST)


def five_year_band(age: Column) -> Column:
    """Bucket the age into '0-5', '6-10', ..., '96-100' or 'Unknown'.

    Bands are closed on the right, so 20 is in '16-20' and 20.5 in '21-25'.
    """
    upper = F.ceil(age / NARROW_BAND_YEARS) * NARROW_BAND_YEARS
    return (
        F.when(age.between(0, NARROW_BAND_YEARS), f"0-{NARROW_BAND_YEARS}")
        .when(
            age.between(0, OLDEST),
            F.concat_ws("-", upper - (NARROW_BAND_YEARS - 1), upper),
        )
        .otherwise("Unknown")
    )


def broad_band(age: Column, unknown: str = LAST_BAND) -> Column:
    """Bucket the age into '10-20', '21-30', '31-40', '41-50' or '51+'.

    Ages that match no band (missing, under 10, or between two bands like 20.5) get the label
    ``unknown``, which defaults to the oldest band.
    """
    bounded_cases = [
        F.when(age.between(low, high), f"{low}-{high}") for low, high in BROAD_BANDS
    ]
    last_band_case = F.when((age > BROAD_BANDS[-1][1]) & ~F.isnan(age), LAST_BAND)
    return F.coalesce(*bounded_cases, last_band_case, F.lit(unknown))
