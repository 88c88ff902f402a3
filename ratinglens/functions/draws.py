"""Hash-based sampling that is deterministic across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_STEPS = 2**52


def draw(n_buckets: int, seed: int, *key_columns: Column | str) -> Column:
    """Hash the key to a uniformly distributed bucket from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(F.lit(seed), *key_columns), F.lit(n_buckets))


def hash_to_fraction(seed: int, *key_columns: Column | str) -> Column:
    """Hash the key to a uniformly distributed value in the open interval (0, 1)."""
    return (draw(_FRACTION_STEPS, seed, *key_columns) + 0.5) / _FRACTION_STEPS
