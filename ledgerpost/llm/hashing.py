"""Hash-based pseudo-random numbers that are deterministic across task retries and reruns."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers bijectively, so that every output bit depends on every input bit."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def uniform_hash(seed: int | str, *keys: str | Column) -> Column:
    """Hash the seed and keys to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(
        2**52
    )


def bounded_sample(
    df: DataFrame, key: str, total_rows: int, max_rows: int, seed: int | str
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` rows, in random order. Only about twice that many are sorted."""
    random_value = uniform_hash(seed, key)
    return (
        df.where(random_value * total_rows < 2 * max_rows + 16)
        .orderBy(random_value)
        .limit(max_rows)
    )
