"""Deterministic random draws computed by hashing a row's key.

Each draw depends only on the key, the seed and a salt, so it is unaffected by task retries,
repartitioning or new rows. Draws with different salts are independent: without a salt, a 5% sample
would fall entirely inside a 20% test set drawn with the same seed.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_BITS = 52


def uniform_draw(
    keys: Sequence[str],
    salt: str,
    low: float = 0.0,
    high: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Draw a uniformly distributed value between ``low`` and ``high``."""
    if not keys:
        raise ValueError("a keyed draw needs at least one key column")
    # xxhash64 skips nulls, so null flags are needed to distinguish (x, null) from (null, x).
    null_flags = [F.isnull(key) for key in keys]
    key_hash = F.xxhash64(F.lit(f"{seed}:{salt}"), *null_flags, *keys)
    unit_uniform = (F.shiftrightunsigned(key_hash, 64 - _BITS) + 0.5) / float(2**_BITS)
    return unit_uniform * (high - low) + low


def bernoulli_draw(
    keys: Sequence[str], salt: str, probability: float, seed: int = DEFAULT_SEED
) -> Column:
    """Draw a boolean that is true with the given probability."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies between 0 and 1, got {probability}")
    return uniform_draw(keys, salt, seed=seed) < probability


def normal_draw(
    keys: Sequence[str],
    salt: str,
    mean: float = 0.0,
    stddev: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Draw a normally distributed value using the Box-Muller transform of two uniform draws."""
    radius = F.sqrt(-2 * F.log(uniform_draw(keys, f"{salt}/radius", seed=seed)))
    angle = uniform_draw(keys, f"{salt}/angle", 0.0, math.tau, seed)
    return radius * F.cos(angle) * stddev + mean


def weighted_choice(
    keys: Sequence[str],
    salt: str,
    weights: Mapping[object, float],
    seed: int = DEFAULT_SEED,
) -> Column:
    """Draw a category from ``weights`` with probability proportional to its weight."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must name at least one category and all be positive")
    draw = uniform_draw(keys, salt, 0.0, sum(weights.values()), seed)
    *other_categories, last_category = weights
    upper_bounds = accumulate(weights.values())
    choices = [
        F.when(draw < bound, category)
        for category, bound in zip(other_categories, upper_bounds)
    ]
    return F.coalesce(*choices, F.lit(last_category))
