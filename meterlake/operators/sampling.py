"""Deterministic sampling, splits, group assignment and perturbation, all without a shuffle."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import TimestampLike, timestamp_ntz_lit
from meterlake.functions.draws import (
    DEFAULT_SEED,
    bernoulli_draw,
    normal_draw,
    uniform_draw,
    weighted_choice,
)
from meterlake.functions.load import clip_lower, is_valid
from meterlake.schemas import HOUR, HOUR_KEY, KW, READING_KEY, SITE

# Typical meter noise scale: the standard deviation (normal) or half-width (uniform).
NOISE_SCALES = {"normal": 0.12, "uniform": 0.15}


def sample_rows(
    df: DataFrame,
    fraction: float = 0.05,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Sample keys with probability ``fraction``, keeping all rows of each sampled key."""
    return df.filter(bernoulli_draw(keys, "sample", fraction, seed))


def split_at_random(
    df: DataFrame,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = HOUR_KEY,
) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_share``, otherwise 'train'.

    A random split leaks future data into training, which overstates forecast accuracy. Use
    `split_by_time` for out-of-time evaluation.
    """
    is_test = bernoulli_draw(keys, "split", test_share, seed)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def split_by_time(df: DataFrame, cutoff: TimestampLike, ts: str = HOUR) -> DataFrame:
    """Add ``split``: 'train' before ``cutoff`` and 'test' at or after it."""
    is_test = F.col(ts) >= timestamp_ntz_lit(cutoff)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def assign_weighted(
    df: DataFrame,
    name: str,
    weights: Mapping[object, float],
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (SITE,),
) -> DataFrame:
    """Add column ``name``: a weighted random category per key, independent across column names."""
    return df.withColumn(name, weighted_choice(keys, f"group/{name}", weights, seed))


def add_noise(
    df: DataFrame,
    name: str,
    distribution: Literal["normal", "uniform"] = "normal",
    spread: float | None = None,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = READING_KEY,
    value: str = KW,
) -> DataFrame:
    """Add column ``name``: the value times a random factor centered on 1, clipped at zero."""
    if distribution not in NOISE_SCALES:
        raise ValueError(
            f"noise is one of {sorted(NOISE_SCALES)}, not {distribution!r}"
        )
    spread = NOISE_SCALES[distribution] if spread is None else spread
    if distribution == "normal":
        factor = normal_draw(keys, f"noise/{name}", 1.0, spread, seed)
    else:
        factor = uniform_draw(keys, f"noise/{name}", 1 - spread, 1 + spread, seed)
    return df.withColumn(name, clip_lower(F.col(value) * factor, 0.0))


def plant_faults(
    df: DataFrame,
    spike_rate: float = 0.002,
    missing_rate: float = 0.001,
    spike_factors: tuple[float, float] = (5.0, 20.0),
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = READING_KEY,
    value: str = KW,
) -> DataFrame:
    """Inject spikes and nulls to measure how many the validity rule detects.

    Adds ``fault`` ('spike', 'missing' or 'none'), ``faulty_kw`` and ``caught``. Nulls take
    precedence over spikes.
    """
    fault_type = (
        F.when(bernoulli_draw(keys, "fault/missing", missing_rate, seed), "missing")
        .when(bernoulli_draw(keys, "fault/spike", spike_rate, seed), "spike")
        .otherwise("none")
    )
    spiked = F.col(value) * uniform_draw(keys, "fault/size", *spike_factors, seed)
    faulty = F.when(F.col("fault") == "spike", spiked).when(
        F.col("fault") == "none", F.col(value)
    )
    return (
        df.withColumn("fault", fault_type)
        .withColumn("faulty_kw", faulty)
        .withColumn("caught", ~is_valid("faulty_kw"))
    )
