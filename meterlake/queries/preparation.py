"""Row-level preparation: key normalization, deduplication, enrichment, clipping and sampling."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.draws import DEFAULT_SEED
from meterlake.functions.site_ids import bucket_site_id
from meterlake.operators import sampling
from meterlake.operators.cleaning import (
    clean_readings,
    clip_readings,
    dedup_latest,
    explain_rejects,
)
from meterlake.operators.hourly import clean_and_aggregate_hourly
from meterlake.operators.joins import (
    enrich_with_dimension,
    salted_join,
    select_site_attributes,
)
from meterlake.operators.keys import (
    normalize_feed,
    flag_registered_sites,
    rebuild_keys,
    select_readings,
)
from meterlake.operators.profiles import with_expected_load
from meterlake.operators.skew import find_hot_keys
from meterlake.schemas import HOUR_KEY, LOAD, SITE
from meterlake.sources.dataset import FEED, INDEXED_READINGS, READINGS, SITES, UPDATES

# Assignment weights for three trial cohorts and eight equally sized rollout waves.
COHORT_WEIGHTS = {"a": 0.75, "b": 0.20, "c": 0.05}
WAVE_WEIGHTS = dict.fromkeys(range(1, 9), 1.0)


def feed_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad the site IDs of feed messages and flag those found in the site reference table.

    Meters send ``SITE_417`` for ``SITE_00000417``, so the raw IDs do not work as join keys. IDs in
    any other format are left unchanged, and no message is dropped.
    """
    readings = normalize_feed(FEED.read(spark, data_dir), keep=["message_id"])
    return flag_registered_sites(readings, SITES.read(spark, data_dir))


def rebuild_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing IDs and timestamps from the newer schema's index columns and flag conflicts.

    ``site_idx`` is the site number and ``ts_idx`` counts 15-minute intervals since the start of
    2026. Existing IDs and timestamps are never overwritten.
    """
    return rebuild_keys(INDEXED_READINGS.read(spark, data_dir), origin="2026-01-01")


def bucket_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key messages by arrival time and a site ID bucketed from the message ID.

    There are at most 500,000 such IDs, which bounds the state size of a stream keyed this way, as
    required for capacity testing.
    """
    feed = FEED.read(spark, data_dir)
    return select_readings(
        feed, bucket_site_id("message_id"), "arrived_ts", keep=["message_id"]
    )


def dedup_latest_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingested version of each updated reading, with its version count.

    Rows are not validated first, so the latest version is kept even if it is invalid.
    """
    return dedup_latest(UPDATES.read(spark, data_dir), count_as="nb_versions")


def enrich_skewed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add site attributes to raw readings with a salted join that spreads hot keys across tasks.

    The silver layer falls back to this join when the site reference table is too large to
    broadcast. Every raw row is returned exactly once.
    """
    readings = READINGS.read(spark, data_dir)
    sites = SITES.read(spark, data_dir)
    return salted_join(
        readings, select_site_attributes(sites), SITE, find_hot_keys(readings)
    )


def clip_to_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip readings to a minimum of 0 kW and base loads to 0.2 kW instead of dropping rows.

    Intended for consumers that need a continuous series. ``was_clipped`` flags the clipped
    readings; null and NaN values are left unchanged.
    """
    return clip_readings(READINGS.read(spark, data_dir), SITES.read(spark, data_dir))


def expected_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each clean reading with its site's base load scaled by the standard daily profile.

    A ``load_ratio`` consistently far from 1 suggests an incorrect entry in the site reference
    table. The ratio is null when the site has no usable base load.
    """
    readings = READINGS.read(spark, data_dir)
    base_loads = SITES.read(spark, data_dir).select(SITE, "base_load_kw")
    enriched = enrich_with_dimension(
        clean_readings(readings), base_loads, key_source=readings
    )
    return with_expected_load(enriched).drop("base_load_kw")


def rejects_with_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid reading, its rejection reason, and whether a valid row has the same key.

    Duplicates are kept, so row counts reflect how often each fault occurs. Rows where
    ``has_valid_row`` is false are the readings actually missing from the silver layer.
    """
    return explain_rejects(READINGS.read(spark, data_dir))


def sample_readings(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample (site, timestamp) keys deterministically and return all rows for the sampled keys.

    Duplicates are sampled together, so the sample can be cleaned like the full table. Whether a key
    is selected depends only on the key and the seed.
    """
    return sampling.sample_rows(READINGS.read(spark, data_dir), fraction, seed)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split site-hours randomly but reproducibly into an 80% training and a 20% test set.

    Assignments are stable as new data arrives, so test rows never leak into a later training set.
    """
    hourly = clean_and_aggregate_hourly(READINGS.read(spark, data_dir))
    return sampling.split_at_random(hourly.select(*HOUR_KEY, LOAD))


def assign_weighted_groups(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each site a trial cohort and a rollout wave deterministically from its ID.

    The two assignments are independent, and adding or removing sites does not reassign any others.
    """
    sites = SITES.read(spark, data_dir).select(SITE, "site_type")
    with_cohort = sampling.assign_weighted(sites, "cohort", COHORT_WEIGHTS, seed)
    return sampling.assign_weighted(with_cohort, "wave", WAVE_WEIGHTS, seed)


def add_reading_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two perturbed columns to the clean readings, one with normal and one with uniform noise.

    Both multiply the value by a factor around 1, to test how sensitive a report or model is to
    meter accuracy.
    """
    cleaned = clean_readings(READINGS.read(spark, data_dir))
    with_normal_noise = sampling.add_noise(cleaned, "normal_kw", "normal")
    return sampling.add_noise(with_normal_noise, "uniform_kw", "uniform")


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject spikes and missing values into clean readings and flag those that validation detects.

    Missing values are always detected, but residential spikes stay far below the 500 kW threshold.
    Use `meterlake.queries.series.spike_readings` to detect those.
    """
    return sampling.plant_faults(clean_readings(READINGS.read(spark, data_dir)))
