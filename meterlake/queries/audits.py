"""Audits of the readings, the site registry and the live feed."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import audits
from meterlake.operators.lateness import lateness_profile
from meterlake.sources.dataset import FEED, READINGS, SITES, UPDATES


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily raw row counts against invalid, duplicate and clean row counts.

    ``nb_raw`` always equals ``nb_invalid`` plus ``nb_duplicates`` plus ``nb_clean``. The other
    columns give the expected row counts of the rejected and hourly tables, and the number of clean
    rows from unregistered sites.
    """
    return audits.reconcile_row_counts(
        READINGS.read(spark, data_dir), SITES.read(spark, data_dir)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates with conflicting valid values and compare the two deduplication rules.

    A rebuild keeps the lowest value and a merge keeps the latest, so ``rules_differ`` flags the
    readings whose value depends on which job ran.
    """
    readings = READINGS.read(spark, data_dir)
    updates = UPDATES.read(spark, data_dir)
    return audits.find_conflicting_duplicates(readings, updates)


def site_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered meters, registered meters with no readings, and pre-installation readings.

    Returns one row per site id in either table, with a ``status`` of 'active', 'silent' or
    'unlisted'. All raw rows are counted, including invalid ones.
    """
    return audits.audit_site_registry(
        READINGS.read(spark, data_dir), SITES.read(spark, data_dir)
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of live messages by event-time lateness in minutes.

    ``cumulative_share`` is the fraction of messages retained with a delay threshold of that many
    minutes. Use it to choose a stream's watermark.
    """
    return lateness_profile(FEED.read(spark, data_dir))


def feed_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly load per site between the live feed and the batch readings.

    Both are cleaned in the same way, so a ``feed_ratio`` far from 1 means that the live dashboard
    and the reports disagree.
    """
    feed = FEED.read(spark, data_dir)
    readings = READINGS.read(spark, data_dir)
    return audits.compare_feed_with_batch(feed, readings)
