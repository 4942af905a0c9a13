"""Data quality gate that validates the stored layers before model training."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import union_all
from meterlake.operators.quality import (
    Rule,
    UniqueKey,
    check_quality,
    in_range,
    in_set,
    not_null,
)
from meterlake.plans.lake import Lake
from meterlake.schemas import HOUR, KW, LOAD, SITE, TS
from meterlake.sources.folders import bounded_task_size

# The region codes in use.
KNOWN_REGIONS = ("ALV", "BRZ", "CYM", "DOV", "ERL", "FAUN", "GIV", "HOZ")

# Cleaning guarantees these rules on these layers, so a failure indicates a pipeline error. The
# other rules detect source data issues and are only reported.
BLOCKING_LAYERS = ("silver", "gold")
BLOCKING_RULES = ("value_in_range", "key_unique")


class QualityGateError(RuntimeError):
    """Raised when a blocking rule fails, so downstream jobs must not use the layers."""


def _series_rules(ts: str, value: str, is_clean: bool = True) -> list[Rule]:
    return [
        not_null("site_filled", SITE),
        not_null("time_filled", ts),
        in_range("value_in_range", value),
        UniqueKey("key_unique", (SITE, ts), ts if is_clean else None),
    ]


def check_layers(lake: Lake, regions: Collection[str] = KNOWN_REGIONS) -> DataFrame:
    """Return the result of every quality rule on the bronze, silver and gold layers."""
    region_rule = in_set("region_known", "region", regions)
    layers = {
        "bronze": (lake.bronze_readings, _series_rules(TS, KW, is_clean=False)),
        "silver": (lake.silver_readings, [*_series_rules(TS, KW), region_rule]),
        "gold": (lake.gold_hourly, [*_series_rules(HOUR, LOAD), region_rule]),
    }
    return union_all(
        check_quality(table.read(), rules).select(F.lit(layer).alias("layer"), "*")
        for layer, (table, rules) in layers.items()
    )


def run_quality_gate(lake: Lake, regions: Collection[str] = KNOWN_REGIONS) -> None:
    """Write the full quality report, then raise `QualityGateError` if a blocking rule failed."""
    with bounded_task_size(lake.spark):
        lake.quality_report.overwrite(check_layers(lake, regions))
    is_blocking = F.col("layer").isin(*BLOCKING_LAYERS) & F.col("rule_name").isin(
        *BLOCKING_RULES
    )
    if (
        failures := lake.quality_report.read()
        .filter(is_blocking & ~F.col("passed"))
        .collect()
    ):
        raise QualityGateError(
            "; ".join(
                f"{row.nb_failed} {row.layer} rows fail {row.rule_name}"
                for row in failures
            )
        )
