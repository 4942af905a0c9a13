"""File-based model registry with numbered versions, one of which is marked as the champion."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from meterlake.sources import filesystem


@dataclass(frozen=True)
class ModelStore:
    """Append-only store of models with their parameters and metrics. Assumes a single writer.

    A version is committed by writing its model card last, and a promotion adds one empty marker
    file, so an interrupted job cannot leave a corrupt champion.
    """

    spark: SparkSession
    root: str

    def publish(
        self, model: PipelineModel, parameters: Mapping, metrics: Mapping
    ) -> int:
        """Save a model as the next version and return its number."""
        version = max(self._started_versions(), default=0) + 1
        model.save(self.model_path(version))
        card = {
            "version": version,
            "parameters": dict(parameters),
            "metrics": dict(metrics),
        }
        filesystem.write_text(
            self.spark, self._card_path(version), json.dumps(card, indent=2)
        )
        return version

    def versions(self) -> list[int]:
        """Return all committed version numbers in ascending order."""
        return sorted(filter(self._is_complete, self._started_versions()))

    def card(self, version: int) -> dict:
        """Return a version's model card, with its ``parameters`` and ``metrics``."""
        return json.loads(filesystem.read_text(self.spark, self._card_path(version)))

    def promote(self, version: int) -> None:
        """Promote a version to champion. Promote an older version to roll back."""
        if not self._is_complete(version):
            raise LookupError(f"{self.root} has no version {version}")
        marker_name = f"{len(self._promotions()) + 1:08d}-version-{version}"
        filesystem.write_text(self.spark, f"{self.root}/champion/{marker_name}")

    def champion(self) -> int | None:
        """Return the most recently promoted version, or ``None`` if there is none."""
        promotions = self._promotions()
        return int(promotions[-1].rsplit("-", 1)[1]) if promotions else None

    def load(self, version: int | None = None) -> PipelineModel:
        """Load a model version, defaulting to the champion."""
        version = version or self.champion()
        if version is None:
            raise LookupError(f"{self.root} has no champion")
        return PipelineModel.load(self.model_path(version))

    def model_path(self, version: int) -> str:
        """Return the path of a version's saved model."""
        return f"{self.root}/versions/{version}/model"

    def _card_path(self, version: int) -> str:
        return f"{self.root}/versions/{version}/card.json"

    def _is_complete(self, version: int) -> bool:
        return filesystem.exists(self.spark, self._card_path(version))

    def _started_versions(self) -> list[int]:
        names = filesystem.list_names(self.spark, f"{self.root}/versions")
        return [int(name) for name in names if name.isdigit()]

    def _promotions(self) -> list[str]:
        return filesystem.list_names(self.spark, f"{self.root}/champion")
