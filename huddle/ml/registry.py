"""Keep models under version numbers, with a record of which one is in production."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from huddle.ml.tree import load_model, save_model
from huddle.operators.merge import stored


class ModelRegistry:
    """Models below ``path``, a folder that every executor reaches.

    A version is never replaced. It is listed only once its model is stored whole, so
    readers never find half a model. Different versions may be registered at the same time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _note(self, value: str | int, kind: str, place: str) -> None:
        self.spark.createDataFrame([(value,)], kind).coalesce(1).write.parquet(f"{self.path}/{place}")

    def register(self, version: int, model: PipelineModel) -> None:
        """Store ``model`` as ``version``; raises an error if there is such a version."""
        location = f"models/{uuid.uuid4().hex}"
        save_model(model, f"{self.path}/{location}")
        self._note(location, "location string", f"registered/version={version}")

    def locations(self) -> dict[int, str]:
        """The registered versions, each with its model's folder below ``path``."""
        listed = stored(self.spark, f"{self.path}/registered", "location string, version int")
        return {} if listed is None else {r.version: r.location for r in listed.collect()}

    def load(self, version: int) -> PipelineModel:
        locations = self.locations()
        if version not in locations:
            raise KeyError(f"no model version {version} in {self.path}")
        return load_model(f"{self.path}/{locations[version]}")

    def _promotions(self) -> tuple[int, int | None]:
        """How many promotions there were, and the version that the last one named."""
        turns = stored(self.spark, f"{self.path}/promoted", "version int, turn int")
        last = None if turns is None else turns.agg(F.max(F.struct("turn", "version"))).first()[0]
        return (last.turn, last.version) if last else (0, None)

    def promote(self, version: int) -> None:
        """Put a registered version into production, in place of the one before."""
        if version not in self.locations():
            raise KeyError(f"no model version {version} in {self.path}")
        self._note(version, "version int", f"promoted/turn={self._promotions()[0] + 1}")

    def production(self) -> int | None:
        """The version in production, None before the first promotion."""
        return self._promotions()[1]
