"""Versioned storage for fitted models.

Each version is a single JSON manifest that stores small artifacts inline and references the directories of artifacts
that grow with the data. Those directories are never reused, and the manifest is written last and atomically. A job that
fails at any point therefore leaves the previous version intact, and readers never mix artifacts from two training runs.
"""

import json
import logging
import threading
import uuid
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from matchcast.market.blend import Blend
from matchcast.models.linear import LinearModel
from matchcast.models.scaling import FeatureSpace
from matchcast.models.scores import ScoreModels
from matchcast.models.win import WinModel
from matchcast.runtime import log_report
from matchcast.sources import files

log = logging.getLogger(__name__)

_publish_lock = threading.Lock()


@dataclass(frozen=True)
class Bundle:
    """Saves and loads each model artifact under a fixed name. Saving an artifact again replaces it.

    A standalone save publishes a new version. Use ``new_version`` to publish related artifacts atomically.
    """

    spark: SparkSession
    folder: str
    _held: ChainMap | None = field(default=None, repr=False, compare=False)

    def versions(self) -> list[int]:
        filenames = files.list_names(self.spark, f"{self.folder}/versions")
        return [
            int(name.removesuffix(".json"))
            for name in filenames
            if name.endswith(".json")
        ]

    def draft(
        self, changes: Mapping[str, Any] | None = None, version: int | None = None
    ) -> "Bundle":
        """Return a draft of the latest or given version with ``changes`` applied.

        The draft is isolated: it does not see later versions, and saving to it does not affect them.
        """
        artifacts = (
            self._parts()
            if version is None
            else files.read_json(self.spark, self._path_of(version))
        )
        return Bundle(
            self.spark, self.folder, ChainMap({}, dict(changes or {}), artifacts)
        )

    @property
    def changes(self) -> dict[str, Any]:
        """The artifacts saved to this draft."""
        return self._held.maps[0]

    def publish(self, changes: Mapping[str, Any]) -> None:
        """Merge ``changes`` into the latest version and publish the result as a new version, unless it is unchanged."""
        with _publish_lock:
            next_version = max(self.versions(), default=0) + 1
            latest = self._published()
            if json.dumps(latest | dict(changes)) != json.dumps(latest):
                files.publish_json(
                    self.spark, self._path_of(next_version), latest | dict(changes)
                )

    @contextmanager
    def new_version(self) -> Iterator["Bundle"]:
        """Yield a draft and publish it if the block exits without an error.

        If this bundle is itself a draft, the changes are merged into it and left for its owner to publish.
        """
        draft = self.draft()
        yield draft
        self._save_all(draft.changes)

    def save_feature_space(self, space: FeatureSpace) -> None:
        self._save("scalers", asdict(space))

    def feature_space(self) -> FeatureSpace:
        return FeatureSpace.from_dict(self._load("scalers"))

    def save_score_models(self, models: ScoreModels) -> None:
        self._save("score_models", asdict(models))

    def score_models(self) -> ScoreModels:
        return ScoreModels.from_dict(self._load("score_models"))

    def save_win_model(self, model: WinModel) -> None:
        """Save the win model and reset its calibration, since the previous model's temperature does not apply."""
        entry = {
            "features": dict(model.features),
            "form": asdict(model.form),
            "identities": _new_part_path("identities"),
        }
        model.identities.write.parquet(f"{self.folder}/{entry['identities']}")
        self._save_all({"win_model": entry, "win_calibration": {}})

    def win_model(self) -> WinModel:
        entry = self._load("win_model")
        reader = self.spark.read.schema("domain string, token string, weight double")
        identities = reader.parquet(f"{self.folder}/{entry['identities']}")
        return WinModel(
            entry["features"], LinearModel.from_dict(entry["form"]), identities
        )

    def save_joint_win_model(self, model: PipelineModel) -> None:
        relative_path = _new_part_path("joint_win_model")
        model.write().session(self.spark).save(f"{self.folder}/{relative_path}")
        self._save("joint_win_model", relative_path)

    def joint_win_model(self) -> PipelineModel:
        return (
            PipelineModel.read()
            .session(self.spark)
            .load(f"{self.folder}/{self._load('joint_win_model')}")
        )

    def save_selected_model(self, features: Sequence[str], model: LinearModel) -> None:
        self._save(
            "selected_model", {"features": list(features), "model": asdict(model)}
        )

    def selected_model(self) -> tuple[list[str], LinearModel]:
        entry = self._load("selected_model")
        return entry["features"], LinearModel.from_dict(entry["model"])

    def save_temperature(self, temperature: float) -> None:
        self._save("win_calibration", {"temperature": temperature})

    def temperature(self) -> float:
        """Return the calibration temperature, or 1 if the model has not been calibrated."""
        return self._parts().get("win_calibration", {}).get("temperature", 1.0)

    def save_blend(self, blend: Blend) -> None:
        self._save("blend", asdict(blend))

    def blend(self) -> Blend | None:
        entry = self._parts().get("blend")
        return entry and Blend.from_dict(entry)

    def save_report(self, name: str, report_df: DataFrame) -> None:
        """Log a small metrics DataFrame and save it alongside the models."""
        self._save(
            f"reports/{name}", log_report(log, name.replace("_", " "), report_df)
        )

    def save_figures(self, name: str, rows: list[dict]) -> None:
        """Log and save a report from rows that are already on the driver."""
        log.info("%s: %s", name.replace("_", " "), rows)
        self._save(f"reports/{name}", rows)

    def saved_report(self, name: str) -> list[dict]:
        return self._load(f"reports/{name}")

    def _path_of(self, version: int) -> str:
        return f"{self.folder}/versions/{version:06d}.json"

    def _published(self) -> dict[str, Any]:
        versions = self.versions()
        return (
            files.read_json(self.spark, self._path_of(max(versions)))
            if versions
            else {}
        )

    def _parts(self) -> Mapping[str, Any]:
        return self._published() if self._held is None else self._held

    def _save_all(self, artifacts: Mapping[str, Any]) -> None:
        normalized = json.loads(json.dumps(artifacts))
        if self._held is None:
            self.publish(normalized)
        else:
            self._held.update(normalized)

    def _save(self, name: str, artifact: Any) -> None:
        self._save_all({name: artifact})

    def _load(self, name: str) -> Any:
        if name not in (artifacts := self._parts()):
            raise FileNotFoundError(f"no {name} is saved in {self.folder}")
        return artifacts[name]


def _new_part_path(name: str) -> str:
    return f"parts/{name}-{uuid.uuid4().hex}"
