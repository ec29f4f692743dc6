"""Restartable end-to-end pipeline from the source feeds to exported picks.

Each stage reads its upstream tables and writes one table to the ``raw``, ``interim``, ``processed`` or ``models``
layer. Each attempt writes to a new numbered directory and commits by writing a receipt: a metadata file recording the
settings and the versions of the feeds and upstream stages it read. A run skips stages whose receipt is still valid and
rebuilds the rest. Readers see the last committed attempt until the new one commits. Attempt directories are never
deleted; a stage's temporary tables are removed as soon as it ends.

Receipts track one version per season. Large stages incrementally rebuild only the seasons affected by an input change.
Small stages are rebuilt in full and diffed against their previous output, so unchanged seasons keep their version and
trigger no downstream work. A run's models are published together, as one bundle version, once the run completes.
"""

import datetime as dt
import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from enum import Enum, auto
from functools import cached_property, partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from matchcast.config import DEFAULT_SPLIT, FIXTURE_COLUMNS, WEEK_KEY, SeasonSplit
from matchcast.evaluation.audits import count_scored_games_by_season
from matchcast.features import play_totals
from matchcast.features.games import has_empty_score_column, with_lines
from matchcast.features.team_features import team_week_features
from matchcast.market.lines import SpreadSignConventions, has_undated_week
from matchcast.models.bundle import Bundle
from matchcast.operators.checks import DataCheckError, DataCheckRule, write_with_checks
from matchcast.operators.one_hot import MAX_ONE_HOT_COLUMNS
from matchcast.plans import features, maintenance, training
from matchcast.plans.corrections import PlayCorrections, update_play_totals
from matchcast.plans.serving import Forecaster
from matchcast.runtime import with_small_splits, scratch
from matchcast.sources import files
from matchcast.sources.feeds import Feeds
from matchcast.sources.layout import Layout
from matchcast.sources.seasons import (
    SeasonChanges,
    SeasonWriter,
    get_default_bucket_count,
    find_changed_seasons,
)
from matchcast.sources.sheets import write_weekly_sheets
from matchcast.sources.tables import (
    is_write_complete,
    read_table,
    union_by_name,
    write_table,
)

log = logging.getLogger(__name__)

GAME_ROW_INPUTS = (
    "games_core",
    "team_week_features",
    "injury_counts",
    "rest_travel",
    "qb_form",
    "qb_flags",
)
MODEL_STAGES = ("fit_feature_scalers", "train_score_models", "train_win_classifier")
MANIFEST = (
    *GAME_ROW_INPUTS,
    "game_rows",
    "attach_market_lines",
    *MODEL_STAGES,
    "predict_week_pure",
)

_RECEIPT_FILE = "_RECEIPT.json"
_SETTINGS_FILE = "raw/settings.json"
_BUCKETS_FILE = "raw/buckets.json"
_MODEL_PARTS_FILE = "_MODEL_PARTS.json"
_WORKFLOW_OPTIONS = (
    "packed",
    "point_in_time",
    "with_lines",
    "by_week",
    "joint",
    "max_venue_columns",
    "buckets",
)
# Stage-specific settings. Changing one invalidates only the listed stages; others rerun only if their inputs change.
_STAGES_BY_SETTING = {
    "split": (*MODEL_STAGES, "fit_market_blend", "predict_week_pure"),
    "joint": ("pregame_rows", "train_win_classifier", "predict_week_pure"),
    "signs": ("attach_market_lines",),
}
# Wildcard key in a receipt: the default version for seasons without their own entry.
_OTHER_SEASONS = "*"

_bucket_selection_lock = threading.Lock()

Versions = dict[str, str]


class RebuildScope(Enum):
    """Which seasons of a stage's output are rebuilt when one season of its inputs changes."""

    SAME_SEASON = auto()
    FROM_THEN_ON = auto()
    ALL_THEN_COMPARE = auto()
    ALL = auto()


@dataclass(frozen=True)
class Workflow:
    """Runs the pipeline stages and stores their output under the ``base`` directory.

    ``team_week_features`` stores the play-based features in an array column. With ``packed``, ``game_rows`` does too,
    which is much faster to build and to train on; disable it if people or other tools read the table. With
    ``point_in_time``, ``game_rows`` holds only data known before each game, so the score models can also forecast.
    ``with_lines`` adds the four betting lines to it, and ``by_week`` partitions the serving tables by week as well as
    by season. With ``keep_models``, stages in the ``models`` layer are never rerun, even if they are stale.

    With ``joint``, winners are predicted by the model trained on all features. Roof and surface are one-hot encoded,
    and exceeding ``max_venue_columns`` raises an error. ``buckets`` is the bucket count for team-week tables, by
    default derived from the core count and the first run's schedule; one bucket, across all seasons, should fit a task.
    """

    feeds: Feeds
    base: str
    split: SeasonSplit = DEFAULT_SPLIT
    today: dt.date = field(default_factory=dt.date.today)
    packed: bool = False
    point_in_time: bool = False
    with_lines: bool = True
    by_week: bool = True
    signs: SpreadSignConventions = SpreadSignConventions()
    keep_models: bool = False
    joint: bool = False
    max_venue_columns: int = MAX_ONE_HOT_COLUMNS
    buckets: int | None = None
    _changes: dict[str, SeasonChanges | None] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _tables: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "Workflow":
        """Restore a workflow from the settings saved by its last run under ``base``."""
        settings = files.read_json(spark, f"{base}/{_SETTINGS_FILE}")
        feeds = Feeds(
            spark, settings["folder"], paths=settings["paths"], **settings["reading"]
        )
        split = SeasonSplit(
            **settings["split"] | {"train": tuple(settings["split"]["train"])}
        )
        return cls(
            feeds,
            base,
            split,
            signs=SpreadSignConventions(**settings["signs"]),
            **{name: settings[name] for name in _WORKFLOW_OPTIONS},
        )

    @property
    def spark(self) -> SparkSession:
        return self.feeds.spark

    @property
    def bundle(self) -> Bundle:
        return Bundle(self.spark, f"{self.base}/models")

    @property
    def pick_sheets(self) -> str:
        return f"{self.base}/processed/pick_sheets"

    @cached_property
    def corrections(self) -> PlayCorrections:
        return PlayCorrections(self.spark, f"{self.base}/raw/play_corrections")

    @cached_property
    def pinned(self) -> Feeds:
        """The feeds with play corrections applied and the schedule, which changes hourly, pinned to its snapshot."""
        return self.corrections.applied_to(
            self.feeds.with_path("schedules", self.path("schedules"))
        )

    def path(self, stage: str) -> str:
        """Return the directory of the stage's latest committed output."""
        if not (receipt := self.receipt(stage)):
            raise FileNotFoundError(
                f"stage {stage} has no finished output under {self._folder(stage)}; run it first"
            )
        return f"{self._folder(stage)}/{receipt['attempt']}"

    def read(self, stage: str) -> DataFrame:
        path = self.path(stage)
        if path not in self._tables:
            self._tables[path] = read_table(self.spark, path)
        return self._tables[path]

    def write(self, stage: str, path: str) -> None:
        """Build one stage from its stored upstream outputs, even if it is already up to date."""
        with scratch(self.spark, stage):
            self._tables[path] = STAGES[stage].write(self, path)

    def writer(
        self,
        stage: str,
        bucketed: bool = False,
        wide: bool = False,
        served: bool = False,
    ) -> SeasonWriter:
        """Return a writer that partitions the stage's table by season and rewrites only stale seasons."""
        num_buckets = self._bucket_count if bucketed else 0
        return SeasonWriter(
            served and self.by_week,
            num_buckets,
            self._changes.get(stage),
            wide and not self.packed,
        )

    def receipt(self, stage: str) -> dict | None:
        """Return the stage's latest receipt (season versions and input fingerprint), or None if it never completed."""
        for attempt in reversed(files.list_names(self.spark, self._folder(stage))):
            try:
                return files.read_json(
                    self.spark, f"{self._folder(stage)}/{attempt}/{_RECEIPT_FILE}"
                )
            except (FileNotFoundError, json.JSONDecodeError):
                continue
        return None

    def forecaster(self) -> Forecaster:
        """Return a forecaster backed by the published models."""
        return Forecaster(
            self.bundle, self.read("game_rows"), self.read("pregame_rows"), self.joint
        )

    def models_for(self, stage: str) -> Bundle:
        """Return a draft bundle with the models fitted by upstream stages, including unpublished ones."""
        return self.bundle.draft(
            self._model_parts(self._in_order(self._sources(stage).needs))
        )

    def run(self, *stages: str) -> "Workflow":
        """Run the given stages and their dependencies. Independent stages run concurrently.

        Feed files are listed once, so files that arrive mid-run are picked up by the next run. If a listed file is
        rewritten mid-run, the run fails and the next one rebuilds the stages that read that feed.
        """
        run_flow = replace(self, feeds=replace(self.feeds, inspect=True))
        ordered_stages = self._in_order(stages)
        feed_versions = run_flow.feeds.versions(
            {feed for stage in ordered_stages for feed in self._sources(stage).feeds}
        )
        correction_batch = run_flow.corrections.last_batch
        feed_locations = {"folder": self.feeds.folder, "paths": dict(self.feeds.paths)}
        files.write_json(
            self.spark, f"{self.base}/{_SETTINGS_FILE}", feed_locations | self._settings
        )

        futures: dict[str, Future] = {}
        with ThreadPoolExecutor(max_workers=len(STAGES)) as pool:
            for stage in ordered_stages:
                run_stage = inheritable_thread_target(self.spark)(run_flow._finish)
                upstream_futures = [
                    futures[dependency] for dependency in self._sources(stage).needs
                ]
                futures[stage] = pool.submit(
                    run_stage, stage, upstream_futures, feed_versions, correction_batch
                )
            for future in futures.values():
                future.result()
        if changed_feeds := [
            feed
            for feed, version in run_flow.feeds.versions(feed_versions).items()
            if version != feed_versions[feed]
        ]:
            raise DataCheckError(
                f"feeds changed while they were being read: {', '.join(changed_feeds)}; run again"
            )
        self.bundle.publish(self._model_parts(ordered_stages))
        self._tables.update(run_flow._tables)
        return self

    def result(self, stage: str) -> DataFrame:
        return self.run(stage).read(stage)

    def run_all(self) -> DataFrame:
        """Run the pipeline through to the picks and return the row count of each main stage."""
        self.run(*MANIFEST, "scored_games", "first_picks")
        return union_by_name(
            [
                self.read(stage).selectExpr(
                    f"'{stage}' AS stage",
                    f"{stage_no} AS stage_no",
                    "count(*) AS n_rows",
                )
                for stage_no, stage in enumerate(MANIFEST, start=1)
            ]
        )

    @property
    def _settings(self) -> dict:
        read_options = {
            name: getattr(self.feeds, name)
            for name in ("seasons", "dates_per_row", "multi_line_csv")
        }
        settings = {
            "reading": read_options,
            "split": asdict(self.split),
            "signs": asdict(self.signs),
        }
        return json.loads(
            json.dumps(
                settings | {name: getattr(self, name) for name in _WORKFLOW_OPTIONS},
                default=list,
            )
        )

    @cached_property
    def _bucket_count(self) -> int:
        """The bucket count. The first default is persisted, as bucketed joins and incremental writes need equal counts."""
        with _bucket_selection_lock:
            if not files.exists(self.spark, f"{self.base}/{_BUCKETS_FILE}"):
                n_games = self.feeds.read_or_empty("schedules").count()
                files.publish_json(
                    self.spark,
                    f"{self.base}/{_BUCKETS_FILE}",
                    get_default_bucket_count(self.spark, n_games),
                )
        return self.buckets or files.read_json(
            self.spark, f"{self.base}/{_BUCKETS_FILE}"
        )

    def _model_parts(self, stages: Iterable[str]) -> dict:
        model_stages = [
            stage
            for stage in stages
            if STAGES[stage].layer == "models" and not self.keep_models
        ]
        parts_per_stage = (
            files.read_json(self.spark, f"{self.path(stage)}/{_MODEL_PARTS_FILE}")
            for stage in model_stages
        )
        return {name: part for parts in parts_per_stage for name, part in parts.items()}

    def _folder(self, stage: str) -> str:
        return f"{self.base}/{STAGES[stage].layer}/{stage}"

    def _is_kept(self, stage: str) -> bool:
        return self.keep_models and STAGES[stage].layer == "models"

    def _sources(self, stage: str) -> "Stage":
        """Return the stage definition with its upstream stages and feeds resolved for this workflow's settings."""
        definition = STAGES[stage]
        if self._is_kept(stage):
            return definition._replace(needs=(), feeds=())
        if stage == "game_rows" and self.point_in_time:
            definition = STAGES["pregame_rows"]._replace(
                write=definition.write, reach=RebuildScope.ALL
            )
        if stage == "pregame_rows" and self.joint:
            # The full feature set includes one-hot venue columns, so a new category changes every season's schema.
            return definition._replace(reach=RebuildScope.ALL)
        if stage == "game_rows" and self.with_lines:
            return definition._replace(needs=(*definition.needs, "attach_market_lines"))
        return definition

    def _in_order(self, stages: Iterable[str]) -> list[str]:
        """Return the stages and their transitive dependencies in topological order."""
        return list(
            dict.fromkeys(
                s
                for stage in stages
                for s in (*self._in_order(self._sources(stage).needs), stage)
            )
        )

    def _finish(
        self,
        stage: str,
        upstream_futures: list[Future],
        feed_versions: dict[str, str],
        correction_batch: int,
    ) -> Versions:
        """Wait for upstream stages, rebuild the stage's stale output, and return its per-season versions."""
        fingerprint = self._basis(
            stage,
            [future.result() for future in upstream_futures],
            feed_versions,
            correction_batch,
        )
        receipt = self.receipt(stage)
        if self._is_kept(stage) and not receipt:
            raise FileNotFoundError(
                f"stage {stage} has never been run under {self.base}, so there is no model to keep"
            )
        has_complete_output = receipt and is_write_complete(
            self.spark, self.path(stage)
        )
        if self._is_kept(stage) or (
            has_complete_output and receipt["basis"] == fingerprint
        ):
            log.info("stage %s stays as it is", stage)
            return receipt["versions"]

        log.info("running stage %s", stage)
        self._changes[stage] = (
            self._change(stage, receipt["basis"], fingerprint)
            if has_complete_output
            else None
        )
        previous_attempts = [
            int(name)
            for name in files.list_names(self.spark, self._folder(stage))
            if name.isdigit()
        ]
        attempt = f"{max(previous_attempts, default=0) + 1:06d}"
        version = uuid.uuid4().hex
        path = f"{self._folder(stage)}/{attempt}"
        self.write(stage, path)

        changed_seasons = (
            self._changed_seasons(stage, path) if has_complete_output else None
        )
        versions = {_OTHER_SEASONS: version}
        if changed_seasons is not None:
            versions = receipt["versions"] | dict.fromkeys(
                map(str, changed_seasons), version
            )
        files.write_json(
            self.spark,
            f"{path}/{_RECEIPT_FILE}",
            {"attempt": attempt, "versions": versions, "basis": fingerprint},
        )
        log.info(
            "finished stage %s; seasons that changed: %s",
            stage,
            "all" if changed_seasons is None else changed_seasons,
        )
        return versions

    def _basis(
        self,
        stage: str,
        upstream_versions: list[Versions],
        feed_versions: dict[str, str],
        correction_batch: int,
    ) -> dict:
        """Return a fingerprint of everything the stage's output depends on.

        Apart from ``play_totals``, stages depend on play corrections only when the schedule has no scores.
        """
        feeds = {feed: feed_versions[feed] for feed in self._sources(stage).feeds}
        settings = {
            name: value
            for name, value in self._settings.items()
            if stage in _STAGES_BY_SETTING.get(name, STAGES)
        }
        fingerprint = {
            "settings": settings,
            "feeds": feeds,
            "inputs": upstream_versions,
            "batch": 0,
        }
        if stage == "play_totals" or (
            "plays" in feeds
            and correction_batch
            and has_empty_score_column(self.pinned["schedules"])
        ):
            fingerprint["batch"] = correction_batch
        if stage == "attach_market_lines" and has_undated_week(
            self.pinned["schedules"]
        ):
            fingerprint["today"] = str(self.today)
        return fingerprint

    def _change(
        self, stage: str, previous: dict, current: dict
    ) -> SeasonChanges | None:
        """Compare two fingerprints and return the seasons to rebuild, or None for a full rebuild.

        The ``play_totals`` stage determines its affected seasons itself.
        """
        scope = self._sources(stage).reach
        changed_keys = {
            key for key in previous | current if previous.get(key) != current.get(key)
        }
        if scope in (
            RebuildScope.ALL,
            RebuildScope.ALL_THEN_COMPARE,
        ) or changed_keys != {"batch" if stage == "play_totals" else "inputs"}:
            return None
        version_pairs = zip(previous["inputs"], current["inputs"], strict=True)
        changed_seasons = {
            season
            for old, new in version_pairs
            for season in new
            if new[season] != old.get(season)
        }
        if _OTHER_SEASONS in changed_seasons:
            return None
        stale_seasons = set(map(int, changed_seasons))
        if scope is RebuildScope.FROM_THEN_ON:
            later_seasons_df = (
                self.read(stage)
                .filter(f"season > {min(stale_seasons)}")
                .select("season")
                .distinct()
            )
            stale_seasons |= {row.season for row in later_seasons_df.collect()}
        return SeasonChanges(self.path(stage), stale_seasons)

    def _changed_seasons(self, stage: str, path: str) -> list[int] | None:
        """Return the seasons where the uncommitted table at ``path`` differs from the last committed one; None for all."""
        if self._changes[stage]:
            return Layout.find(self.spark, path).redone
        if self._sources(stage).reach is RebuildScope.ALL_THEN_COMPARE:
            return find_changed_seasons(self.read(stage), self._tables[path])
        return None


StageJob = Callable[[Workflow, str], DataFrame]
ModelJob = Callable[[Workflow, Bundle], DataFrame]


class Stage(NamedTuple):
    """A stage's storage layer, upstream stages and feeds, rebuild scope, and the job that writes and reloads its table."""

    layer: str
    needs: Sequence[str]
    feeds: Sequence[str]
    reach: RebuildScope
    write: StageJob


STAGES: dict[str, Stage] = {}


def _register_stage(
    name: str,
    layer: str,
    needs: Sequence[str] = (),
    feeds: Sequence[str] = (),
    reach: RebuildScope = RebuildScope.ALL_THEN_COMPARE,
) -> Callable[[StageJob], StageJob]:
    def register(job: StageJob) -> StageJob:
        STAGES[name] = Stage(layer, needs, feeds, reach, job)
        return job

    return register


def _register_model_stage(
    name: str, needs: Sequence[str]
) -> Callable[[ModelJob], StageJob]:
    """Register a model stage. Its bundle changes are stored with its table and published at the end of the run."""

    def fit_and_write(fit: ModelJob, flow: Workflow, path: str) -> DataFrame:
        draft_bundle = flow.models_for(name)
        output_df = write_table(fit(flow, draft_bundle), path)
        files.write_json(
            flow.spark, f"{path}/{_MODEL_PARTS_FILE}", draft_bundle.changes
        )
        return output_df

    return lambda fit: _register_stage(name, "models", needs, reach=RebuildScope.ALL)(
        partial(fit_and_write, fit)
    )


def _build_pregame_features(flow: Workflow, full: bool) -> DataFrame:
    input_tables = {name: flow.read(name) for name in features.PREGAME_INPUTS}
    return features.pregame_rows(
        flow.pinned, full, input_tables, flow.max_venue_columns
    )


@_register_stage("schedules", "raw", feeds=["schedules"])
def _schedules(flow: Workflow, path: str) -> DataFrame:
    return write_table(flow.feeds.read("schedules", features.GAME_TABLE_INPUTS), path)


@_register_stage(
    "play_totals", "interim", feeds=["plays"], reach=RebuildScope.SAME_SEASON
)
def _play_totals(flow: Workflow, path: str) -> DataFrame:
    """Aggregate the play-by-play feed. This is the only stage that scans the plays."""
    if flow.writer("play_totals").change:
        last_applied_batch = flow.receipt("play_totals")["basis"]["batch"]
        return update_play_totals(
            flow.feeds,
            flow.corrections,
            last_applied_batch,
            flow.path("play_totals"),
            path,
        )
    plays = with_small_splits(flow.corrections.applied_to(flow.feeds)["plays"])
    flow.writer("play_totals")(play_totals.play_totals(plays), path)
    return read_table(flow.spark, path)


@_register_stage(
    "weekly_measures",
    "interim",
    ["play_totals"],
    ["team_aliases"],
    RebuildScope.SAME_SEASON,
)
def _weekly_measures(flow: Workflow, path: str) -> DataFrame:
    measures_df = play_totals.weekly_measures(
        flow.read("play_totals"), flow.feeds["team_aliases"]
    )
    return flow.writer("weekly_measures")(measures_df, path)


@_register_stage(
    "passer_weeks",
    "interim",
    ["play_totals"],
    ["team_aliases"],
    RebuildScope.SAME_SEASON,
)
def _passer_weeks(flow: Workflow, path: str) -> DataFrame:
    passer_weeks_df = play_totals.passer_weeks(
        flow.read("play_totals"), flow.feeds["team_aliases"]
    )
    return flow.writer("passer_weeks")(passer_weeks_df, path)


@_register_stage("win_rates", "interim", needs=["schedules"], feeds=["team_aliases"])
def _win_rates(flow: Workflow, path: str) -> DataFrame:
    return flow.writer("win_rates")(features.win_rates(flow.pinned), path)


@_register_stage(
    "games_core", "interim", needs=["schedules"], feeds=["plays", "team_aliases"]
)
def _games_core(flow: Workflow, path: str) -> DataFrame:
    vocabularies_path = f"{flow.base}/interim/vocabularies/{path.rpartition('/')[2]}"
    options = {
        "max_venue_columns": flow.max_venue_columns,
        "write": flow.writer("games_core"),
    }
    return features.write_games_core(flow.pinned, path, vocabularies_path, **options)


@_register_stage(
    "team_week_features",
    "interim",
    needs=["weekly_measures", "win_rates"],
    reach=RebuildScope.FROM_THEN_ON,
)
def _team_week_features(flow: Workflow, path: str) -> DataFrame:
    features_df = team_week_features(
        flow.read("weekly_measures"), flow.read("win_rates")
    )
    return flow.writer("team_week_features", bucketed=True)(features_df, path)


@_register_stage("injury_counts", "interim", feeds=["injuries", "team_aliases"])
def _injury_counts(flow: Workflow, path: str) -> DataFrame:
    return features.write_injury_counts(
        flow.feeds, path, flow.writer("injury_counts", bucketed=True)
    )


@_register_stage(
    "rest_travel", "interim", needs=["schedules"], feeds=["teams", "team_aliases"]
)
def _rest_travel(flow: Workflow, path: str) -> DataFrame:
    return features.write_rest_travel(
        flow.pinned, path, flow.writer("rest_travel", bucketed=True)
    )


@_register_stage(
    "qb_form", "interim", needs=["passer_weeks"], reach=RebuildScope.FROM_THEN_ON
)
def _qb_form(flow: Workflow, path: str) -> DataFrame:
    return features.write_qb_form(
        flow.feeds,
        path,
        flow.read("passer_weeks"),
        flow.writer("qb_form", bucketed=True),
    )


@_register_stage("qb_flags", "interim", ["passer_weeks"], ["injuries", "team_aliases"])
def _qb_flags(flow: Workflow, path: str) -> DataFrame:
    return features.write_qb_flags(
        flow.feeds,
        path,
        flow.read("passer_weeks"),
        flow.writer("qb_flags", bucketed=True),
    )


@_register_stage(
    "game_rows", "processed", GAME_ROW_INPUTS, ["teams"], RebuildScope.SAME_SEASON
)
def _game_rows(flow: Workflow, path: str) -> DataFrame:
    lines = flow.read("attach_market_lines") if flow.with_lines else None
    writer = flow.writer("game_rows", wide=True, served=True)
    if flow.point_in_time:
        features_df = _build_pregame_features(flow, full=True)
        return writer(
            with_lines(features_df, lines) if flow.with_lines else features_df, path
        )
    options = {
        "lines": lines,
        "seasons": writer.change and writer.change.seasons,
        "write": writer,
    }
    return features.write_game_rows(
        flow.spark,
        *map(flow.path, GAME_ROW_INPUTS),
        path,
        flow.feeds["teams"],
        **options,
    )


@_register_stage(
    "game_rows_strict", "processed", GAME_ROW_INPUTS, ["teams"], RebuildScope.ALL
)
def _game_rows_strict(flow: Workflow, path: str) -> DataFrame:
    input_paths = map(flow.path, GAME_ROW_INPUTS)
    writer = flow.writer("game_rows_strict", wide=True)
    return features.write_game_rows(
        flow.spark, *input_paths, path, flow.feeds["teams"], strict=True, write=writer
    )


@_register_stage(
    "scored_games",
    "processed",
    needs=["games_core", "game_rows"],
    reach=RebuildScope.ALL,
)
def _scored_games(flow: Workflow, path: str) -> DataFrame:
    """Reconcile per-season counts to check that the joins neither drop nor duplicate scored games."""
    core_counts_df, joined_counts_df = (
        count_scored_games_by_season(flow.read(name)).toDF("season", name)
        for name in ("games_core", "game_rows")
    )
    rule = DataCheckRule(
        "games_core IS DISTINCT FROM game_rows",
        "games_core and game_rows differ in scored games",
    )
    return write_with_checks(
        core_counts_df.join(joined_counts_df, "season", "full"),
        [rule],
        partial(write_table, path=path),
    )


@_register_stage(
    "pregame_rows",
    "processed",
    needs=["schedules", *features.PREGAME_INPUTS],
    feeds=["plays", "injuries", "teams", "team_aliases"],
    reach=RebuildScope.FROM_THEN_ON,
)
def _pregame_rows(flow: Workflow, path: str) -> DataFrame:
    return flow.writer("pregame_rows", served=True)(
        _build_pregame_features(flow, full=flow.joint), path
    )


@_register_stage(
    "attach_market_lines",
    "processed",
    needs=["schedules"],
    feeds=["odds_events", "teams", "team_aliases"],
)
def _market_lines(flow: Workflow, path: str) -> DataFrame:
    maintenance.store_games(flow.pinned["schedules"].select(*FIXTURE_COLUMNS), path)
    return maintenance.merge_market_lines(flow.pinned, path, flow.today, flow.signs)


@_register_model_stage("fit_feature_scalers", needs=["game_rows"])
def _scalers(flow: Workflow, bundle: Bundle) -> DataFrame:
    return training.fit_feature_scalers(flow.read("game_rows"), bundle, flow.split)


@_register_model_stage("train_score_models", needs=["game_rows", "fit_feature_scalers"])
def _score_models(flow: Workflow, bundle: Bundle) -> DataFrame:
    return training.train_score_models(flow.read("game_rows"), bundle, flow.split)


@_register_model_stage("train_win_classifier", needs=["pregame_rows"])
def _win_model(flow: Workflow, bundle: Bundle) -> DataFrame:
    if not flow.joint:
        return training.train_win_classifier(
            flow.read("pregame_rows"), bundle, flow.split
        )
    scored_df = training.train_joint_win_model(
        flow.read("pregame_rows"), bundle, flow.split
    )
    held_out_df = scored_df.filter("split IN ('valid', 'test') AND y_home IS NOT NULL")
    return held_out_df.selectExpr(
        "game_id", "split", "int(y_home)", "logit", "temperature", "p_home"
    )


@_register_model_stage(
    "fit_market_blend",
    needs=["schedules", "train_win_classifier", "attach_market_lines"],
)
def _blend(flow: Workflow, bundle: Bundle) -> DataFrame:
    games = with_lines(flow.pinned["schedules"], flow.read("attach_market_lines"))
    logits_df = training.calibrated_logits(flow.read("train_win_classifier"))
    return training.fit_market_blend(games, logits_df, bundle, flow.split).as_table(
        flow.spark
    )


@_register_stage(
    "predict_week_pure",
    "processed",
    needs=["game_rows", "pregame_rows", "train_score_models", "train_win_classifier"],
    reach=RebuildScope.ALL,
)
def _picks(flow: Workflow, path: str) -> DataFrame:
    """Export the live season's picks. Weeks that no longer have games get their stale sheet replaced by an empty one."""
    live_season = flow.split.live
    forecaster = replace(flow.forecaster(), bundle=flow.models_for("predict_week_pure"))
    picks_df = write_table(
        forecaster.predict_pure(live_season, None, flow.pick_sheets, align_scores=True),
        path,
    )
    if flow.receipt("predict_week_pure"):
        removed_weeks_df = (
            flow.read("predict_week_pure")
            .filter(f"season = {live_season}")
            .select(WEEK_KEY)
            .subtract(picks_df.select(WEEK_KEY))
        )
        write_weekly_sheets(
            picks_df.limit(0),
            flow.pick_sheets,
            picks_df.columns,
            picks_df.confidence,
            weeks=removed_weeks_df,
        )
    return picks_df


@_register_model_stage("first_picks", needs=["predict_week_pure"])
def _baseline_picks(flow: Workflow, bundle: Bundle) -> DataFrame:
    """Snapshot the predictions made at training time as a baseline for later refreshes."""
    return flow.read("predict_week_pure").select("game_id", "p_home_model")
