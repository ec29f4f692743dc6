"""Key columns and defaults shared across the library."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_KEY = ["season", "week"]
TEAM_WEEK_KEY = ["season", "week", "team"]
FIXTURE_COLUMNS = ["game_id", "season", "week", "home_team", "away_team"]
SIDES = ("home", "away")
# Partition column for tables that are updated weekly, and the SQL that derives it from a row's season and week.
PERIOD_COL = "period"
GAME_WEEK_SQL = "100L * season + week"

SEASONS = tuple(range(2018, 2026))
REGULAR_SEASON = "REG"
SEED = 42

# Feed size scales with the number of teams, not the number of weeks, so results with one row per season and week
# are safe to collect to the driver. This limit is enforced on every such collect.
MAX_WEEKS = 10_000


@dataclass(frozen=True)
class SeasonSplit:
    """Seasons used for training, validation (model selection and calibration), testing and live picks."""

    train: tuple[int, ...] = (2018, 2019, 2020, 2021, 2022)
    valid: int = 2023
    test: int = 2024
    live: int = 2025

    def __post_init__(self) -> None:
        if self.valid == self.test or {self.valid, self.test} & set(self.train):
            raise ValueError(
                f"training, validation and test seasons must not overlap: {self}"
            )

    def is_train(self) -> Column:
        return F.col("season").isin(*self.train)

    def is_held_out(self) -> Column:
        return F.col("season").isin(self.valid, self.test)

    def label(self) -> Column:
        """Map the ``season`` column to 'train', 'valid' or 'test', or to null for any other season."""
        return (
            F.when(self.is_train(), "train")
            .when(F.col("season") == self.valid, "valid")
            .when(F.col("season") == self.test, "test")
        )


DEFAULT_SPLIT = SeasonSplit()
