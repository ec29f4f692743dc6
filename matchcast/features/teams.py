"""Team code and name lookups.

The lookup tables grow with the number of teams, so these joins have no broadcast hint: Spark broadcasts a table
automatically while it is small enough. Beyond that, ``skew_safe_left_join`` detects hot team keys and salts them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.config import SIDES
from matchcast.functions.text import code, name_key
from matchcast.operators.lookups import aggregate_as_lookup, skew_safe_left_join
from matchcast.operators.sides import join_sides


def canonicalize_team_codes(
    df: DataFrame, aliases: DataFrame, *columns: str
) -> DataFrame:
    """Replace raw team codes with canonical ones: trim, upper-case, then look up once in ``aliases``."""
    alias_lookup = aliases.selectExpr("alias_abbr AS _alias", "team_abbr AS _canonical")
    for column in columns:
        joined = skew_safe_left_join(
            df.withColumn("_alias", code(column)), alias_lookup, ["_alias"]
        )
        df = joined.withColumn(column, F.coalesce("_canonical", "_alias")).drop(
            "_alias", "_canonical"
        )
    return df


def canonicalize_game_teams(games: DataFrame, aliases: DataFrame) -> DataFrame:
    return canonicalize_team_codes(games, aliases, "home_team", "away_team")


def get_codes_by_team(aliases: DataFrame) -> DataFrame:
    """Return the normalized ``codes`` that map to each canonical ``team``. A team with no row has only its own code."""
    self_aliases = aliases.selectExpr("team_abbr AS alias_abbr", "team_abbr").join(
        aliases, "alias_abbr", "left_anti"
    )
    all_aliases = self_aliases.unionByName(aliases).withColumnRenamed(
        "team_abbr", "team"
    )
    return aggregate_as_lookup(
        all_aliases, ["team"], F.collect_set("alias_abbr").alias("codes")
    )


def with_name_keys(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``home_key`` and ``away_key``: the canonical teams' names in the odds service, normalized as join keys."""
    games_with_names = join_sides(
        games, teams.selectExpr("team_abbr AS team", "team_name AS key"), shared=[]
    )
    return games_with_names.withColumns(
        {
            f"{side}_key": name_key(F.coalesce(f"{side}_key", f"{side}_team"))
            for side in SIDES
        }
    )
