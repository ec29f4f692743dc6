"""Quarterback and injury queries."""

from pyspark.sql import DataFrame, SparkSession

from matchcast.features.injuries import latest_reports
from matchcast.plans import features
from matchcast.runtime import make_unique_path
from matchcast.sources.feeds import Feeds


def passer_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly efficiency stats for every passer, including backups."""
    return features.passer_weeks(Feeds.declared(spark, data_dir))


def qb_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's weekly starting quarterback and that passer's form in earlier games."""
    return features.write_qb_form(
        Feeds(spark, data_dir), make_unique_path(spark, "qb_form")
    )


def qb_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which a team changed its starting quarterback or listed one as out."""
    return features.write_qb_flags(
        Feeds(spark, data_dir), make_unique_path(spark, "qb_flags")
    )


def injury_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players listed as out or doubtful per team, week and position group."""
    return features.write_injury_counts(
        Feeds(spark, data_dir), make_unique_path(spark, "injury_counts")
    )


def latest_injury_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest injury report for each player and week."""
    return latest_reports(features.read_injury_reports(Feeds.declared(spark, data_dir)))
