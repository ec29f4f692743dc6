"""Data quality checks on the rows of a DataFrame."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from matchcast.runtime import written

MAX_ERROR_EXAMPLES = 5


class DataCheckError(ValueError):
    """Raised when rows violate a rule that downstream steps rely on."""


class DataCheckRule(NamedTuple):
    """A data quality rule: ``bad`` is a SQL predicate matching invalid rows, and ``problem`` is the error message."""

    bad: str
    problem: str


def write_with_checks(
    df: DataFrame,
    rules: Sequence[DataCheckRule],
    write_fn: Callable[[DataFrame], DataFrame] = written,
) -> DataFrame:
    """Write the rows and return them, or raise ``DataCheckError`` listing every violated rule.

    Invalid rows are counted during the write, so the checks need no extra job. ``write_fn`` must write to an
    unpublished location, such as the shared directory or an uncommitted stage, so that a failure publishes nothing.
    """
    observation = Observation()
    written_df = write_fn(
        df.observe(
            observation,
            *(F.count_if(F.expr(rule.bad)).alias(rule.problem) for rule in rules),
        )
    )
    if violations := [
        f"{message} ({n_invalid} rows)"
        for message, n_invalid in get_observed_metrics(observation).items()
        if n_invalid
    ]:
        raise DataCheckError("; ".join(violations))
    return written_df


def get_observed_metrics(observation: Observation) -> dict:
    """Return a completed action's metrics, or an empty dict if Spark found that no row could reach the observation."""
    return observation.get if observation._jo.getRow().size() else {}


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1")


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    examples = find_duplicate_keys(df, keys).orderBy(*keys).take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataCheckError(
            f"{table_name} repeats {', '.join(keys)}, for example {[row.asDict() for row in examples]}"
        )


def require_matching_row(df: DataFrame, condition: Column | str, message: str) -> None:
    """Raise unless a row matches ``condition``. Meant for tables that are only read; the scan stops at the first match."""
    if df.filter(condition).isEmpty():
        raise DataCheckError(message)
