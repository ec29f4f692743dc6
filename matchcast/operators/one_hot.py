"""One-hot encoding into named features, with categorical levels inferred from the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.text import trim_whitespace
from matchcast.operators.ordering import with_row_number
from matchcast.runtime import collect_bounded, written

MISSING_LEVEL = "UNK"
MAX_ONE_HOT_COLUMNS = 2_000

# Spark column names are case-insensitive. This suffix keeps a literal 'unk' level from colliding with 'UNK'.
_ESCAPE_SUFFIX = "_AS_WRITTEN"


def level(text: Column | str) -> Column:
    """Trim and lower-case text, mapping null to ``MISSING_LEVEL``. The empty string is a level of its own."""
    return F.coalesce(F.lower(trim_whitespace(text)), F.lit(MISSING_LEVEL))


def _feature_names_sql(columns: Sequence[str]) -> str:
    return "array(" + ", ".join(f"concat('{name}_', {name})" for name in columns) + ")"


def _distinct_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        f"explode({_feature_names_sql(columns)}) AS feature"
    ).distinct()


def collect_one_hot_features(
    df: DataFrame, columns: Sequence[str], max_columns: int = MAX_ONE_HOT_COLUMNS
) -> list[str]:
    """Return ``<column>_<level>`` for every level in the given categorical columns, in code-point order.

    Each feature becomes a column, so exceeding ``max_columns`` is an error. ``one_hot_encode_long`` has no such limit.
    """
    feature_rows = collect_bounded(
        _distinct_features(df, columns), max_columns, f"levels of {', '.join(columns)}"
    )
    return sorted(row.feature for row in feature_rows)


def with_one_hot_columns(
    df: DataFrame, columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add one 0/1 column per feature."""
    active_features = F.expr(_feature_names_sql(columns))
    return df.select(
        "*",
        *(
            F.array_contains(active_features, name)
            .cast("int")
            .alias(feature_to_column_name(name))
            for name in features
        ),
    )


def one_hot_encode_long(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One-hot encode all observed levels in long format: ``key, feature, feature_no, flag``."""
    numbered_df = with_row_number(
        _distinct_features(df, columns), [], "feature", "position"
    )
    features_df = written(
        numbered_df.selectExpr("feature", "int(position - 1) AS feature_no")
    )
    feature_no_sql = (
        f"explode(sequence(0, {max(features_df.count() - 1, 0)})) AS feature_no"
    )
    return (
        df.selectExpr(key, f"{_feature_names_sql(columns)} AS present")
        .selectExpr("*", feature_no_sql)
        .join(features_df, "feature_no")
        .selectExpr(
            key,
            "feature",
            "feature_no",
            "int(array_contains(present, feature)) AS flag",
        )
    )


def feature_to_column_name(feature: str) -> str:
    """Return the column name for a feature. The inverse is ``column_to_feature_name``."""
    return (
        feature + _ESCAPE_SUFFIX
        if feature.endswith("_" + MISSING_LEVEL.lower())
        else feature
    )


def column_to_feature_name(column: str) -> str:
    return column.removesuffix(_ESCAPE_SUFFIX)
