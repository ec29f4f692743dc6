"""Operators on a table's list of columns. They only shape the plan and start no job."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """A table lacks columns that a job cannot do without."""

    def __init__(self, table: str, missing: Sequence[str]) -> None:
        super().__init__(f"{table} is missing required columns: {', '.join(missing)}")
        self.missing = list(missing)


def quoted(name: str) -> str:
    """A column name as SQL. Names that come from the data may hold spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def find_first_column(
    available: Collection[str], candidates: Iterable[str]
) -> str | None:
    """The first candidate that exists as a column. The choice holds for the table, never for one row."""
    return next((name for name in candidates if name in available), None)


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    available = set(df.columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(table, missing)


def non_key_columns(df: DataFrame, keys: Collection[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]


def struct_sql(columns: Iterable[str]) -> str:
    return f"struct({', '.join(map(quoted, columns))})"


def double_array_sql(columns: Iterable[str]) -> str:
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    return f"array({values})" if values else "array_repeat(0D, 0)"
