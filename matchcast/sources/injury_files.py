"""Parsing of team-submitted CSV injury lists, whose column names and order vary by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.text import trim_whitespace, parse_unsigned_int
from matchcast.sources.schemas import INJURIES

COLUMNS = ("season", "week", "team", "position", "status", "player_name")

# Matches one field and its leading comma. Possessive quantifiers avoid a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+")?[^,]*+)'
_HAS_REQUIRED_COLUMNS = " AND ".join(
    f"{name}_at IS NOT NULL" for name in INJURIES.required
)


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _with_header_positions(files_df: DataFrame) -> DataFrame:
    """Add ``lines`` and, per column, ``<name>_at``: the 1-based header position of its first matching name or alias."""

    def position_sql(name: str) -> str:
        candidates = ", ".join(
            f"nullif(array_position(header, '{alias}'), 0)"
            for alias in INJURIES.names_for(name)
        )
        return f"int(coalesce({candidates})) AS {name}_at"

    return (
        files_df.withColumn("lines", F.array_remove(F.split("content", r"\r?\n"), ""))
        .withColumn("header", F.transform(_fields(F.get("lines", 0)), _unquote))
        .selectExpr("file_id", "file_name", "lines", *map(position_sql, COLUMNS))
    )


def get_file_statuses(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status``: 'usable', or the reason it yields no rows."""
    status_expr = f"""CASE WHEN lines IS NULL THEN 'unavailable' WHEN size(lines) = 0 THEN 'empty'
                      WHEN {_HAS_REQUIRED_COLUMNS} THEN 'usable' ELSE 'no_key_columns' END AS status"""
    return _with_header_positions(files_df).selectExpr(
        "file_id", "file_name", status_expr
    )


def parse_injury_files(files_df: DataFrame) -> DataFrame:
    """Parse each data line into a typed row. Empty and missing fields become null; team codes are not normalized."""
    explode_expr = (
        f"posexplode_outer(IF({_HAS_REQUIRED_COLUMNS}, lines, NULL)) AS (line_no, line)"
    )
    lines_df = (
        _with_header_positions(files_df)
        .selectExpr("* EXCEPT (lines)", explode_expr)
        .filter("line_no > 0")
    )
    # Splitting fields is the expensive step, so rebalance first to spread a large file's lines across the cluster.
    fields_df = lines_df.hint("rebalance").withColumn("fields", _fields(F.col("line")))
    raw_df = fields_df.select(
        "file_id",
        "line_no",
        *(
            _unquote(F.try_element_at("fields", f"{name}_at")).alias(name)
            for name in COLUMNS
        ),
    )
    int_columns = {
        name: parse_unsigned_int(trim_whitespace(name), max_digits=9)
        for name in ("season", "week")
    }
    return raw_df.withColumns(
        {name: F.expr(f"nullif({name}, '')") for name in COLUMNS} | int_columns
    )
