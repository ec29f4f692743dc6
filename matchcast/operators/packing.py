"""Pack hundreds of numeric columns into one array column, with their names and types in its metadata.

On a wide table, every operator generates and compiles code for each column, and Parquet adds overhead per column
and file. A packed table carries the same data as one value. The metadata survives joins, renames and storage.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from matchcast.operators.columns import quoted

PACKED_COLUMN = "packed"


def packed(array_sql: str, element_types: Mapping[str, str]) -> Column:
    """Build a packed column from ``array_sql``, recording each element's name and unpacked type in its metadata."""
    return F.expr(array_sql).alias(
        PACKED_COLUMN,
        metadata={PACKED_COLUMN: ",".join(map(" ".join, element_types.items()))},
    )


def coalesce_array_sql(array_sql: str, length: int) -> str:
    """Return SQL that replaces a null array (e.g. after an outer join) with an array of ``length`` nulls."""
    return f"coalesce({array_sql}, array_repeat(double(NULL), {length}))"


def _get_packed_schemas(df: DataFrame) -> dict[str, dict[str, str]]:
    """Return each packed column's element types by name. Elements inherit the column's prefix, such as ``home_``."""
    return {
        field.name: dict(
            (field.name.removesuffix(PACKED_COLUMN) + entry).split()
            for entry in field.metadata[PACKED_COLUMN].split(",")
        )
        for field in df.schema
        if PACKED_COLUMN in field.metadata
    }


def _packed_element_sql(df: DataFrame) -> dict[str, str]:
    return {
        name: (
            f"{column}[{index}]"
            if data_type == "double"
            else f"{data_type}({column}[{index}])"
        )
        for column, element_types in _get_packed_schemas(df).items()
        for index, (name, data_type) in enumerate(element_types.items())
    }


def column_sql_by_name(df: DataFrame) -> dict[str, str]:
    """Map the name of each regular column and packed element to the SQL expression that selects it."""
    packed_schemas = _get_packed_schemas(df)
    return {
        name: quoted(name) for name in df.columns if name not in packed_schemas
    } | _packed_element_sql(df)


def unpack_columns(df: DataFrame) -> DataFrame:
    """Expand all packed columns into regular columns."""
    return (
        df.selectExpr(
            *(
                f"{sql} AS {quoted(name)}"
                for name, sql in column_sql_by_name(df).items()
            )
        )
        if _get_packed_schemas(df)
        else df
    )


def prune_packed_columns(df: DataFrame, required_columns: Collection[str]) -> DataFrame:
    """Keep the regular columns and unpack only ``required_columns``. Spark cannot prune array elements itself."""
    projections = {
        name: sql
        for name, sql in column_sql_by_name(df).items()
        if name in required_columns or name in df.columns
    }
    return df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in projections.items())
    )


def numeric_column_names(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, including packed elements."""
    return [
        *(field.name for field in df.schema if isinstance(field.dataType, NumericType)),
        *_packed_element_sql(df),
    ]


def numeric_array(
    df: DataFrame, names: Sequence[str], zero_if_absent: tuple[str, ...] = ()
) -> Column:
    """Assemble the named columns, regular or packed, into one array of doubles.

    A missing column becomes null, or 0 if its name starts with one of the prefixes in ``zero_if_absent``.
    """
    sql_by_name = {
        name: "0" for name in names if name.startswith(zero_if_absent)
    } | column_sql_by_name(df)
    packed_by_first_element = {
        next(iter(types)): (column, list(types))
        for column, types in _get_packed_schemas(df).items()
    }
    # Reuse a packed array directly when all its elements are requested consecutively in their stored order.
    segments, pending_scalars, position = [], [], 0
    while position < len(names):
        column, elements = packed_by_first_element.get(names[position], (None, []))
        if column and list(names[position : position + len(elements)]) == elements:
            segments += [
                f"array({', '.join(pending_scalars)})",
                coalesce_array_sql(column, len(elements)),
            ]
            pending_scalars = []
            position = position + len(elements)
        else:
            pending_scalars.append(
                f"double({sql_by_name.get(names[position], 'NULL')})"
            )
            position += 1
    last_segment = f"array({', '.join(pending_scalars)})"
    return F.expr(
        f"concat({', '.join([*segments, last_segment])})" if segments else last_segment
    )
