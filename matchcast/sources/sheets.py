"""Human-readable weekly CSV exports: ``<folder>/slate=2025_wk03/part-*.csv``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.config import WEEK_KEY


def write_weekly_sheets(
    df: DataFrame,
    folder: str,
    columns: Sequence[str],
    rank_by: Column,
    weeks: DataFrame | None = None,
) -> None:
    """Write stored rows as one CSV with a header per season and week, sorted by ``rank_by`` descending, then by game.

    Each week in ``weeks`` (by default those in ``df``) gets a file, header-only if it has no rows, that overwrites
    the week's previous file. Other weeks are left untouched. Each file is sorted and written by a single task.
    """
    slate = F.format_string("%d_wk%02d", *WEEK_KEY).alias("slate")
    cells = F.expr(
        "array(" + ", ".join(f"string({name})" for name in columns) + ") AS cells"
    )
    data_df = df.select(
        slate, F.lit(False).alias("is_header"), rank_by.alias("rank"), "game_id", cells
    )

    # Emit the header as a row that sorts first, so the same write also produces files for empty weeks.
    headers_df = (df if weeks is None else weeks).select(slate).distinct()
    headers_df = headers_df.withColumns(
        {"is_header": F.lit(True), "cells": F.split(F.lit(",".join(columns)), ",")}
    )
    (
        data_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "slate")
        .sortWithinPartitions("slate", F.desc("is_header"), F.desc("rank"), "game_id")
        .selectExpr(
            "slate", *(f"cells[{i}] AS {name}" for i, name in enumerate(columns))
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slate")
        .csv(
            folder,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )
