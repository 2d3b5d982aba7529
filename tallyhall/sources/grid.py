"""Header-first text grids (exported worksheets) read and written as CSV.

Cells are quoted where they hold commas, quotes or line breaks, with a quote doubled
inside a quoted cell. Leading and trailing spaces are kept on both sides. A blank
cell reads back as '', never NULL, as a worksheet export shows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_grid(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All-text table named by the grid's header row; blank cells become ''.

    With ``columns``, only these are returned, and a ValueError names those that are missing.
    """
    df = (
        spark.read.options(**_CSV_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if absent := [c for c in columns or () if c not in df.columns]:
        raise ValueError(f"the sheet at {path} has no column {', '.join(absent)}")
    return df.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns or df.columns])


def write_grid(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the grid at ``path`` with a header row and every row of ``df`` as text.

    Each writing task produces one part file with its own header row, which
    ``read_grid`` skips, so a grid of any size is written in parallel. ``single_file``
    gathers a small grid (a sheet to hand to a person) into one file and one task.
    """
    out = df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_CSV_OPTIONS).option("quoteAll", "false").option(
        "emptyValue", '""'
    ).option("nullValue", "").csv(path)
