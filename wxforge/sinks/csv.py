"""Headed CSV export in key order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_line(df: DataFrame) -> Column:
    """The CSV text Spark's writer produces for each row (same quoting rules)."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    return F.to_csv(F.struct(*df.columns), opts)


def write_sorted_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """``df`` in ``order`` as CSV under ``path``. Tasks write parts of the sorted table side by
    side, each a file with a header; their names are in order. A small table is one file."""
    df.orderBy(*order).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
