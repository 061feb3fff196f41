"""Jobs over the landing folder: ingest, quarantine and inventory of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxforge.sources import landed as src
from wxforge.session import new_work_dir, read_table, store


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpacked, numbered lines of every landed file (stored for reuse)."""
    return store(src.unpacked_lines(read_table(spark, tables_dir, "landed_files")), "landed-lines")


def ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed readings and the quarantine of the table ``landed_files``."""
    return ingest_files(read_table(spark, tables_dir, "landed_files"), output_dir)


def ingest_files(files: DataFrame, output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed readings and the quarantine of ``files`` (path, content), both written under
    ``output_dir`` (``readings`` and ``quarantine``); the files are only read."""
    spark = files.sparkSession
    lines = store(src.unpacked_lines(files), "landed-lines")
    parsed = store(src.parsed_lines(lines), "parsed-lines")
    out = output_dir or new_work_dir(spark, "ingest")
    src.good_readings(parsed).write.mode("errorifexists").parquet(f"{out}/readings")
    src.quarantine(lines, parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/readings"), spark.read.parquet(f"{out}/quarantine")


def ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV and ZIP files as typed reading rows: a valid archive wins over its
    plain file, columns bind by header name, unusable files and lines go to quarantine."""
    readings, _ = ingest(spark, tables_dir)
    return readings


def malformed_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: files lacking required columns and single bad lines with reasons."""
    lines = landed_lines(spark, tables_dir)
    return src.quarantine(lines)


def landed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file: archive validity, selection, header drift and line count."""
    return src.inventory(landed_lines(spark, tables_dir))
