"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wxforge.session import new_work_dir

#: Words are runs of anything but ASCII white space; ``bytes.split()`` cuts the same way.
WORD_GAP = r"[\x20\x09-\x0D]+"
#: Documents handled at once inside a Python task.
BLOCK_ROWS = 256

SPACES = " \t\n\x0b\f\r"


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` written as Parquet, with these writer options, in the shared folder and read again.

    Later steps start from files that survive lost executors, nothing is computed twice,
    and Spark knows the table's true size, so it broadcasts it only below its own limit.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; empty for null, empty and blank texts."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WORD_GAP)).otherwise(
        F.array().cast("array<string>")
    )


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.size(words(text)).cast("long")


def row_key() -> Column:
    """A digest that tells documents apart where ids are null or repeated. Only rows with the
    same id and text share it; null texts count as empty."""
    return F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))))


def describe_texts(docs: DataFrame, describe: Callable[[list[bytes]], dict], schema: str) -> DataFrame:
    """Replaces ``text`` by columns that Python computes from it; other columns stay.

    ``describe`` gets a few hundred whole texts at a time as UTF-8 bytes, null as empty,
    and returns values for each column of ``schema``.
    """
    kept = docs.drop("text")
    added = StructType.fromDDL(schema)
    out = StructType(kept.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(added)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                texts = part.column(part.num_columns - 1).cast(pa.binary()).fill_null(b"").to_pylist()
                found = describe(texts)
                columns = [pa.array(found[f.name], f.type) for f in types]
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + columns, names=out.names)

    return docs.select(*[F.col(f"`{c}`") for c in kept.columns], "text").mapInArrow(run, out)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Texts of at most ``limit`` labelled documents outside the held-out fifth, with their
    ``label``: those whose ids hash lowest, so the choice is random but repeatable."""
    chosen = (
        labels.select("doc_id", F.col(label).alias("label"))
        .where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")


def packed(values: np.ndarray) -> bytes:
    """Unsigned integers in as many bytes each as the largest needs, all first bytes first."""
    values = values.astype("<u8")
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(block: bytes) -> np.ndarray:
    width = block[0]
    planes = np.frombuffer(block, dtype=np.uint8, offset=1).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    values[:, :width] = planes.T
    return values.reshape(-1).view("<u8").astype(np.int64)
