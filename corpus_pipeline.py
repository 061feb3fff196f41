"""The corpus pipeline: from raw documents to token files, one stored stage at a time.

Stages take (spark, docs, tables_dir) and return the documents they keep, the last one the
places of the documents in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.llm.common import stored
from wxforge.llm.decontamination import without_leaks
from wxforge.llm.mixing import mixed_documents
from wxforge.llm.simhash import without_near_duplicates
from wxforge.llm.token_files import tokenized_documents
from wxforge.llm.toxicity import without_toxic
from wxforge.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents appear as often as the mix takes them; lengths follow texts that are cut."""
    return mixed_documents(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return tokenized_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the table ``documents``; each reads what the last one stored."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
