"""Finding benchmark questions in documents, also with other numbers and names.

A question stays the same question when its numbers, names and units change. Texts are
therefore compared as templates: words in lower case without punctuation, in which numbers,
names and units are placeholders. Windows of eight template words are hashed and joined with
those of the benchmark, and so are the windows of the original words, which also find what
says too little as a template. Where a document and a question match along a line under
other names, most occurrences of a repeated name must have the same replacement. Equal
numbers and units may mean different things, so each may change by itself.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.llm.common import SPACES, WORD_GAP, row_key, stored
from wxforge.session import read_table

WINDOW = 8
#: A leak covers this many words of a question, or all of a shorter one.
LEAST_WORDS = 13
#: Windows with fewer words beside placeholders say too little as templates; only their
#: original words are looked for.
LEAST_LITERALS = 4
#: Questions with fewer words are found only where a text says nothing else.
LEAST_ALONE = 3
#: Benchmark windows sent to every task at most; a larger benchmark is joined by shuffle.
BROADCAST_WINDOWS = 2_000_000

#: Names and signs of common units, without punctuation.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces "
    "pound pounds ton tons tonnes ml litre litres liter liters gallon gallons second seconds minute minutes hour "
    "hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees kmh mph"
).split()

_NAME_MARK = "\x01"
#: Marks and signs. The plain list comes first because it settles most characters at once.
_PUNCTUATION = rf"[[^{ascii_letters}{digits}\x01{SPACES}]&&[^\p{{L}}\p{{M}}\p{{N}}]]++"

#: Marks beside white space, and line breaks.
_BETWEEN_CLAUSES = rf"\p{{P}}+(?=[{SPACES}]|$)|(?<=^|[{SPACES}])\p{{P}}+|[\n\r]+"


def _plain_words(text: Column) -> Column:
    """Words in lower case without punctuation, names marked.

    A name is a capitalised word inside a sentence, so after a letter, digit or comma.
    """
    named = F.regexp_replace(text, r" (?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", " " + _NAME_MARK)
    plain = F.btrim(F.lower(F.regexp_replace(named, _PUNCTUATION, "")), F.lit(SPACES))
    return F.array_remove(F.split(plain, WORD_GAP), "")


def _placeholder(word: Column) -> Column:
    """What stands for a number, name or unit in a template; null for other words. Only name
    marks and digits sort before the colon."""
    return F.when(word < ":", F.when(word < "0", "<name>").otherwise("<number>")).when(word.isin(UNITS), "<unit>")


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """Rows (key, at, hash, exact): the hashed windows of each text and where they start, once
    as templates and once, ``exact``, with the original words."""
    words = _plain_words(F.col("text"))
    hashed = texts.select(
        key,
        F.transform(words, lambda w: F.xxhash64(F.coalesce(_placeholder(w), w))).alias("template"),
        F.transform(words, lambda w: F.xxhash64(F.ltrim(w, F.lit(_NAME_MARK)))).alias("original"),
    )

    def joined(hashes: str, covered: int) -> Column:
        behind = F.slice(hashes, covered + 1, F.size(hashes))
        return F.zip_with(hashes, behind, lambda a, b: F.xxhash64(a, b)).alias(hashes)

    for covered in (1, 2, 4):  # joining each hash with the one behind its words doubles what it covers
        hashed = hashed.select(key, joined("template", covered), joined("original", covered))
    n = F.greatest(F.size("template") - WINDOW + 1, F.lit(0))
    both = F.concat(F.slice("template", 1, n), F.slice("original", 1, n))
    return hashed.select(key, n.alias("n"), F.posexplode(both).alias("place", "hash")).select(
        key, (F.col("place") % F.col("n")).alias("at"), "hash", (F.col("place") >= F.col("n")).alias("exact")
    )


def _standing_alone(texts: DataFrame, key: str) -> DataFrame:
    """Rows (key, hash) of running original words, fewer than a window, that stand between
    marks or the ends of the text. One or two words must be the whole text."""
    clauses = F.filter(F.transform(F.split("text", _BETWEEN_CLAUSES), _plain_words), lambda c: F.size(c) > 0)
    split = texts.select(key, clauses.alias("clauses")).withColumn("n_words", F.size(F.flatten("clauses")))

    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("clauses") - length + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.flatten(F.slice("clauses", i, length)))

    every = F.flatten(F.array(*[runs(length) for length in range(1, WINDOW)]))
    telling = F.filter(
        every, lambda run: (F.size(run) < WINDOW) & ((F.size(run) >= LEAST_ALONE) | (F.size(run) == F.col("n_words")))
    )
    hashes = F.transform(telling, lambda run: F.xxhash64(F.transform(run, lambda w: F.ltrim(w, F.lit(_NAME_MARK)))))
    return split.where("n_words > 0").select(key, F.explode(F.array_distinct(hashes)).alias("hash"))


def _slots(texts: DataFrame, key: str) -> DataFrame:
    """Rows (key, at, value) of the values behind placeholders."""
    return texts.select(key, F.posexplode(_plain_words(F.col("text"))).alias("at", "value")).where(
        _placeholder(F.col("value")).isNotNull()
    )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and question it contains: doc_id, item_id, n_windows (different
    windows of the question found) and item_windows.

    A leak has at least the windows of ``LEAST_WORDS`` running words. Questions of under
    eight words are one window. They are found by their original words, and only where these
    stand alone between marks, so that "What is it" isn't found in "what is it about". Null texts, texts
    without words and rows without id match nothing. Repeated rows count once.
    """
    questions = benchmark.select("item_id", "text").where("item_id IS NOT NULL")
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    n_words = F.size(_plain_words(F.col("text")))
    short = questions.where(n_words.between(1, WINDOW - 1))
    poor = _literal_poor(questions).withColumn("poor", F.lit(True))
    windows = _windows(questions, "item_id").join(poor, ["item_id", "at"], "left")
    asked = windows.where("exact OR poor IS NULL").select("item_id", "at", "hash", "exact", F.isnull("poor").alias("telling"))
    searched = _windows(texts, "doc_id").select("doc_id", "at", "hash")
    if not short.isEmpty():
        hashed = F.xxhash64(F.transform(_plain_words(F.col("text")), lambda w: F.ltrim(w, F.lit(_NAME_MARK))))
        asked = asked.union(short.select("item_id", F.lit(0), hashed, F.lit(True), F.lit(False)))
        searched = searched.union(_standing_alone(texts, "doc_id").select("doc_id", F.lit(0), "hash"))
    # A window without placeholders has one hash for both; it then counts as exact.
    asked = stored(
        asked.groupBy("item_id", "at", "hash").agg(F.max("exact").alias("exact"), F.max("telling").alias("telling")),
        "benchmark-windows",
    ).withColumnRenamed("at", "item_at")
    if asked.count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    found = stored(
        searched.join(asked, "hash")
        .groupBy("doc_id", "item_id", "at", "item_at")
        .agg(F.max("exact").alias("exact"), F.max("telling").alias("telling")),
        "benchmark-matches",
    ).withColumn("shift", F.col("at") - F.col("item_at"))

    broken = _inconsistent(docs, questions, found).withColumn("broken", F.lit(True))
    telling = F.countDistinct(F.when(F.col("telling"), F.col("item_at")))
    sizes = asked.groupBy("item_id").agg(
        F.countDistinct("item_at").alias("item_windows"), telling.alias("item_telling")
    )
    least = F.lit(LEAST_WORDS - WINDOW + 1)
    return (
        found.join(broken, ["doc_id", "item_id", "shift"], "left")
        .where("exact OR broken IS NULL")
        .groupBy("doc_id", "item_id")
        .agg(F.countDistinct("item_at").alias("n_windows"), telling.alias("n_telling"))
        .join(sizes, "item_id")
        .where(
            (F.col("n_windows") >= F.least(least, "item_windows"))
            | ((F.col("n_telling") > 0) & (F.col("n_telling") >= F.least(least, "item_telling")))
        )
        .select("doc_id", "item_id", "n_windows", "item_windows")
    )


def _literal_poor(questions: DataFrame) -> DataFrame:
    """Windows (item_id, at) of questions that are mostly placeholders."""
    covered = F.explode(F.sequence(F.greatest(F.col("at") - WINDOW + 1, F.lit(0)), F.col("at")))
    return (
        _slots(questions, "item_id")
        .distinct()
        .select("item_id", covered.alias("at"))
        .groupBy("item_id", "at")
        .count()
        .where(F.col("count") > WINDOW - LEAST_LITERALS)
        .select("item_id", "at")
    )


def _inconsistent(docs: DataFrame, questions: DataFrame, found: DataFrame) -> DataFrame:
    """Matches along a line (doc_id, item_id, shift) in which at most half of the places of
    repeated names have the most frequent replacement of their name."""
    line = ["doc_id", "item_id", "shift"]
    lines = (
        found.groupBy(*line)
        .agg(F.min("item_at").alias("from"), (F.max("item_at") + WINDOW - 1).alias("to"), F.min("exact").alias("exact"))
        .where("NOT exact")
    )
    names = _slots(questions, "item_id").where(_placeholder(F.col("value")) == "<name>")
    asked = names.withColumnRenamed("at", "item_at").withColumnRenamed("value", "asked")
    expected = stored(
        lines.join(asked, "item_id")
        .where(F.col("item_at").between(F.col("from"), F.col("to")))
        .select(*line, "asked", (F.col("item_at") + F.col("shift")).alias("at")),
        "benchmark-slots",
    )
    concerned = docs.select("doc_id", "text").join(expected.select("doc_id").distinct(), "doc_id", "left_semi")
    return (
        _slots(concerned, "doc_id")
        .join(expected, ["doc_id", "at"])
        .distinct()
        .groupBy(*line, "asked", "value")
        .count()
        .groupBy(*line, "asked")
        .agg(F.max("count").alias("agreeing"), F.sum("count").alias("places"))
        .where("places > 1")
        .groupBy(*line)
        .agg(F.sum("agreeing").alias("agreeing"), F.sum("places").alias("places"))
        .where("2 * agreeing <= places")
        .select(*line)
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark question, with all columns. Each text is
    searched by itself, also where ids are null or repeated."""
    searched = docs.select(row_key().alias("doc_id"), "text")
    leaks = stored(benchmark_leaks(searched, benchmark).select(F.col("doc_id").alias("_leaking")).distinct(), "leaking-documents")
    return docs.join(leaks, row_key() == F.col("_leaking"), "left_anti")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark question found in a document."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
