"""Personal data: fixed formats first, then identifiers found by their contexts.

E-mail and IP addresses, payment cards and phone numbers have formats that can be checked.
Other identifiers are recognised by what stands before them. The entities found by format and
long values that look random are seeds: the two words before them form patterns. A pattern is trusted if it precedes
trusted values and hardly any value known to be something else; values nothing is known of
don't count. What a trusted pattern precedes is trusted in turn, until no pattern is added.
Whatever looks like an identifier and follows a trusted pattern is then marked as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.llm.common import stored
from wxforge.session import read_table

#: Formats by kind, in the order of the output. Possessive repeats and the conditions on
#: what stands before keep long texts of one character class linear; they don't change
#: which matches are found.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[0-9\x20-](?<![\x20-]{2}))++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may be an identifier of another kind: at least six characters with a digit.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{6})[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+"
#: Long values that go from letters to digits again and again look drawn at random, as keys,
#: passwords and tokens are. They are seeds too.
RANDOM = r"^(?=.{20})[0-9]*+(?:[A-Za-z_-]++[0-9]++){4}"

#: Values known to be something else if no format covers them: short numbers, card numbers
#: with a wrong check digit, impossible addresses, dates, years, and words with a number.
OTHERWISE = (
    r"^(?:[0-9]{2,5}|[0-9](?:[\x20-]?[0-9]){12,18}|[0-9]++(?:\.[0-9]++){3}"
    r"|(?:1[0-9]|20)[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}-[0-9]{1,2}-(?:1[0-9]|20)[0-9]{2}"
    r"|(?:1[0-9]|20)[0-9]{2}-(?:1[0-9]|20)[0-9]{2}|[0-9]{1,4}(?:-[a-z]{2,})+|(?:[a-z]{2,}-)+[0-9]{1,2})$"
)

#: Stands for earlier values in the text before a match.
MARK = "\x01"
#: Earlier values of any kind, of which parts may be marks already.
EARLIER = (
    r"(?<![A-Za-z0-9._%+\x01-])[A-Za-z0-9._%+\x01-]++@[A-Za-z0-9\x01-]++(?:\.[A-Za-z0-9\x01-]++)++"
    r"|(?<![0-9])[0-9]++(?:\.[0-9]++){3}|\+[0-9\x01][\x20().0-9\x01-]*[0-9\x01]|[0-9](?:[\x20-]?[0-9]){12,18}"
    rf"|{IDENTIFIER}"
)
#: The earlier values of a list that goes on: nothing but separators follows each of them.
LISTED = r"(?:\x01[\s,;/|&\"'()]*+(?:(?:and|or|und|oder|y|o|et|ou)\s++)?)++$"
#: Characters before a match in which a list is followed back to its start, and the most that
#: a context has; of longer words the end counts.
BEFORE, KEPT = 1000, 60

#: A pattern is trusted if it precedes so many different trusted values, and if they are
#: this share of all different values it precedes of which anything is known.
LEAST_VALUES = 3
LEAST_SHARE = 0.8

SPAN = "array<struct<start:int,end:int,value:string,context:string>>"


def located(text: Column, pattern: str) -> Column:
    """Matches of a pattern as (start, end, value, context): code points, end exclusive, and
    the two words before the match. Earlier values count as one word each, and values in a
    list have the context of the first. Positions follow from the pieces between matches."""
    pieces = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern).alias("gaps")
    )

    def spans(pieces: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            gap, value = F.element_at(pieces["gaps"], i), F.element_at(pieces["values"], i)
            start = done["at"] + F.char_length(gap)
            end = start + F.char_length(value)
            last = F.try_element_at(done["spans"], F.lit(-1))["context"]
            before = F.concat(F.coalesce(F.concat(last, F.lit(MARK)), F.lit("")), F.substring(gap, -BEFORE, BEFORE))
            before = F.regexp_replace(F.regexp_replace(before, EARLIER, MARK), LISTED, "")
            context = F.substring(before, -KEPT, KEPT)
            span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), context.alias("context"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
        found = F.aggregate(F.sequence(F.lit(1), F.size(pieces["values"])), nothing, add, lambda done: done["spans"])
        return F.transform(
            found,
            lambda s: s.withField("context", F.lower(F.regexp_extract(s["context"], r"(\S+\s+\S+|^\S{30,})\s*$", 1))),
        )

    # Passing the pieces as a lambda's variable searches each text once, not once a match.
    found = F.element_at(F.transform(F.array(pieces), spans), 1)
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits; every second digit from the right counts double."""

    def worth(i: Column) -> Column:
        digit = F.ascii(F.substr(digits, F.length(digits) - i, F.lit(1))) - 48
        twice = 2 * digit
        return F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(part, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    digits = _digits(value)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def checked_spans(text: Column, kind: str) -> Column:
    """The matches of one format, leftmost first and without overlaps, and whether each is
    ``valid``."""
    found = located(text, FORMATS[kind])
    if kind == "card":  # the pattern may take one separator too many
        found = F.transform(
            found,
            lambda s: s.withField("value", F.rtrim(s["value"], F.lit(" -"))).withField(
                "end", s["start"] + F.length(F.rtrim(s["value"], F.lit(" -")))
            ),
        )
    return F.transform(found, lambda s: s.withField("valid", _valid(kind, s["value"])))


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Contexts that precede trusted values, from ``mentions`` (context, value, personal).

    ``personal`` is true for seeds, which are trusted throughout, false for
    those known to be something else, and null for all others: these say nothing about a
    context until a trusted one precedes them. Trust only grows, so the search ends."""
    graph = stored(
        mentions.where("context <> ''").groupBy("context", "value").agg(F.max("personal").alias("personal")),
        "pattern-graph",
    )
    seeds = graph.where("personal").select("value")
    trusted, n_patterns = seeds.distinct(), 0
    while True:
        scored = graph.join(trusted.withColumn("trusted", F.lit(True)), "value", "left")
        patterns = stored(
            scored.groupBy("context")
            .agg(F.count("trusted").alias("n_trusted"), F.count(F.coalesce("trusted", "personal")).alias("n_known"))
            .where((F.col("n_trusted") >= LEAST_VALUES) & (F.col("n_trusted") >= LEAST_SHARE * F.col("n_known")))
            .select("context"),
            "trusted-patterns",
        )
        n_before, n_patterns = n_patterns, patterns.count()
        if n_patterns == n_before:
            return patterns
        followers = graph.where("personal IS NULL").join(patterns, "context").select("value")
        trusted = seeds.union(followers).distinct()


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (digest of the spans
    found by format as kind:start:end, in order of kind and start, joined by commas) and
    ``spans``, the same list with the identifiers found by context at its end (kind ``id``).

    Null texts count as empty. Rows repeating an id are searched each.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(
        docs.select(
            "doc_id",
            F.xxhash64("doc_id", text).alias("row"),
            *[checked_spans(text, kind).alias(kind) for kind in FORMATS],
            located(text, IDENTIFIER).alias("other"),
        ),
        "personal-data",
    ).select(
        "doc_id",
        "row",
        *[F.filter(kind, lambda s: s["valid"]).alias(kind) for kind in FORMATS],
        F.filter(F.concat(*FORMATS), lambda s: ~s["valid"]).alias("failed"),
        "other",
    )
    base = F.concat(*FORMATS)

    def free(spans: str, taken: Column = base) -> Column:
        return F.filter(spans, lambda o: ~F.exists(taken, lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))

    seeds = found.select(F.explode(base).alias("m")).select("m.context", "m.value", F.lit(True).alias("personal"))
    others = found.select("row", F.explode(free("other")).alias("m")).select("row", "m.*")
    # Digits inside another value are no value of their own.
    whole = F.concat(base, F.transform("other", lambda o: o.withField("valid", F.lit(True))))
    failed = found.select(F.explode(free("failed", whole)).alias("m")).select("m.context", "m.value")
    unsure = others.select("context", "value").union(failed.where(F.col("value").rlike(OTHERWISE)))
    known = F.when(F.col("value").rlike(OTHERWISE), F.lit(False)).when(F.col("value").rlike(RANDOM), F.lit(True))
    patterns = trusted_patterns(seeds.union(unsure.withColumn("personal", known)))
    added = (
        others.join(patterns, "context")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("added"))
    )

    def written(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    by_context = F.coalesce("added", F.array().cast("array<struct<start:int,end:int>>"))
    fixed = F.concat(*[written(kind, F.col(kind)) for kind in FORMATS])
    return found.join(stored(added, "found-identifiers"), "row", "left").select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(F.array_join(fixed, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(fixed, written("id", by_context)), ",").alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, tables_dir, "documents"))
