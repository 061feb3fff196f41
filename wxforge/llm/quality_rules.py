"""Quality rules combined by weak supervision.

Rules vote a text bad by one measure each, or good because it reads like prose, or abstain.
No rule decides alone. How far each can be trusted is estimated from how the rules agree over
the whole corpus: expectation-maximisation alternates between the probability that a text
with given votes is good and the rates at which each rule votes on good and on bad texts.
Texts with equal votes are alike to it, so Spark counts the vote patterns (at most three to
the power of the number of rules) and the estimation works on those counts.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.llm.common import describe_texts, stored
from wxforge.session import read_table

SYMBOLS = [c.encode() for c in "#*$%&|<>"]
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capital_words long, n_echo_words long"
REPEAT_WORDS = 8

#: Measure per unit and the share from which a rule votes bad. Below it the rule abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.25),
    "capitals": ("n_capital_words", "n_words", 0.4),
    "repeats": ("n_repeat_words", "n_words", 0.2),
    "echoes": ("n_echo_words", "n_words", 0.15),
    "lines": ("n_dup_lines", "n_lines", 0.3),
    "word_length": ("word_chars", "n_words", 12.0),
}
#: Texts below all these shares read like prose, for which one more rule votes good.
PROSE = [("n_symbols", "n_words", 0.05), ("n_capital_words", "n_words", 0.1), ("n_echo_words", "n_words", 0.03)]
VOTES = [*RULES, "prose"]


def measure(text: bytes) -> tuple:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    spaces = sum(map(text.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")))
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(REPEAT_WORDS))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        covered_to = 0
        for i, w in enumerate(windows):
            if seen[w] > 1:
                repeated += i + REPEAT_WORDS - max(covered_to, i)
                covered_to = i + REPEAT_WORDS
    return (
        len(words),
        len(text.decode()) - spaces,
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        sum(map(bytes.isupper, words)),
        sum(map(eq, words, words[1:])),
    )


def _measures(texts: list[bytes]) -> dict:
    names = [c.split()[0] for c in MEASURES.split(", ")]
    return dict(zip(names, zip(*map(measure, texts))))


def vote(rule: str) -> Column:
    """1 for good, 2 for bad, 0 for an abstention, also where there is nothing to measure."""
    if rule == "prose":
        plain = F.lit(True)
        for part, whole, limit in PROSE:
            plain = plain & (F.col(whole) > 0) & (F.col(part) <= limit * F.col(whole))
        return F.when(plain, 1).otherwise(0)
    part, whole, limit = RULES[rule]
    return F.when((F.col(whole) > 0) & (F.col(part) >= limit * F.col(whole)), 2).otherwise(0)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Log odds of "good" as a table: row 0 has the prior odds at 0, row r + 1 what each vote
    of rule r adds.

    Starts from texts that any rule calls bad as bad ones; pseudo-counts keep rules that
    never vote from deciding.
    """
    rules = patterns.shape[1]
    table = np.zeros((rules + 1, 3))
    if not len(counts):
        return table
    good = np.where((patterns == 2).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        rates = []
        for share in (good * counts, (1 - good) * counts):
            by_vote = np.stack([np.bincount(patterns[:, r], share, minlength=3) for r in range(rules)]) + 1.0
            rates.append(by_vote / by_vote.sum(axis=1, keepdims=True))
        table[1:] = np.log(rates[0]) - np.log(rates[1])
        table[0, 0] = np.log((good @ counts + 1) / ((1 - good) @ counts + 1))
        odds = table[0, 0] + table[np.arange(1, rules + 1), patterns].sum(axis=1)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return table


def rule_verdicts(docs: DataFrame) -> DataFrame:
    """Measures, base rules and verdict of every document.

    ``base_failed`` texts (under 20 words, or over 30 % of the words in repeated passages)
    are never kept; the others are kept if they are more likely good than bad, which
    ``probability`` says. Null texts count as empty, rows repeating an id are judged each.
    """
    measured = stored(describe_texts(docs.select("doc_id", "text"), _measures, MEASURES), "quality-measures")
    voted = measured.withColumns({f"vote_{r}": vote(r) for r in VOTES})
    votes = [f"vote_{r}" for r in VOTES]
    counted = voted.groupBy(*votes).count().toPandas()
    table = estimate(counted[votes].to_numpy(dtype=np.int64).reshape(-1, len(votes)), counted["count"].to_numpy())
    odds = F.lit(float(table[0, 0]))
    for r, name in enumerate(votes):
        odds = odds + F.element_at(F.array(*[F.lit(float(x)) for x in table[r + 1]]), F.col(name) + 1)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return voted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (odds >= 0)).alias("kept"),
        (1 / (1 + F.exp(-odds))).alias("probability"),
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return rule_verdicts(read_table(spark, tables_dir, "documents"))
