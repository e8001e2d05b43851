"""Quality filtering by weak supervision: rules vote, their accuracies are estimated, the posterior decides.

Only DataFrame functions run on the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import new_folder, stage

SPACES = r"[ \t-\r]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_alphanumeric", "n_capitals", "n_sentences")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _with_next(values: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(value, next value)`` for every element but the last."""
    return F.slice(F.zip_with(values, F.slice(values, F.lit(2), F.size(values)), use), F.lit(1), F.greatest(F.size(values) - 1, F.lit(0)))


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the array."""

    def covered(windows: Column) -> Column:  # sorted, so equal windows are neighbours
        twins = _with_next(windows, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
        starts = F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull())))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))))

    both = lambda a, b: F.xxhash64(a, b)
    hashed = bound(_with_next(words, both), lambda pairs: _with_next(pairs, both))
    placed = F.transform(hashed, lambda x, at: F.struct(x.alias("hash"), at.alias("at")))
    return F.when(F.size(words) < 4, 0).otherwise(bound(F.sort_array(placed), covered))


def text_measures(text: Column) -> Column:
    """A struct of ``MEASURES``, all long; a null text has no words.

    ``word_chars``: code points in words; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in 3-word windows found twice or more in the text;
    ``n_alphanumeric``: letters and digits; ``n_capitals``: upper-case letters; ``n_sentences``: sentence ends.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def measure(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            _repeat_words(words),
            F.length(text) - F.length(F.regexp_replace(text, r"[\p{L}\p{N}]+", "")),
            F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
            F.regexp_count(text, F.lit(r"[.!?](\s|$)")),
        )
        return F.struct(*(value.cast("long").alias(name) for name, value in zip(MEASURES, values, strict=True)))

    return bound(F.filter(F.split(text, SPACES), lambda word: word != ""), measure)


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes(m: Callable[[str], Column]) -> list[Column]:
    """Each rule's vote on a text's measures: 1 for good, -1 for bad, 0 to abstain.

    Several rules see one kind of fault from different sides, since accuracies
    can only be estimated from rules that overlap.
    """
    one = F.lit(1)
    words = F.greatest(m("n_words"), one)
    symbols, repeats, sentence = m("n_symbols") / words, m("n_repeat_words") / words, words / (m("n_sentences") + 1)
    other, capitals = 1 - m("n_alphanumeric") / F.greatest(m("word_chars"), one), m("n_capitals") / F.greatest(m("n_alphanumeric"), one)
    return [
        _vote(symbols < 0.1, symbols > 0.25),
        _vote(other < 0.06, other > 0.1),
        _vote(capitals < 0.15, capitals > 0.3),
        _vote((sentence > 5) & (sentence < 40), (sentence < 3) | (sentence > 60)),
        _vote(repeats < 0.1, repeats > 0.3),
        _vote(m("n_dup_lines") == 0, m("n_dup_lines") * 40 > words),
    ]


def estimate_quality(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Posterior probability of "good" per vote pattern, by expectation-maximisation.

    ``patterns`` counts the texts per vote pattern.  Given the quality, rules
    vote independently, each with its own chances to be right about good texts
    and about bad ones; an abstention says nothing.  The first guess calls a
    text bad if any rule does.  As rules are written to be right more often than
    wrong, a rule's bad vote never counts in a text's favour, nor its good vote
    against it.
    """
    rules = range(len(next(iter(patterns), ())))
    good = {votes: 0.1 if -1 in votes else 0.95 for votes in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        share = (1 + sum(n * good[votes] for votes, n in patterns.items())) / (2 + total)
        weight = {}
        for rule in rules:
            chance = {}
            for quality in (True, False):
                cast = {vote: 1 + sum(n * (good[v] if quality else 1 - good[v]) for v, n in patterns.items() if v[rule] == vote) for vote in (1, -1)}
                chance[quality] = cast[1] / (cast[1] + cast[-1])
            weight[rule, 0] = 0.0
            weight[rule, 1] = max(0.0, math.log(chance[True] / chance[False]))
            weight[rule, -1] = min(0.0, math.log((1 - chance[True]) / (1 - chance[False])))
        for votes in patterns:
            odds = math.log(share / (1 - share)) + sum(weight[rule, votes[rule]] for rule in rules)
            good[votes] = 1 / (1 + math.exp(-odds))
    return good


def base_failed(m: Callable[[str], Column]) -> Column:
    """Too short to judge, or mostly repetition."""
    return (m("n_words") < 50) | (100 * m("n_repeat_words") > 50 * m("n_words"))


def judge_quality(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """The columns of ``documents`` in the struct ``document``, with the struct ``measures``, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability that the text is good, given all
    rules' votes and accuracies estimated from every row.  ``kept`` is false for
    rows that fail the base rule, else whether ``quality`` reaches ``least``.
    Every row is judged on its own, repeated ones too; a null or empty text
    fails the base rule.  An empty table gives no rows.
    """
    m = lambda name: F.col(f"measures.{name}")
    measured = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document"), text_measures(F.col("text")).alias("measures"))
    measured = stage(measured, new_folder(documents.sparkSession, "quality"), "measured")
    votes = F.array(*rule_votes(m))
    patterns = {tuple(row[0]): row[1] for row in measured.groupBy(votes).count().collect()}  # at most 3 to the power of rules
    posterior = estimate_quality(patterns)
    code = lambda values: sum((value + 1) * 3**i for i, value in enumerate(values))
    by_code = {code(votes): posterior.get(votes, 0.5) for votes in product((-1, 0, 1), repeat=len(rule_votes(m)))}
    table = F.array(*(F.lit(by_code[i]) for i in range(len(by_code))))
    quality = table[code(rule_votes(m))]
    judged = measured.withColumn("base_failed", base_failed(m)).withColumn("quality", quality)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
