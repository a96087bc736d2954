"""Quality of documents by weak supervision.

Simple rules look at a document's statistics and vote for good or bad text, or
abstain. None of them decides alone. Expectation-maximisation estimates from all
documents how often each rule is right about good and about bad text, without
labels, and the votes together give the probability that a document is good.

The estimate needs only the number of documents per pattern of votes. There are
at most 3 ** len(RULES) patterns, however many documents there are.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent short words of English, French, German and Spanish, which running text can't do without.
#: Text without them may be good text in another language.
FUNCTION_WORDS = frozenset(
    """a and are as at be by for from in is it of on that the this to was with
    au avec ce dans de des du elle en est et il la le les ne pas pour que qui sur un une
    auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al como con del el es los las mi no para por se su una y""".split()
)

#: Statistics of a text, in this order; all of them are counts.
STATISTICS = (
    "n_words",  # runs of characters other than ASCII white space
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_lines",  # lines with a word
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in three-word windows that the text has more than once
    "n_function_words",
    "n_capitals",
    "n_loud_marks",  # exclamation and question marks
    "n_stuttered",  # words that equal the word before
)

#: Each rule: a share of two statistics, the most that speaks for good text, and the least that
#: speaks for bad text. Between them the rule abstains. Where the first bound is the larger one,
#: much is good and little is bad. Without a second bound a rule only ever speaks for good text.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.10),
    "capitals": ("n_capitals", "word_chars", 0.10, 0.30),
    "loud_marks": ("n_loud_marks", "n_words", 0.05, 0.20),
    "repeated_words": ("n_repeat_words", "n_words", 0.15, 0.45),
    "stuttered_words": ("n_stuttered", "n_words", 0.05, 0.20),
    "function_words": ("n_function_words", "n_words", 0.12, None),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.15, 0.50),
}


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of STATISTICS for one text; all 0 for NULL or an empty text."""
    text = text or ""
    words = text.encode().split()
    n = len(words)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        inside = np.zeros(n, bool)
        starts = np.fromiter((times[window] > 1 for window in windows), bool, n - 2)
        for shift in range(3):
            inside[shift : n - 2 + shift] |= starts
        repeated = int(inside.sum())
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    function_words = sum(map(_FUNCTION_BYTES.__contains__, words))
    return (
        n,
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        function_words,
        sum(map(text.count, _CAPITALS)),
        text.count("!") + text.count("?"),
        sum(map(bytes.__eq__, words, words[1:])),
    )


_FUNCTION_BYTES = frozenset(form.encode() for word in FUNCTION_WORDS for form in (word, word.capitalize()))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def statistics(text: Column) -> Column:
    """A struct of STATISTICS for a text column."""
    kind = pa.struct([(name, pa.int64()) for name in STATISTICS])

    @arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in STATISTICS) + ">")
    def counted(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(text.as_py()) for text in texts], np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in rows.reshape(-1, len(STATISTICS)).T], fields=list(kind)
        )

    return counted(text)


def votes(counts: Column) -> list[Column]:
    """One vote per rule from a struct of statistics: 1 good, -1 bad, 0 abstains.

    Rules abstain on texts without words.
    """
    columns = []
    for part, whole, good, bad in RULES.values():
        share = counts[part] / F.nullif(counts[whole], F.lit(0))
        if bad is None:
            is_good, is_bad = share >= good, F.lit(False)
        else:
            is_good, is_bad = (share <= good, share >= bad) if good < bad else (share >= good, share <= bad)
        columns.append(F.when(is_good, 1).when(is_bad, -1).otherwise(0))
    return columns


def estimate(patterns: np.ndarray, times: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Log-odds for good text: per rule for the votes -1, 0, 1, then the prior's in the last row.

    `patterns` has a row of votes per distinct pattern, `times` its number of
    documents. Starts from the share of good votes and assumes that rules err
    independently of each other within good and within bad text.
    """
    n_rules = patterns.shape[1]
    cast = (patterns != 0).sum(axis=1)
    good = np.where(cast > 0, (patterns > 0).sum(axis=1) / np.maximum(cast, 1), 0.5)
    good = np.where((patterns < 0).any(axis=1), np.minimum(good, 0.4), np.maximum(good, 0.5))
    odds = np.zeros((n_rules + 1, 3))
    for _ in range(rounds):
        weight = np.stack([times * good, times * (1 - good)])
        for rule in range(n_rules):
            counts = np.stack([weight[:, patterns[:, rule] == vote].sum(axis=1) for vote in (-1, 0, 1)], axis=1)
            shares = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
            odds[rule] = np.log(shares[0] / shares[1])
            # A vote never counts against what it says.
            odds[rule] = min(odds[rule, 0], 0), odds[rule, 1], max(odds[rule, 2], 0)
        odds[-1] = np.log((weight[0].sum() + 1) / (weight[1].sum() + 1))
        total = odds[-1, 0] + sum(odds[rule][patterns[:, rule] + 1] for rule in range(n_rules))
        before, good = good, 1 / (1 + np.exp(-np.clip(total, -50, 50)))
        if np.abs(good - before).max() < 1e-6:
            break
    return odds


def fit_votes(counted: DataFrame, counts: str = "counts") -> np.ndarray:
    """Estimates the rules over all rows; `counts` names a struct of statistics."""
    names = [f"_{rule}" for rule in RULES]
    cast = counted.select(*(vote.alias(name) for vote, name in zip(votes(F.col(counts)), names)))
    rows = cast.groupBy(*names).count().collect()  # one row per pattern of votes
    if not rows:
        return np.zeros((len(RULES) + 1, 3))
    table = np.array([tuple(row) for row in rows], float)
    odds = estimate(table[:, :-1].astype(int), table[:, -1])
    for rule, (_, _, _, bad) in enumerate(RULES.values()):
        if bad is None:  # what such a rule doesn't praise isn't worse for it
            odds[rule, 1] = 0
    return odds


def good_probability(counts: Column, odds: np.ndarray) -> Column:
    """The probability that a text with these statistics is good."""
    parts = [
        F.element_at(F.array(*(F.lit(float(x)) for x in weights)), vote + 2)
        for vote, weights in zip(votes(counts), odds)
    ]
    return 1 / (1 + F.exp(-reduce(add, parts, F.lit(float(odds[-1, 0])))))


def base_failed(counts: Column) -> Column:
    """Whether a text has under 50 words, or over half of them in repeated windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def is_kept(counts: Column, odds: np.ndarray) -> Column:
    """Whether a text passes the base limits and is more likely good than bad."""
    return ~base_failed(counts) & (good_probability(counts, odds) >= 0.5)


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns.

    Texts are looked at twice, to estimate the rules and to decide, which costs
    less than shuffling or writing them in between.
    """
    odds = fit_votes(documents.select(statistics(F.col("text")).alias("counts")))
    return documents.where(is_kept(statistics(F.col("text")), odds))
