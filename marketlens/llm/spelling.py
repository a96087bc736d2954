"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A rare word next to a much more frequent one counts as a variant of
it, and of what that one in turn is a variant of.

Near words are found by dense prefix-suffix tiling. Where two words differ in
one letter, what they have in common before and after it reaches the longer
word's length less one. Words are cut into four zones; two near words are equal
outside the zone with the edit, so they meet in a group that shares the letters
before and after this zone. There, matrices of code points, padded to the same
width, compare whole blocks of words with each other. Groups that are too large
for one block are split, and every pair of blocks is a tile of its own.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import materialized
from marketlens.llm.url_filters import lower_ascii

#: Runs of these letters are words.
LETTERS = r"[A-Za-zÀ-ÿ]+"

#: Shorter and rarer words are left out.
MIN_LETTERS, MIN_COUNT = 6, 5

#: So many times as frequent is the form that a variant belongs to.
DOMINANCE = 5

#: Parts of a word, one of which holds the edit.
ZONES = 4

#: Letters of a block, and of the tiles that a task compares together.
BLOCK_LETTERS, TASK_LETTERS = 40_000, 1_000_000


def count_words(documents: DataFrame) -> DataFrame:
    """The words of a column text and how often they occur: (word, n)."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))
    counts = documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.char_length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT))


def tiles(words: DataFrame) -> DataFrame:
    """Every word once for each block of words that it is compared with.

    Columns: word, n, width (letters of the longer word of a pair), the first and
    last place of the zone with the edit, tile, block and alone, which tells
    that the tile compares a block with itself.
    """
    # A word is the longer one of its pairs, or has a letter less than it.
    shapes = F.expr(
        f"""flatten(transform(array(0, 1), less -> transform(sequence(0, {ZONES - 1}), zone -> struct(
            char_length(word) + less AS width,
            (char_length(word) + less) * zone div {ZONES} AS start,
            (char_length(word) + less) * (zone + 1) div {ZONES} AS end))))"""
    )
    shaped = words.select("word", "n", F.inline(shapes))
    outside = F.expr("concat(left(word, start), '_', right(word, width - end))")
    shaped = shaped.withColumn("outside", outside)
    groups = shaped.groupBy("width", "outside").agg(
        F.count("*").alias("members"), F.max(F.char_length("word") == F.col("width")).alias("has_longer")
    )
    groups = groups.where("members > 1 AND has_longer").drop("has_longer")
    blocks = F.ceil(F.col("members") * F.col("width") / BLOCK_LETTERS)
    blocked = shaped.join(groups, ["width", "outside"]).withColumn("blocks", blocks)
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
    met = blocked.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return met.select(
        "word", "n", "width", "start", "end", "block",
        F.concat_ws(" ", "outside", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
        (F.col("block") == F.col("other")).alias("alone"),
    )


def code_points(words: list[str], width: int) -> np.ndarray:
    """A row of code points for each word, padded with zeros."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(-1, width)


def compare_tiles(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words among the tiles of a task: (word, near, near_n), both ways round.

    All words have the same width or a letter less. A pair is reported only in
    the zone where its edit begins, hence once.
    """
    rows = rows.sort_values(["tile", "word"], ignore_index=True)
    width = int(rows["width"].iloc[0])
    words, tile = rows["word"].tolist(), rows["tile"].factorize()[0]
    forwards, backwards = code_points(words, width), code_points([word[::-1] for word in words], width)
    longer = rows["word"].str.len().to_numpy() == width
    start, end, block, alone, n = (rows[name].to_numpy() for name in ("start", "end", "block", "alone", "n"))
    pairs = []
    for shift in count(1):  # each word with the one so many rows further on
        a = np.flatnonzero(tile[shift:] == tile[:-shift])
        if not len(a):
            break
        b = a + shift
        # Words of one block are compared in the tile that holds this block alone.
        useful = (longer[a] | longer[b]) & (alone[a] | (block[a] != block[b]))
        a, b = a[useful], b[useful]
        prefix = np.argmin(forwards[a] == forwards[b], axis=1)
        suffix = np.argmin(backwards[a] == backwards[b], axis=1)
        near = (prefix + suffix >= width - 1) & (start[a] <= prefix) & (prefix < end[a])
        pairs.append((a[near], b[near]))
    a, b = (np.concatenate([pair[side] for pair in pairs] or [np.array([], int)]) for side in (0, 1))
    left, right = np.concatenate([a, b]), np.concatenate([b, a])
    found = rows["word"].to_numpy()
    return pd.DataFrame({"word": found[left], "near": found[right], "near_n": n[right]})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words with one edit between them: (word, near, near_n), both ways round."""
    tiled = materialized(tiles(words))
    n_tasks = (tiled.agg(F.sum("width")).first()[0] or 0) // TASK_LETTERS + 1
    task = F.pmod(F.xxhash64("tile"), F.lit(n_tasks))
    return tiled.groupBy("width", task).applyInPandas(compare_tiles, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows (word, form) to the last form, in steps that double: (word, root)."""
    links = materialized(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.select("word", "root").join(onward, "root", "left")
        links = links.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        links = materialized(links)
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The words of a column text with the form that each is a variant of.

    Columns: word; form, its most frequent near word (ties: the first in the order of
    code points) if that is `DOMINANCE` times as frequent, else NULL; root,
    the last form that is reached over forms, or the word itself; n; n_near, the
    number of its near words; form_n. Only A-Z are lower-cased. NULL and empty
    texts have no words, and repeated rows count each time.
    """
    words = materialized(count_words(documents))
    most = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("most")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), most)
    dominant = -F.col("most.less") >= DOMINANCE * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(dominant, F.col("most.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, -F.col("most.less")).alias("form_n"),
    )
    found = materialized(found)
    roots = last_forms(found.where("form IS NOT NULL"))
    rooted = found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
