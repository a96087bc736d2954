"""Finds benchmark items in documents, also where their passages are reordered.

Documents and items are compared by greedy string tiling. Runs of MIN_MATCH
words that both share, found by hash, are the seeds; then the longest match of
words that are not yet covered is marked, again and again, until none of
MIN_MATCH words is left. Lengths are tried by Karp-Rabin hashes of all windows.
An item is leaked if such tiles cover enough of it, in whatever order.

Items are sent to the tasks in blocks of bounded size, and every document is
compared with every block; documents themselves are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.components import materialized

#: Words in the shortest tile, and the share of an item's words that tiles must cover.
MIN_MATCH, MIN_COVERAGE = 5, 0.8

#: Characters of benchmark text that are sent to the tasks at once.
BLOCK_CHARS = 16_000_000

#: Bytes to bytes: letters in lower case, other ASCII signs than digits to spaces.
_WORDS_ONLY = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)

MATCHES = "array<struct<item_id: bigint, covered: int, n_words: int>>"


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case, without punctuation."""
    return (text or "").lower().encode().translate(_WORDS_ONLY).split()


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of `size` words, given as numbers."""
    hashes = words[: len(words) - size + 1].copy() if len(words) >= size else words[:0]
    for at in range(1, size):
        hashes *= _BASE
        hashes += words[at : at + len(hashes)]
    return hashes


def longest_match(text: np.ndarray, item: np.ndarray, least: int) -> tuple[int, int, int]:
    """Size and places of the longest common run of words; size 0 if under `least`.

    Covered words are 0 in both and match nothing. A common run contains common
    runs of every smaller size, so the size is found by halving.
    """

    def match(size: int) -> tuple[int, int] | None:
        ours, theirs = window_hashes(item, size), window_hashes(text, size)
        free = np.cumsum(np.concatenate([[0], item == 0]))
        ours_free = np.flatnonzero(free[size:] == free[:-size]) if len(ours) else ours[:0].astype(int)
        common = ours_free[np.isin(ours[ours_free], theirs)]
        for at in common:
            for place in np.flatnonzero(theirs == ours[at]):
                if np.array_equal(text[place : place + size], item[at : at + size]):
                    return int(place), int(at)
        return None

    low, high, found = least, min(len(text), len(item)), None
    while low <= high:
        middle = low if found is None else (low + high) // 2
        place = match(middle)
        if place:
            found, low = (middle, *place), middle + 1
        elif found is None:
            return 0, 0, 0
        else:
            high = middle - 1
    return found or (0, 0, 0)


def tiled_words(text: np.ndarray, item: np.ndarray, least: int = MIN_MATCH) -> int:
    """How many of an item's words tiles of at least `least` words cover."""
    text, item, covered = text.copy(), item.copy(), 0
    while True:
        size, place, at = longest_match(text, item, least)
        if not size:
            return covered
        text[place : place + size] = 0
        item[at : at + size] = 0
        covered += size


class ItemBlock:
    """A block of benchmark items that documents are compared with."""

    def __init__(self, items: list[tuple[int, str]], min_match: int, min_coverage: float) -> None:
        self.min_match, self.min_coverage = min_match, min_coverage
        self.numbers: dict[bytes, int] = {}
        self.items = []
        self.seeds: dict[int, list[int]] = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            numbers = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint64)
            for seed in set(window_hashes(numbers, min_match).tolist()):
                self.seeds[seed].append(len(self.items))
            self.items.append((item_id, numbers))
        self.sorted_seeds = np.array(sorted(self.seeds), np.uint64)

    def leaked(self, text: str | None) -> list[dict]:
        """The items that a text covers, each with its number of covered words."""
        words = words_of(text)
        known = np.fromiter(map(self.numbers.get, words, [0] * len(words)), np.uint64, len(words))
        hashes = window_hashes(known, self.min_match)
        if not len(hashes) or not len(self.sorted_seeds):
            return []
        at = np.minimum(np.searchsorted(self.sorted_seeds, hashes), len(self.sorted_seeds) - 1)
        places = np.flatnonzero(self.sorted_seeds[at] == hashes)
        shared: dict[int, list[int]] = defaultdict(list)
        for place in places.tolist():
            for number in self.seeds[int(hashes[place])]:
                shared[number].append(place)
        found = []
        for number, starts in shared.items():
            item_id, item = self.items[number]
            # Tiles cover at most `min_match` words for each place of the item with a shared seed.
            n_places = np.isin(window_hashes(item, self.min_match), hashes[starts]).sum()
            if self.min_match * n_places < self.min_coverage * len(item):
                continue
            near = np.zeros(len(known) + 1, bool)  # other places can't belong to a tile
            for shift in range(self.min_match):
                near[np.array(starts) + shift] = True
            covered = tiled_words(np.where(near[:-1], known, 0), item, self.min_match)
            if covered >= self.min_coverage * len(item):
                found.append({"item_id": item_id, "covered": covered, "n_words": len(item)})
        return found


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items (item_id, text) in blocks of about `block_chars` characters."""
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-total // block_chars)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        yield [tuple(row) for row in rows.select("item_id", "text").collect()]


def leaked_items(text: Column, items: list[tuple[int, str]], min_match: int, min_coverage: float) -> Column:
    """For each text the items of one block that it covers."""

    @arrow_udf(MATCHES)
    def leaked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = ItemBlock(items, min_match, min_coverage)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("covered", pa.int32()), ("n_words", pa.int32())]))
        for texts in batches:
            yield pa.array([block.leaked(text.as_py()) for text in texts], kind)

    return leaked(text)


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Leaked benchmark items: (doc_id, item_id, covered, n_words, coverage).

    One row per document row and item. NULL and empty texts have none, and
    items of fewer than `min_match` words can't be told from chance and are
    never reported.
    """
    found = [
        documents.select("doc_id", F.inline(leaked_items(F.col("text"), block, min_match, min_coverage)))
        for block in item_blocks(items)
    ]
    if not found:
        found = [documents.limit(0).select("doc_id", F.inline(F.lit(None).cast(MATCHES)))]
    return reduce(DataFrame.unionByName, found).withColumn("coverage", F.col("covered") / F.col("n_words"))


def without_leaks(
    documents: DataFrame,
    items: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """The documents that cover no benchmark item, with all their columns.

    With more than one block of items, what each leaves is written before the
    next, so that a task holds one block at a time.
    """
    for number, block in enumerate(item_blocks(items)):
        documents = materialized(documents) if number else documents
        documents = documents.where(F.size(leaked_items(F.col("text"), block, min_match, min_coverage)) == 0)
    return documents
