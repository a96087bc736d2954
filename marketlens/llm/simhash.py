"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of a text's shingles. Documents whose fingerprints differ in few bits
are near duplicates, directly or through others.

Links are found by meet-in-the-middle ball hashing: every distinct fingerprint
emits all values within half of the allowed distance, and two fingerprints
within the whole distance share at least one of these values. Fingerprints that
share a value lie within the distance of each other, so it is enough to link
each of them to the smallest. A group of copies is a single fingerprint here,
however many documents it has.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.components import connected_components, materialized

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MAX_DISTANCE = 3, 2

#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned number; 0 for a text without words.

    A-Z are lower-cased, words are parted by ASCII white space, and a text
    shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = hashes[start : start + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a signed 64-bit integer; NULL counts as empty."""

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprints(text)


def ball(radius: int) -> list[int]:
    """Signed 64-bit masks of at most `radius` set bits."""
    masks = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b), a < b, that connect all fingerprints within `max_distance` bits.

    `fingerprints` has one column, fingerprint, of distinct values. A value's
    bucket holds at most as many fingerprints as a ball has members. For an odd
    distance the balls are the next larger, and links are verified pair by pair
    within these bounded buckets.
    """
    radius = (max_distance + 1) // 2
    masks = F.array(*map(F.lit, ball(radius)))
    near = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("near")
    )
    if max_distance % 2 == 0:
        counted = near.groupBy("near").agg(
            F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"), F.count("*").alias("n")
        )
        # Most shared values have two fingerprints, which the aggregate holds already.
        shared = materialized(counted.where("n > 1"))
        more = near.join(shared.where("n > 2").select("near", "a"), "near").select(
            "a", F.col("fingerprint").alias("b")
        )
        links = shared.select("a", "b").unionByName(more)
    else:
        others = near.withColumnRenamed("fingerprint", "b")
        links = near.withColumnRenamed("fingerprint", "a").join(others, "near").select("a", "b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return links.where((F.col("a") < F.col("b")) & (distance <= max_distance)).distinct()


def fingerprint_groups(hashed: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of linked fingerprints from (doc_id, fingerprint).

    Columns: fingerprint; root, the smallest fingerprint of the group;
    component_id, the smallest doc_id of the group.
    """
    smallest = materialized(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    links = linked_fingerprints(smallest.select("fingerprint"), max_distance)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    of_root = smallest.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = of_root.groupBy("root").agg(F.min("smallest").alias("component_id"))
    # Written once, so that Spark can split a fingerprint that very many documents share.
    return materialized(of_root.join(named, "root").select("fingerprint", "root", "component_id"))


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Each document's fingerprint and group: (doc_id, fingerprint, component_id).

    `component_id` is the smallest doc_id that can be reached over linked
    fingerprints. Texts without words have fingerprint 0 and are linked like
    any other. A repeated doc_id gives repeated rows; one that is NULL belongs
    to its group but never names it.
    """
    hashed = materialized(
        documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    )
    groups = fingerprint_groups(hashed, max_distance).drop("root")
    return hashed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The one with the smallest doc_id stays; of different texts with this id, the
    one with the smallest hash. NULL comes after all other ids.
    """
    text_hash = F.xxhash64("text")
    hashed = materialized(
        documents.select("doc_id", text_hash.alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    )
    groups = fingerprint_groups(hashed, max_distance).select("fingerprint", "root")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("first")
    staying = hashed.join(groups, "fingerprint").groupBy("root").agg(first)
    staying = staying.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_text"))
    keyed = documents.withColumn("_hash", text_hash)
    chosen = keyed["doc_id"].eqNullSafe(staying["_id"]) & (keyed["_hash"] == staying["_text"])
    return keyed.join(staying, chosen, "left_semi").dropDuplicates(["doc_id", "_hash"]).select(documents.columns)


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
