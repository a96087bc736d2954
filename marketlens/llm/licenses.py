"""License phrases and notices in documents, found by diagonal voting.

All pairs of neighbouring words of a document are joined by hash with the pairs
of the templates. A shared pair votes for a diagonal, the difference of its
places in document and template: a copied passage gives many votes for one
diagonal. Diagonals a few words apart belong to one passage with words added or
left out and are merged. A span counts if the pairs that it shares, compared
word by word, cover enough of the template.

Everything is a DataFrame expression. Only shared pairs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license; every place counts at which one stands word by word.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Passages of license notices, from their openings, conditions and disclaimers, and the license that they tell of.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial"
    " portions of the software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is"
    " distributed on an as is basis": "apache",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the"
    " gnu general public license": "gpl",
    "this program is distributed in the hope that it will be useful but without any warranty without even the"
    " implied warranty of merchantability or fitness for a particular purpose": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the"
    " following disclaimer": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied"
    " warranties": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under a creative commons attribution": "cc",
}

#: Words hashed together, distance of diagonals that are merged, and the share of a notice's pairs
#: that a span must have.
GRAM_WORDS, NEAR_DIAGONALS, MIN_COVERAGE = 2, 3, 0.8

#: Runs of letters, digits and characters beyond ASCII, in lower-cased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text after lower-casing A-Z; none for NULL."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD_PATTERN), F.lit(0)), F.array().cast("array<string>"))


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per pair of neighbouring words of each template: a fixed small table."""
    rows = [
        (number, label, kind, len(template.split()) - GRAM_WORDS + 1, at, template.split()[at : at + GRAM_WORDS])
        for kind, templates in (("phrase", phrases), ("notice", notices))
        for number, (template, label) in enumerate(templates.items())
        for at in range(len(template.split()) - GRAM_WORDS + 1)
    ]
    table = spark.createDataFrame(
        rows, "number int, label string, kind string, n_grams int, gram_at int, gram array<string>"
    )
    return table.withColumn("hash", F.xxhash64(F.col("gram")[0], F.col("gram")[1]))


def find_licenses(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Licenses of every document.

    Columns: doc_id; n_words; spans, an array of (label, kind, first_word,
    coverage) with words counted from 0; NULL and empty texts have no words and
    no spans. A repeated row gives a repeated row.
    """
    of_text = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words")
    ).withColumn("n_words", F.size("words"))

    def gram(at: Column) -> Column:
        pair = [F.get(F.col("words"), at + shift) for shift in range(GRAM_WORDS)]
        return F.struct(F.xxhash64(*pair).alias("hash"), F.array(*pair).alias("found"))

    grams = F.transform(F.sequence(F.lit(0), F.size("words") - GRAM_WORDS), gram)
    none = F.array(F.lit(None).cast("struct<hash: bigint, found: array<string>>"))
    # Place 0 is a row for the document itself; it matches no template. Rows hold their own words
    # and not the whole text's, so the work grows with the length of a text and not with its square.
    placed = of_text.select(
        "doc_id",
        "text_hash",
        "n_words",
        F.posexplode(F.when(F.col("n_words") < GRAM_WORDS, none).otherwise(F.concat(none, grams))).alias("place", "at"),
    ).select("doc_id", "text_hash", "n_words", "place", "at.*")
    templates = F.broadcast(template_grams(documents.sparkSession, phrases, notices))
    shared = (
        placed.join(templates, "hash", "left")
        .where((F.col("place") == 0) | (F.col("found") == F.col("gram")))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            "kind",
            "number",
            "label",
            "n_grams",
            "gram_at",
            (F.col("place") - 1 - F.col("gram_at")).alias("diagonal"),
        )
    )
    document = ["doc_id", "text_hash", "n_words"]
    template = [*document, "kind", "number", "label", "n_grams"]
    votes = (
        shared.repartition("doc_id", "text_hash")
        .groupBy(*template, "diagonal")
        .agg(F.collect_set("gram_at").alias("grams"), F.count("*").alias("rows"))
    )
    # A phrase stands word by word on one diagonal; a notice may have neighbours.
    in_order = Window.partitionBy(*template).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(
        F.col("kind") == "notice", NEAR_DIAGONALS
    ).otherwise(0)
    spans = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(in_order))
        .groupBy(*template, "span")
        .agg(
            F.min("diagonal").alias("first_word"),
            F.array_distinct(F.flatten(F.collect_list("grams"))).alias("grams"),
            F.max("rows").alias("rows"),
        )
        .withColumn("coverage", F.size("grams") / F.col("n_grams"))
    )
    enough = F.when(F.col("kind") == "phrase", 1.0).otherwise(min_coverage)
    found = F.when(
        F.col("coverage") >= enough,
        F.struct("label", "kind", F.greatest("first_word", F.lit(0)).alias("first_word"), "coverage"),
    )
    return (
        spans.groupBy(*document)
        .agg(F.collect_list(found).alias("spans"), F.max(F.when(F.col("kind").isNull(), F.col("rows"))).alias("rows"))
        .select("doc_id", "n_words", "spans", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
        .drop("col")
    )


def license_report(licenses: DataFrame) -> DataFrame:
    """One row per document with its license labels.

    `n_base`, `first_word`, `last_word` and `base_labels` tell of phrases that
    stand word by word; `labels` adds those of notices; `score` is the best
    coverage of any template. Labels are distinct, sorted and joined by commas.
    """
    base = F.filter("spans", lambda span: span["kind"] == "phrase")

    def joined(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")

    starts = F.transform(base, lambda span: span["first_word"].cast("long"))
    return licenses.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["coverage"])), F.lit(0.0)).alias("score"),
    )
