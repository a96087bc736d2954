"""Toxicity scores from class-conditional Kneser-Ney models.

Two models, one of toxic and one of ordinary text, give the probability of each
character of a word from the characters before it. Both back off to the same
lower-order model, whose counts come from every document, labelled or not, so
that a rare word is judged by its parts instead of by chance. A word's score is
the difference of its two log-likelihoods, divided by the square root of its
length: chance differences grow that much along a number or key of many
characters. Two words in a row are a phrase, scored by how much more often
toxic text has it than its share of all words explains, so that ordinary words
can be toxic together.

A document has three scores: the mean over its most toxic words, in which an
insult weighs as much in a long text as in a short one; what all clearly toxic
words add up to, relative to the length; and the mean over its most toxic
phrases. A logistic curve, fitted on labelled documents that the models have
not seen, turns them into a probability.

Counts are exact and stay in Spark tables that grow with the text. The different
words are counted once, and everything else follows from this table: the
characters by the up to seven bytes before them, and the score of every word.
Documents are joined with the toxic words and phrases only. A filter of fixed
size keeps most other words out of that join; what it lets through by chance
finds no partner there.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import md5
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import materialized

#: Bytes before a character that the models know, and the discount of the models.
CONTEXT_BYTES, DISCOUNT = 7, 0.75

#: Words and phrases that decide about a document.
MOST_TOXIC = 3

#: A word tells of toxic text from the first score on, and clearly from the second.
TELLING, CLEARLY = 0.75, 1.0

#: A phrase does from this score on, in standard deviations; by chance few of millions reach it.
TELLING_PHRASE = 4.5

#: A phrase is looked at if at least one in so many toxic texts has it, which bounds the number of phrases.
PHRASE_TEXTS = 250

#: At most so many documents fit the weights of the curve. The models learn from all others.
MAX_CURVE = 400_000

#: Different words that a task counts before it hands them on.
MAX_COUNTED = 250_000

#: Words that are scored together.
BLOCK_WORDS = 100_000

#: Labels, toxic words and scores of texts are sent to all tasks up to this number, about 100 bytes each.
MAX_SENT = 200_000

#: Bits of a place in the filter for toxic words and phrases.
FILTER_BITS = 23

_LOWER_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case, without punctuation."""
    return (text or "").encode().translate(_LOWER_WORDS).split()


def phrases_of(words: list[bytes]) -> Iterator[bytes]:
    """Every two words in a row."""
    return map(b" ".join, zip(words, words[1:]))


def character_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each character of the words behind those before it, packed into a number, and the word it is of.

    The lowest byte is the character, 0 at a word's end.
    """
    symbols = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    ends = symbols == 32
    symbols[ends] = 0
    grams, inside = symbols.copy(), np.ones(len(symbols), np.uint64)
    for back in range(1, CONTEXT_BYTES + 1):
        before = np.zeros(len(symbols), np.uint64)
        before[back:] = symbols[:-back]
        before *= inside  # what lies before the word doesn't count
        inside = (before > 0).astype(np.uint64)
        grams |= before << np.uint64(8 * back)
    return grams.view(np.int64), np.cumsum(ends) - ends


def count_words(texts: DataFrame) -> DataFrame:
    """The different words with their numbers in ordinary and toxic text: (expression, ordinary, toxic).

    `texts` has the columns text and class: 0 without a label, 1 ordinary, 2 toxic.
    """

    def rows(counts: list[Counter]) -> Iterator[pa.RecordBatch]:
        for number, counter in enumerate(counts):
            if counter:
                times = pa.array(list(counter.values()), pa.int64())
                none = pa.array(np.zeros(len(counter), np.int64))
                columns = [pa.array(list(counter), pa.binary()), times if number == 1 else none, times if number == 2 else none]
                yield pa.RecordBatch.from_arrays(columns, ["expression", "ordinary", "toxic"])
            counter.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter(), Counter(), Counter()]
        for batch in batches:
            for text, number in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[number].update(words_of(text.as_py()))
                if sum(map(len, counts)) > MAX_COUNTED:
                    yield from rows(counts)
        yield from rows(counts)

    words = texts.select("text", "class").mapInArrow(count, "expression binary, ordinary bigint, toxic bigint")
    return words.groupBy("expression").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def count_grams(words: DataFrame) -> DataFrame:
    """Characters in their contexts (gram) with their numbers in ordinary and toxic text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grams, word = character_grams(batch.column(0).to_pylist())
                different, place = np.unique(grams, return_inverse=True)
                sums = [np.bincount(place, batch.column(i).to_numpy()[word]).astype(np.int64) for i in (1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (different, *sums)], ["gram", "ordinary", "toxic"])

    grams = words.select("expression", "ordinary", "toxic").mapInArrow(count, "gram bigint, ordinary bigint, toxic bigint")
    return grams.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def gram_ratios(grams: DataFrame) -> DataFrame:
    """Log-likelihood ratios by context: (context, unseen, ratios).

    `ratios` maps the characters that labelled text has in a context, `unseen`
    is the ratio of all others. Contexts that labelled text doesn't have are
    left out; there both models are the same.
    """
    near = F.col("gram").bitwiseAND(0xFFFFFFFF)
    # Shared backoff: in how many longer contexts a character follows the near one.
    kinds = materialized(grams.groupBy(near.alias("near")).agg(F.count("*").alias("kinds")))
    symbol = F.col("near").bitwiseAND(255)
    alone = kinds.groupBy(symbol.alias("symbol")).agg(F.count("*").alias("alone"))
    n_kinds = kinds.count()
    outer = F.shiftright("near", 8)
    totals = kinds.groupBy(outer.alias("outer")).agg(F.sum("kinds").alias("all_kinds"), F.count("*").alias("seen"))
    shared = (
        kinds.withColumn("outer", outer)
        .withColumn("symbol", symbol)
        .join(totals, "outer")
        .join(F.broadcast(alone), "symbol")
        .select(
            "near",
            ((F.col("kinds") - DISCOUNT + DISCOUNT * F.col("seen") * F.col("alone") / max(n_kinds, 1)) / F.col("all_kinds")).alias("shared"),
        )
    )

    def backed_off(name: str) -> Column:
        """What a class leaves to the shared model in a context."""
        left = DISCOUNT * F.col(f"seen_{name}") / F.col(f"all_{name}")
        return F.when(F.col(f"all_{name}") > 0, left).otherwise(1.0)

    def log_likelihood(name: str, found: Column) -> Column:
        own = F.greatest(found[name] - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"all_{name}"), F.lit(1))
        return F.log(own + backed_off(name) * found["shared"])

    def ratio(found: Column) -> Column:
        value = log_likelihood("toxic", found) - log_likelihood("ordinary", found)
        return F.struct(found["symbol"].alias("symbol"), value.alias("ratio"))

    labelled = grams.where("ordinary + toxic > 0").withColumn("near", near).join(shared, "near")
    symbol = F.col("gram").bitwiseAND(255).alias("symbol")
    contexts = labelled.groupBy(F.shiftrightunsigned("gram", 8).alias("context")).agg(
        F.collect_list(F.struct(symbol, "ordinary", "toxic", "shared")).alias("symbols"),
        *(F.sum(name).alias(f"all_{name}") for name in ("ordinary", "toxic")),
        *(F.count_if(F.col(name) > 0).alias(f"seen_{name}") for name in ("ordinary", "toxic")),
    )
    return contexts.select(
        "context",
        (F.log(backed_off("toxic")) - F.log(backed_off("ordinary"))).alias("unseen"),
        F.map_from_entries(F.transform("symbols", ratio)).alias("ratios"),
    )


def packed_filter(expressions: DataFrame) -> bytes:
    """A bit for each place that one of the expressions has."""
    places = expressions.select((F.crc32("expression") % (1 << FILTER_BITS)).alias("place")).distinct().toArrow()
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[places["place"].to_numpy()] = True
    return np.packbits(wanted).tobytes()


def unpacked_filter(packed: bytes) -> np.ndarray:
    """Whether each place is taken."""
    return np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)


def passing(counts: Counter, wanted: np.ndarray) -> list[tuple[bytes, int]]:
    """Expressions that the filter lets through, with their counts."""
    places = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) & (len(wanted) - 1)
    return list(compress(counts.items(), wanted[places].tolist()))


def count_phrases(texts: DataFrame, name: str, packed: bytes | None = None) -> DataFrame:
    """In how many texts each phrase occurs: (expression, `name`), of those that a filter lets through."""

    def rows(counts: Counter, wanted: np.ndarray | None) -> pa.RecordBatch:
        found = list(counts.items()) if wanted is None else passing(counts, wanted)
        columns = [pa.array([phrase for phrase, _ in found], pa.binary()), pa.array([n for _, n in found], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["expression", name])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if packed is None else unpacked_filter(packed)
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(set(phrases_of(words_of(text.as_py()))))
                if len(counts) > MAX_COUNTED:
                    yield rows(counts, wanted)
                    counts.clear()
        yield rows(counts, wanted)

    counted = texts.select("text").mapInArrow(count, f"expression binary, {name} bigint")
    return counted.groupBy("expression").agg(F.sum(name).alias(name))


def toxic_phrases(texts: DataFrame, toxic_share: float) -> DataFrame:
    """Phrases that toxic text has more often than chance explains: (expression, score).

    The score is the root of the likelihood ratio against `toxic_share`. A
    phrase counts once for each text, however often the text repeats it.
    """
    # What is too rare to reach the score even if ordinary text never has it needn't be looked up there.
    least = TELLING_PHRASE**2 / (-2 * np.log(toxic_share))
    least = max(least, texts.where("class = 2").count() / PHRASE_TEXTS)
    toxic = materialized(count_phrases(texts.where("class = 2"), "toxic").where(F.col("toxic") >= float(least)))
    ordinary = count_phrases(texts.where("class = 1"), "ordinary", packed_filter(toxic))
    counted = toxic.join(ordinary, "expression", "left").fillna(0, ["ordinary"])
    n = F.col("ordinary") + F.col("toxic")
    evidence = F.col("toxic") * F.log(F.col("toxic") / (n * toxic_share)) + F.when(
        F.col("ordinary") > 0, F.col("ordinary") * F.log(F.col("ordinary") / (n * (1 - toxic_share)))
    ).otherwise(0.0)
    counted = counted.where(F.col("toxic") > n * toxic_share)
    return counted.select("expression", F.sqrt(2 * evidence).alias("score")).where(F.col("score") >= TELLING_PHRASE)


def toxic_words(words: DataFrame, ratios: DataFrame) -> DataFrame:
    """Those of the different words that tell of toxic text: (expression, score).

    Words are scored in blocks, so that each block looks up a gram once for all its words.
    """

    def grams_of(words: pa.Table) -> pa.Table:
        grams = np.unique(character_grams(words["expression"].to_pylist())[0])
        return pa.table({"block": np.full(len(grams), words["block"][0].as_py()), "gram": grams})

    def scored(words: pa.Table, known: pa.Table) -> pa.Table:
        if not (len(words) and len(known)):
            return pa.table({"expression": pa.array([], pa.binary()), "score": pa.array([], pa.float64())})
        order = np.argsort(known["gram"].to_numpy())
        grams, values = known["gram"].to_numpy()[order], known["ratio"].to_numpy()[order]
        ours, word = character_grams(words["expression"].to_pylist())
        at = np.minimum(np.searchsorted(grams, ours), len(grams) - 1)
        sums = np.bincount(word, np.where(grams[at] == ours, values[at], 0))
        scores = sums / np.sqrt(np.bincount(word))
        telling = scores >= TELLING
        return pa.table({"expression": words["expression"].filter(pa.array(telling)), "score": scores[telling]})

    n_blocks = words.count() // BLOCK_WORDS + 1
    words = words.select((F.crc32("expression") % n_blocks).alias("block"), "expression")
    grams = words.groupBy("block").applyInArrow(grams_of, "block bigint, gram bigint")
    ratio = F.coalesce(F.col("ratios")[F.col("gram").bitwiseAND(255)], "unseen")
    known = grams.withColumn("context", F.shiftrightunsigned("gram", 8)).join(ratios, "context")
    known = known.select("block", "gram", ratio.alias("ratio"))
    return words.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(scored, "expression binary, score double")


def text_scores(texts: DataFrame, toxic: DataFrame) -> DataFrame:
    """Scores of the different texts that have toxic words or phrases: (key, most, above, together).

    `toxic` has the columns expression, score and phrase. `key` is the MD5 digest of the text.
    """
    packed = packed_filter(toxic)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = unpacked_filter(packed)
        for batch in batches:
            keys, sizes, expressions, times = [], [], [], []
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                counts = Counter(words)
                counts.update(phrases_of(words))
                here = passing(counts, wanted)
                if here:
                    keys += [md5(text.encode()).digest()] * len(here)
                    sizes += [len(words)] * len(here)
                    expressions += [expression for expression, _ in here]
                    times += [n for _, n in here]
            columns = [pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(expressions, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(times, pa.int64())], ["key", "n_words", "expression", "times"])

    rows = texts.select("text").mapInArrow(found, "key binary, n_words bigint, expression binary, times bigint")
    rows = rows.join(F.broadcast(toxic) if toxic.count() <= MAX_SENT else toxic, "expression")
    # As sets, so that copies of a text count once.
    texts = rows.groupBy("key").agg(
        F.first("n_words").alias("n_words"), F.collect_set(F.struct("score", "times", "phrase", "expression")).alias("found")
    )

    def mean_of_most(phrase: bool) -> Column:
        of_kind = F.filter("found", lambda one: one["phrase"] == phrase)

        def repeated(one: Column) -> Column:
            return F.array_repeat(one["score"], F.least(one["times"], F.lit(MOST_TOXIC)).cast("int"))

        scores = F.flatten(F.transform(of_kind, repeated))
        return added(F.slice(F.sort_array(scores, asc=False), 1, MOST_TOXIC)) / MOST_TOXIC

    def added(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    clearly = F.filter("found", lambda one: ~one["phrase"] & (one["score"] > CLEARLY))
    above = added(F.transform(clearly, lambda one: one["times"] * (one["score"] - CLEARLY)))
    return texts.select(
        "key",
        mean_of_most(False).alias("most"),
        (above / F.sqrt(F.col("n_words") + 9)).alias("above"),
        mean_of_most(True).alias("together"),
    )


def fitted_curve(scores: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of the three scores and the intercept; phrases that tell nothing about unseen text get none."""
    weights = fit_curve(scores, toxic)
    return weights if weights[2] >= 0 else fit_curve(scores * [1, 1, 0], toxic)


def fit_curve(scores: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of the scores and the intercept of the logistic curve.

    Newton's method on targets drawn in slightly from 0 and 1, which keeps the
    curve finite where the classes don't overlap.
    """
    n_toxic, n_ordinary = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    x = np.column_stack([scores, np.ones(len(scores))])
    weights = np.array([0.0] * scores.shape[1] + [np.log((n_toxic + 1) / (n_ordinary + 1))])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - target) + 1e-2 * weights
        curvature = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_documents(documents: DataFrame, labels: DataFrame, label: str = "toxic", output: str = "score") -> DataFrame:
    """Adds a column `output`, the probability that a document's text is toxic.

    Learns from all documents (doc_id, text) and from labels (doc_id, `label` 0
    or 1). Of contradicting labels of a document the toxic one counts; rows with
    a NULL id or label are passed over. Every fourth labelled document fits the
    curve, the others the class models. Without labels of both kinds every
    score is 0.5. NULL and empty texts are scored like texts without toxic words,
    and copies of a text alike. A column named `output` is replaced.
    """
    order = F.xxhash64("doc_id")
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("_toxic"))
        .withColumn("_curve", F.pmod(order, F.lit(4)) == 0)
    )
    known = materialized(known)
    if known.count() <= MAX_SENT:
        known = F.broadcast(known)
    number = F.when(F.col("_curve") | F.col("_toxic").isNull(), 0).otherwise(F.col("_toxic") + 1)
    classes = documents.select("doc_id", "text").join(known, "doc_id", "left").select("text", number.cast("int").alias("class"))
    words = materialized(count_words(classes))
    ordinary, toxic = words.agg(F.sum("ordinary"), F.sum("toxic")).first()
    if not (ordinary and toxic):
        return documents.withColumn(output, F.lit(0.5))
    grams = materialized(count_grams(words))
    telling = toxic_words(words, materialized(gram_ratios(grams))).withColumn("phrase", F.lit(False))
    phrases = toxic_phrases(classes, toxic / (ordinary + toxic)).withColumn("phrase", F.lit(True))
    telling = materialized(telling.unionByName(phrases))

    scores = materialized(text_scores(documents, telling))
    scores = scores.select(F.col("key").alias("_key"), F.array("most", "above", "together").alias("_scores"))
    if scores.count() <= MAX_SENT:
        scores = F.broadcast(scores)

    def with_scores(rows: DataFrame) -> DataFrame:
        joined = rows.withColumn("_key", F.unhex(F.md5("text"))).join(scores, "_key", "left").drop("_key")
        return joined.withColumn("_scores", F.coalesce("_scores", F.array(*[F.lit(0.0)] * 3)))

    curve = known.where("_curve").orderBy(order, "doc_id").limit(MAX_CURVE).select("doc_id", "_toxic")
    held = documents.select("doc_id", "text").join(F.broadcast(materialized(curve)), "doc_id")  # at most MAX_CURVE rows
    held = with_scores(held).select("_scores", "_toxic").toArrow()
    held_scores = np.array(held["_scores"].to_pylist(), float).reshape(-1, 3)
    *weights, intercept = fitted_curve(held_scores, held["_toxic"].to_numpy() > 0).tolist()
    sums = sum((F.col("_scores")[i] * weight for i, weight in enumerate(weights)), F.lit(intercept))
    return with_scores(documents).withColumn(output, 1 / (1 + F.exp(-sums))).drop("_scores")
