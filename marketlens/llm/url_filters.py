"""Allow and block rules for web addresses.

A rule names a host and the start of a path. It fits that host and all its
subdomains. An address is expanded into its host's suffixes combined with the
starts of its path, and these expressions are joined with the rules on the first
digits of their hashes. The full digests then confirm what the short hashes
found, and the longest rule that fits decides.

Only expressions of a shape that some rule has (labels of the host, characters
of the path) are built, so that every rule is found without expanding an address
at each character.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import materialized

#: Hexadecimal digits of a digest that the join compares.
SHORT_HASH = 8


def lower_ascii(text: Column) -> Column:
    """A text with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, with its port if it has one, and path; both empty without a `://`."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substr(url, start + 3)), F.lit(""))
    pattern = "^([^/?#]*)([^?#]*)"
    return lower_ascii(F.regexp_extract(rest, pattern, 1)), F.regexp_extract(rest, pattern, 2)


def prepared_rules(rules: DataFrame) -> DataFrame:
    """Rules with their digests, each once; of contradicting verdicts `block` counts.

    Rules that can't fit an address are left out: those with a NULL, with a
    slash, question mark or hash in the host, or with a path that doesn't start
    with a slash.
    """
    host, path = F.col("host"), F.col("path")
    usable = rules.where(~host.rlike("[/?#]") & ((path == "") | path.startswith("/")))
    once = usable.groupBy(lower_ascii(host).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    rule = F.concat("host", "path")
    return once.select(
        F.size(F.split("host", r"\.")).alias("labels"),
        F.char_length("path").alias("characters"),
        F.char_length("host").alias("host_characters"),
        rule.alias("rule"),
        "verdict",
        F.sha2(rule, 256).alias("digest"),
    )


def deciding_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct address: (url, rule, verdict); none where no rule fits.

    Of two equally long rules, the one with the longer host decides.
    """
    rules = materialized(prepared_rules(rules))
    # One row of number pairs, as many as there are different shapes of rules.
    shapes = rules.select(F.struct("labels", "characters").alias("shape")).distinct().agg(F.collect_list("shape").alias("shapes"))
    host, path = address_parts(F.col("url"))
    parts = urls.select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    parts = parts.crossJoin(F.broadcast(shapes))
    fits = "x -> x.labels <= size(split(host, '[.]')) AND x.characters <= char_length(path)"
    shaped = parts.select("url", "host", "path", F.explode(F.expr(f"filter(shapes, {fits})")).alias("shape"))
    expression = F.expr("concat(substring_index(host, '.', -shape.labels), left(path, shape.characters))")
    expressions = shaped.select("url", expression.alias("expression"))
    expressions = expressions.withColumn("short", F.left(F.sha2("expression", 256), F.lit(SHORT_HASH)))
    found = expressions.join(rules.withColumn("short", F.left("digest", F.lit(SHORT_HASH))), "short")
    confirmed = F.when(
        F.sha2("expression", 256) == F.col("digest"),
        F.struct(F.char_length("rule"), "host_characters", "rule", "verdict"),
    )
    longest = found.groupBy("url").agg(F.max(confirmed).alias("longest"))
    return longest.where("longest IS NOT NULL").select("url", "longest.rule", "longest.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to rows with a column url.

    `rules` has the columns host, path and verdict (`allow` or `block`). Where no
    rule fits, rule is NULL and the verdict is `default`; so it is for NULL and
    for text without a `://`, whose host and path are empty. Columns that
    have one of the four names are replaced. Repeated rows stay.
    """
    # Written once, so that Spark can split an address that very many rows share.
    decided = materialized(deciding_rules(pages, rules))
    decided = decided.select(F.col("url").alias("_url"), F.col("rule").alias("_rule"), F.col("verdict").alias("_verdict"))
    host, path = address_parts(F.col("url"))
    joined = pages.join(decided, pages["url"] == decided["_url"], "left")
    judged = joined.withColumns(
        {"host": host, "path": path, "rule": F.col("_rule"), "verdict": F.coalesce("_verdict", F.lit(default))}
    )
    return judged.drop("_url", "_rule", "_verdict")
