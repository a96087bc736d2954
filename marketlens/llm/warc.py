"""Writes and reads WARC archives of web pages.

Archives are read in parallel from any place. Tasks cut their part of a file at
every occurrence of the magic string that begins a record and note, for each
such candidate, where the next record has to begin by its declared length. A
payload can contain the magic string too, so candidates are verified: pointer
jumping from the start of each file follows the chain of records, and only
candidates on the chain are records. Where candidates simply follow each other,
a whole run is one step of the chain.

A payload that was archived before is written as a revisit of the first record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.components import materialized

MAGIC, BREAK = "WARC/1.0\r\n", "\r\n"
BLANK_LINE = BREAK + BREAK

#: Payloads of fewer bytes are always written in full.
MIN_REVISIT_BYTES = 0

#: Places of the filter for repeated payloads, one bit each.
FILTER_PLACES = 1 << 27

#: Up to this number of rejected candidates their places are sent to all tasks.
MAX_SENT_REJECTS = 100_000


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of a payload in upper-case base32."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    hexadecimal = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), digits, letters)


def _header(*fields: tuple[str, Column]) -> Column:
    """Lines `name: value`; a field with a NULL value is left out."""
    return F.concat_ws(BREAK, *(F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields))


def _with_first_id(pages: DataFrame, repeated: DataFrame) -> DataFrame:
    """Adds first_id, the first page with the same payload, or NULL where no other page has it.

    `repeated` has the columns digest and first_id. Only pages that have a copy are
    shuffled with their payload, and few others: a filter of at most 16 MB, sent to
    all tasks, lets all the rest stay where they are.
    """
    place = F.pmod(F.xxhash64("digest"), F.lit(FILTER_PLACES))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    taken = repeated.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("taken"))
    byte = F.conv(F.hex(F.substring("taken", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    may_repeat = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    pages = pages.withColumn("part", part).join(F.broadcast(taken), "part", "left").withColumn("may_repeat", may_repeat)
    pages = pages.drop("part", "taken")
    copies = pages.where("may_repeat").join(repeated, "digest", "left")
    return pages.where("NOT may_repeat").unionByName(copies, allowMissingColumns=True).drop("may_repeat")


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Writes pages (page_id, url, html) as WARC files into a new folder.

    Of equal payloads the one with the smallest page_id is a response, as are
    all its repeated rows; the others are revisits that refer to it. A NULL page
    is an empty payload, a NULL url is left out, and line breaks in a url are
    escaped.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": base32_sha1(F.col("payload")), "n_bytes": F.octet_length("payload")}
    )
    repeated = materialized(
        pages.where(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    first_id = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    records = _with_first_id(pages, repeated).withColumn("refers_to", first_id)
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("n_bytes").cast("string"),
        F.lit(BLANK_LINE),
    )
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("payload")))
    urn = "<urn:page:{}>"
    header = _header(
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.format_string(urn.format("%s"), F.col("page_id").cast("string"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(is_revisit, F.format_string(urn.format("%s"), F.col("refers_to").cast("string")))),
        (
            "WARC-Profile",
            F.when(is_revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        ),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    lines = records.withColumn("block", block).select(
        F.concat(F.lit(MAGIC), header, F.lit(BLANK_LINE), "block").alias("value")
    )
    # Two line breaks end a record, so that text files with this separator are archives.
    lines.write.option("lineSep", BLANK_LINE).text(path)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Everything that follows a magic string up to the next one.

    Columns: file, part (where the task's part of the file begins), at (bytes
    between the part's first candidate and this one), content.
    """
    texts = (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("part"),
            F.col("value").cast("binary").alias("content"),
        )
    )

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, 0
        for batch in batches:
            files, parts = batch["file"].to_pylist(), batch["part"].to_pylist()
            sizes = pc.binary_length(batch["content"]).to_numpy() + len(MAGIC)
            places = np.zeros(len(sizes), np.int64)
            for row, size in enumerate(sizes.tolist()):
                if current != (files[row], parts[row]):
                    current, total = (files[row], parts[row]), 0
                places[row] = total
                total += size
            yield batch.append_column("at", pa.array(places))

    return texts.mapInArrow(placed, "file string, part long, content binary, at long")


def _chain(links: DataFrame) -> DataFrame:
    """The candidates on each file's chain, from links (file, part, at, start, next).

    Candidates that follow each other without a gap form a run. Runs are entered
    at the start of a file or where the last candidate of another run points.
    Pointer jumping over these entries doubles the steps in each round.
    """
    in_order = Window.partitionBy("file", "part").orderBy("start")
    runs = links.withColumn(
        "breaks", F.coalesce((F.lag("next").over(in_order) != F.col("start")).cast("int"), F.lit(1))
    ).withColumn("run", F.sum("breaks").over(in_order))
    runs = materialized(runs.drop("breaks"))
    ends = runs.groupBy("file", "part", "run").agg(F.max_by("next", "start").alias("exit"))
    entries = ends.select("file", F.col("exit").alias("start")).unionByName(
        runs.select("file").distinct().withColumn("start", F.lit(0).cast("long"))
    )
    entries = entries.distinct().join(runs, ["file", "start"]).join(ends, ["file", "part", "run"])
    entries = materialized(entries.select("file", "part", "run", "start", "exit"))
    jumps = entries.select("file", "start", "exit")
    reached = materialized(entries.where("start = 0").select("file", "start"))
    n_reached = reached.count()
    while True:
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("exit").alias("start"))
        further = further.join(entries.select("file", "start"), ["file", "start"])
        reached = materialized(reached.unionByName(further).distinct())
        before, n_reached = n_reached, reached.count()
        if n_reached == before:
            break
        onward = jumps.select("file", F.col("start").alias("exit"), F.col("exit").alias("onward"))
        jumps = materialized(jumps.join(onward, ["file", "exit"]).select("file", "start", F.col("onward").alias("exit")))
    entered = entries.join(reached, ["file", "start"]).groupBy("file", "part", "run").agg(F.min("start").alias("from"))
    return runs.join(entered, ["file", "part", "run"]).where("start >= from").select("file", "part", "at", "start", "next")


def _links(narrow: DataFrame) -> DataFrame:
    """Where each candidate starts in its file, and where its record would end.

    Parts of a file follow each other. What stands before the first magic string
    is no candidate.
    """
    parts = narrow.groupBy("file", "part").agg(F.sum("n_bytes").alias("n_bytes"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "part", F.coalesce(F.sum("n_bytes").over(earlier), F.lit(0)).alias("begins"))
    start = F.col("begins") + F.col("at") - len(MAGIC)
    return (
        narrow.join(parts, ["file", "part"])
        .select("file", "part", "at", "n_bytes", start.alias("start"), (start + F.col("size")).alias("next"))
        .where("start >= 0")
    )


def _pieces(links: DataFrame) -> DataFrame:
    """Candidates that aren't a whole record by themselves: (file, part, at, start, owner).

    `owner` is the start of the record whose payload they belong to, or NULL if
    they belong to none.
    """
    chain = _chain(links.where("next IS NOT NULL")).select("file", "part", "at", F.lit(True).alias("on_chain"))
    odd = links.join(chain, ["file", "part", "at"], "left").where("on_chain IS NULL OR next > start + n_bytes")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    record = F.last(F.when(F.col("on_chain"), F.struct("start", "next")), ignorenulls=True).over(before)
    owner = F.when(F.col("start") < F.col("record.next"), F.col("record.start"))
    return odd.withColumn("record", record).select("file", "part", "at", "start", owner.alias("owner"))


def _content_length(header: Column) -> Column:
    return F.regexp_extract(header, r"(?i)(?:^|\r\n)Content-Length:[ \t]*(\d{1,18})(?:\r\n|$)", 1).try_cast("long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder: (file, header, block).

    `block` has the bytes after the header, as many as it declares. What follows
    a record that is cut off or declares a wrong length can't be reached from
    the start of the file and is left out.
    """
    candidates = _candidates(spark, path)
    header = F.substring_index(F.col("content").cast("string"), BLANK_LINE, 1)
    around = len(MAGIC) + 2 * len(BLANK_LINE)
    narrow = candidates.select(
        "file",
        "part",
        "at",
        (F.octet_length("content") + len(MAGIC)).alias("n_bytes"),
        (F.octet_length(header) + _content_length(header) + around).alias("size"),
    )
    pieces = materialized(_pieces(materialized(_links(materialized(narrow)))))
    marked = F.broadcast(pieces) if pieces.count() <= MAX_SENT_REJECTS else pieces
    candidates = candidates.where("part > 0 OR at > 0").join(
        marked.withColumn("piece", F.lit(True)), ["file", "part", "at"], "left"
    )
    whole = candidates.where("piece IS NULL").select("file", "content")
    in_order = F.array_sort(F.collect_list(F.struct("start", "content")))
    contents = F.transform(in_order, lambda piece: piece["content"].cast("string"))
    joined = (
        candidates.where("owner IS NOT NULL")
        .groupBy("file", "owner")
        .agg(F.array_join(contents, MAGIC).cast("binary").alias("content"))
    )
    return (
        whole.unionByName(joined.drop("owner"))
        .withColumn("header", header)
        .select(
            "file",
            "header",
            F.substring(
                "content", F.octet_length("header") + len(BLANK_LINE) + 1, _content_length(F.col("header")).cast("int")
            ).alias("block"),
        )
    )


def _field(header: Column, name: str) -> Column:
    """A header field's value, or NULL."""
    return F.nullif(F.regexp_extract(header, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r]*)", 1), F.lit(""))


def archived_pages(records: DataFrame) -> DataFrame:
    """Pages from the records of `write_archives`.

    Columns: page_id, url, record_type, refers_to, payload (NULL for a revisit),
    payload_bytes and payload_digest. A response's digest and size are those of
    the payload as read; a revisit states them for the payload that it repeats.
    """
    header, http = F.col("header"), F.substring_index(F.col("block").cast("string"), BLANK_LINE, 1)
    is_response = F.col("record_type") == "response"
    payload = F.expr("substring(block, http_bytes + 5)")

    def page_of(name: str) -> Column:
        return F.regexp_extract(F.coalesce(_field(header, name), F.lit("")), r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return (
        records.select(
            page_of("WARC-Record-ID").alias("page_id"),
            _field(header, "WARC-Target-URI").alias("url"),
            _field(header, "WARC-Type").alias("record_type"),
            page_of("WARC-Refers-To").alias("refers_to"),
            F.substring_index(_field(header, "WARC-Payload-Digest"), ":", -1).alias("stated_digest"),
            _content_length(http).alias("stated_bytes"),
            F.octet_length(http).alias("http_bytes"),
            "block",
        )
        .withColumn("payload", F.when(is_response, payload))
        .select(
            "page_id",
            "url",
            "record_type",
            "refers_to",
            "payload",
            F.when(is_response, F.octet_length("payload").cast("long"))
            .otherwise(F.col("stated_bytes"))
            .alias("payload_bytes"),
            F.when(is_response, base32_sha1(F.col("payload")))
            .otherwise(F.col("stated_digest"))
            .alias("payload_digest"),
        )
    )
