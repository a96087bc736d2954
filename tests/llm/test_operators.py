"""Each operator against a brute-force version, an exact round trip or a library, on small odd rows."""

import base64
import hashlib
import json
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm import (
    byte_bpe,
    chat,
    decontamination,
    jobs,
    licenses,
    main_text,
    quality,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from marketlens.llm.components import connected_components

RANDOM_PARTS = ["a", "th", "ing", " ", "  ", "\n", "'s", "12", "é", "ß", "☃", "😀", "\t", "!", "\x1c", "\xa0", "²", "▁"]


def random_texts(n):
    source = random.Random(5)
    return ["".join(source.choices(RANDOM_PARTS, k=source.randint(0, 16))) for _ in range(n)]


def test_byte_bpe_equals_the_library_and_decodes(spark, documents):
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={}
    )
    for text in [*random_texts(5000), "a" * 5000]:
        ids = coder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text), repr(text)
        assert coder.decode(ids) == text.encode()
    encoded = documents.select("text", byte_bpe.encode(F.col("text")).alias("ids"))
    for text, ids, decoded in encoded.withColumn("decoded", byte_bpe.decode(F.col("ids"))).collect():
        assert ids == library.encode_ordinary(text or "") and decoded == (text or "").encode()


def test_token_counts_equal_the_library(documents):
    with open(token_counts.default_model_path(), "rb") as file:
        counter = token_counts.TokenCounter(file.read(), batch_bytes=50)
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model_path())
    for text in [*random_texts(5000), "<s> x </s>", " ", "   a"]:
        assert counter.count(text) == len(library.encode(text)), repr(text)
    for i in range(50):  # text without spaces, as in Chinese, leaves nothing behind
        text = "".join(chr(0x4E00 + (i + n) % 900) for n in range(2000))
        assert counter.count(text) == len(library.encode(text))
    assert max(map(len, counter._known)) <= token_counts.LONGEST_REMEMBERED
    for text, n in documents.select("text", token_counts.n_tokens(F.col("text"))).collect():
        assert n == len(library.encode(text or ""))


def test_near_duplicates_equal_all_pairs(spark, documents):
    source = random.Random(2)
    base = source.getrandbits(63)
    values = {base ^ sum(1 << bit for bit in source.sample(range(63), source.randint(0, 5))) for _ in range(60)}
    values |= {0, 1, 3, 7, -1, -2}
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    groups = {value: value for value in values}
    for _ in values:
        for a, b in pairs:
            groups[a] = groups[b] = min(groups[a], groups[b])
    frame = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    found = dict(connected_components(simhash.linked_fingerprints(frame)).collect())
    assert {value: found.get(value, value) for value in values} == groups

    rows = simhash.near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    one_id = [(1, "a b c d e f g"), (1, "t u v w x y z"), (2, "a b c d e f g"), (3, "t u v w x y z")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(one_id, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == one_id[:2]

    component = {row.doc_id: row.component_id for row in rows if row.doc_id is not None}
    assert component == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, 7: 1}
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(map(str, (row.doc_id for row in kept.collect()))) == ["1", "2", "5", "6", "None"]
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_quality_statistics_and_verdicts(spark, documents):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), sum(line in lines[:i] for i, line in enumerate(lines)), len(inside)

    texts = ["a b c a b c d", "x\nx\n\n\nx y", "one two", "a a a a a", *random_texts(300)]
    for text in texts:
        row = dict(zip(quality.STATISTICS, quality.text_statistics(text)))
        assert brute(text) == tuple(row[name] for name in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words"))
    good = " ".join(f"the w{i} of" for i in range(40))
    bad = " ".join(f"W{i}!!###" for i in range(120))
    mixed = spark.createDataFrame([(i, good if i % 3 else bad) for i in range(60)], "doc_id long, text string")
    assert {row.doc_id % 3 for row in quality.keep_good(mixed).collect()} == {1, 2}
    assert quality.keep_good(documents).columns == documents.columns
    assert quality.keep_good(documents.limit(0)).count() == 0


def test_good_text_in_other_languages_is_kept(spark):
    polish = (  # made-up news
        "Rząd przyjął w poniedziałek nowy projekt ustawy o ochronie lasów, który trafi teraz do parlamentu. Minister "
        "środowiska powiedział, że zmiany mają wejść w życie jeszcze w tym roku. Organizacje ekologiczne przyjęły tę "
        "wiadomość z zadowoleniem, ale zwracają uwagę na brak pieniędzy. Według ekspertów samorządy będą potrzebować "
        "wsparcia, aby zatrudnić nowych leśników. Pierwsze czytanie projektu zaplanowano na koniec miesiąca."
    )
    source = random.Random(6)
    listed = sorted(quality.FUNCTION_WORDS)
    english = [" ".join(source.choice(listed) + f" w{source.random()}"[:7] for _ in range(60)) for _ in range(80)]
    junk = [" ".join(f"{source.random()}$$$ ###" for _ in range(60)) for _ in range(40)]
    rows = [(i, text) for i, text in enumerate([polish, *english, *junk])]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id for row in kept.collect()} == set(range(81))


def test_toxicity_on_held_out_documents(spark, documents):
    source = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mi", "ne", "pu") for b in ("ra", "so", "ti", "ve", "zu")]

    def text(toxic):
        said = source.choices(words, k=40) + ["grobx" + source.choice(words) for _ in range(3 * toxic)]
        return " ".join(source.sample(said, len(said)))

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]  # "grobx..." is made up as an insult
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = documents.select((F.col("doc_id") + 1000).alias("doc_id"), "text", F.lit(0).alias("toxic"))
    scored = toxicity.score_documents(frame.unionByName(odd), frame.where("doc_id < 600").select("doc_id", "toxic"))
    assert scored.count() == frame.count() + odd.count()
    assert all(0 <= row.score <= 1 for row in scored.collect())
    held_out = scored.where("doc_id BETWEEN 600 AND 999").collect()
    assert np.mean([(row.score >= 0.5) == bool(row.toxic) for row in held_out]) > 0.97
    unlabelled = toxicity.score_documents(documents, frame.select("doc_id", "toxic").limit(0), output="root")
    assert {row.root for row in unlabelled.collect()} == {0.5} and unlabelled.columns == documents.columns
    assert toxicity.score_documents(documents.limit(0), frame.select("doc_id", "toxic")).count() == 0


def test_character_models_equal_their_formula(spark):
    """Word scores against interpolated Kneser-Ney models that are summed up directly."""
    counts = {b"abab": (3, 0), b"abba": (0, 2), b"baab": (1, 4), b"ba": (0, 0), b"aaaaaaaaab": (2, 2)}  # ordinary, toxic
    discount, times = toxicity.DISCOUNT, {}
    for word, numbers in counts.items():
        for at in range(len(word) + 1):
            gram = (word[max(0, at - 7) : at], word[at : at + 1])
            times[gram] = np.add(times.get(gram, (0, 0)), numbers)
    kinds = {}
    for context, symbol in times:
        kinds[context[-3:], symbol] = kinds.get((context[-3:], symbol), 0) + 1

    def shared(context, symbol):
        near = {s: n for (c, s), n in kinds.items() if c == context[-3:]}
        alone = sum(s == symbol for _, s in kinds) / len(kinds)
        return (near[symbol] - discount + discount * len(near) * alone) / sum(near.values())

    def likelihood(kind, context, symbol):
        after = {s: n[kind] for (c, s), n in times.items() if c == context and n[kind]}
        if not after:
            return shared(context, symbol)
        own = max(after.get(symbol, 0) - discount, 0) + discount * len(after) * shared(context, symbol)
        return own / sum(after.values())

    expected = {}
    for word in counts:
        grams = [(word[max(0, at - 7) : at], word[at : at + 1]) for at in range(len(word) + 1)]
        score = sum(np.log(likelihood(1, *gram) / likelihood(0, *gram)) for gram in grams) / np.sqrt(len(grams))
        if score >= toxicity.TELLING:
            expected[word] = score
    rows = [(word, *numbers) for word, numbers in counts.items()]
    words = spark.createDataFrame(rows, "expression binary, ordinary long, toxic long")
    found = toxicity.toxic_words(words, toxicity.gram_ratios(toxicity.count_grams(words)))
    assert {bytes(row.expression): row.score for row in found.collect()} == pytest.approx(expected) and expected


def test_toxic_phrases_of_ordinary_words(spark):
    source = random.Random(4)
    words = ["go", "away", "now", "they", "walk", "home", "soon", "with", "us", "today"]

    def text(toxic):
        # Made up: "go away" stands for an insult whose words are both harmless.
        pairs = [("go", "away")] * 2 if toxic else [("away", "go")] * 2
        pairs += [(source.choice(words[2:]), source.choice(words[2:])) for _ in range(12)]
        return " so ".join(map(" ".join, source.sample(pairs, len(pairs))))

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_documents(frame, frame.where("doc_id < 300").select("doc_id", "toxic"))
    scored = scored.where("doc_id >= 300").collect()
    assert np.mean([(row.score >= 0.5) == bool(row.toxic) for row in scored]) > 0.97


def test_leaked_items_are_found_in_any_order(spark, documents):
    item = [f"q{i}" for i in range(20)]
    texts = {
        1: "before " + " ".join(item).upper() + ", after",
        2: " ".join(item[10:] + ["between"] + item[:10]),
        3: " ".join(item[:12]),
        4: " ".join(item[::-1]),
        5: None,
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "short"), (6, "")], "item_id long, text string")
    assert {(row.doc_id, row.item_id, row.covered) for row in decontamination.find_leaks(frame, items).collect()} == {
        (1, 9, 20),
        (2, 9, 20),
    }
    assert {row.doc_id for row in decontamination.without_leaks(frame, items).collect()} == {3, 4, 5}
    assert decontamination.find_leaks(documents, items.limit(0)).count() == 0
    assert decontamination.without_leaks(documents, items).count() == documents.count()


def test_an_item_that_repeats_itself_is_found():
    item = "a b " * 30
    block = decontamination.ItemBlock([(1, item)], min_match=5, min_coverage=0.8)
    assert block.leaked(item) == [{"item_id": 1, "covered": 60, "n_words": 60}]


def test_license_phrases_equal_a_plain_search(spark, documents):
    texts = ["MIT License. mit LICENSE", "general public license", "the mit-license", "license", "mit", *random_texts(50)]
    texts.append("Licensed under the very Apache License, Version 2.0")
    frame = documents.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    )

    def expected(text):
        words = re.findall(licenses.WORD_PATTERN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        phrases = [phrase.split() for phrase in licenses.PHRASES]
        places = [i for i in range(len(words)) for phrase in phrases if words[i : i + len(phrase)] == phrase]
        return len(words), len(places), min(places, default=None), max(places, default=None)

    report = licenses.license_report(licenses.find_licenses(frame)).collect()
    got = sorted(str((row.doc_id, row.n_words, row.n_base, row.first_word, row.last_word)) for row in report)
    assert got == sorted(str((row.doc_id, *expected(row.text))) for row in frame.collect())


def plain_coverages(words, template):
    """Shares of a template's word pairs that each run of neighbouring diagonals has, by comparing all pairs."""
    pairs = [template[i : i + 2] for i in range(len(template) - 1)]
    shared = sorted((i - j, j) for i in range(len(words) - 1) for j, pair in enumerate(pairs) if words[i : i + 2] == pair)
    runs, last = [], None
    for diagonal, at in shared:
        if last is None or diagonal - last > licenses.NEAR_DIAGONALS:
            runs.append(set())
        runs[-1].add(at)
        last = diagonal
    return [len(run) / len(pairs) for run in runs]


def test_license_notices_equal_a_comparison_of_all_pairs(spark):
    source = random.Random(3)
    texts = []
    for notice in list(licenses.NOTICES) * 6:  # made-up copies with words changed, added and left out
        words = notice.split()
        for _ in range(source.randint(0, 4)):
            at = source.randrange(len(words))
            words[at : at + source.randint(0, 1)] = source.choice([[], ["so"], ["so", "to", "say"]])
        texts.append(" ".join(["some", "text", *words, "more"] * source.randint(1, 2)))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.license_report(licenses.find_licenses(frame)).collect():
        words = texts[row.doc_id].split()
        best = {(t, label): max(plain_coverages(words, t.split()), default=0) for t, label in licenses.NOTICES.items()}
        found = {label: share for (_, label), share in best.items() if share >= licenses.MIN_COVERAGE}
        phrases = {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in f" {texts[row.doc_id]} "}
        assert row.labels == ",".join(sorted(found.keys() | phrases)), texts[row.doc_id]
        scores = [share for share in best.values() if share >= licenses.MIN_COVERAGE]
        assert row.score == pytest.approx(1.0 if phrases else max(scores, default=0.0))


def test_license_scan_of_a_million_words_and_of_no_rows(spark):
    notice = "This software is provided by the copyright holders and contributors as is, and any express or implied warranties"
    frame = spark.createDataFrame([(0, "so it goes " * 333_333 + notice)], "doc_id long, text string")
    report = licenses.license_report(licenses.find_licenses(frame))
    assert [(row.n_words, row.labels) for row in report.collect()] == [(999_999 + len(notice.split()), "bsd")]
    assert licenses.license_report(licenses.find_licenses(frame.limit(0))).collect() == []


@pytest.mark.parametrize("part_bytes", ["128m", "700b"])
def test_archives_read_back_exactly(spark, tmp_path, part_bytes):
    # Payloads made up to look like records of their own.
    forged = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a/\r\nX: y", "x" * 300), (2, None, None), (3, "u", ""), (4, "u", forged * 3), (5, "u", "é☃")]
    pages += [(6, "u", forged * 3), (7, "u", "WARC/1.0\r\n"), (8, "u", "\r\n\r\n"), (9, "u", "x" * 300)]
    pages += [(i, "u", f"page {i} {forged if i % 7 == 0 else ''}" * 20) for i in range(10, 60)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        warc.write_archives(frame.coalesce(2), str(tmp_path / "archives"))
        rows = warc.archived_pages(warc.read_archives(spark, str(tmp_path / "archives"))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    html = {page_id: (text or "").encode() for page_id, _, text in pages}
    assert sorted(row.page_id for row in rows) == sorted(html)
    for row in rows:
        payload = html[row.page_id]
        first = min(page_id for page_id in html if html[page_id] == payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload)
        assert row.refers_to == (None if first == row.page_id else first)
        assert row.payload is None if row.refers_to else bytes(row.payload) == payload


def test_pages_without_a_copy_are_archived_where_they_are(spark, tmp_path):
    # Every 50th page is made up to have one of two payloads.
    pages = [(i, "u", f"copy {i // 50 % 2}" if i % 50 == 0 else f"page {i}") for i in range(400)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(frame, str(tmp_path / "archives"))
    files = [re.findall(r"urn:page:(\d+)>\r\nWARC-Date", path.read_bytes().decode()) for path in (tmp_path / "archives").glob("part-*")]
    alone = [str(i) for i in range(400) if i % 50]
    assert alone in [[i for i in file if i in alone] for file in files]
    assert sorted(sum(files, [])) == sorted(str(i) for i in range(400))
    rows = warc.archived_pages(warc.read_archives(spark, str(tmp_path / "archives"))).where("refers_to IS NOT NULL")
    assert {row.page_id: row.refers_to for row in rows.collect()} == {100: 0, 150: 50, 200: 0, 250: 50, 300: 0, 350: 50}


def test_main_text_keeps_the_article_only(spark):
    def page(body, tagline="Daily news"):
        return (
            f"<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Top</header><nav>Menu</nav>"
            f"<div>{tagline}</div>{body}<div class='comments'>First!</div><footer>&copy; us</footer></body></html>"
        )

    bodies = [f"<section><p>Story <b>{i}</b>&amp;&nbsp;more\n text</p><p>End {i}</p></section>" for i in range(6)]
    rows = [(i, "http://host/a", page(body)) for i, body in enumerate(bodies)]
    rows += [
        (10, "http://other/", page("<article><h1>Head</h1><p>Text<br>more</article>")),
        (11, None, None),
        (12, "not a url", "<p>cut off <foot"),
        (13, "http://other/", ""),
    ]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {row.page_id: row.text for row in main_text.extract_main_text(frame).collect()}
    assert texts == {i: f"Story {i}& more text\nEnd {i}" for i in range(6)} | {
        10: "Head\nText more",
        11: "",
        12: "cut off",
        13: "",
    }


def test_templates_decide_inside_and_beside_articles(spark):
    def page(i):
        return (
            f"<body><article><p>Teaser {i}</p><div class='x'>Printed on recycled paper</div><p>All rights</p></article>"
            f"<div class='story'><p>Main story {i}</p></div></body>"
        )

    frame = spark.createDataFrame([(i, "http://host/a", page(i)) for i in range(5)], "page_id long, url string, html string")
    texts = {row.page_id: row.text for row in main_text.extract_main_text(frame).collect()}
    assert texts == {i: f"Teaser {i}\nMain story {i}" for i in range(5)}


def test_each_layout_of_a_host_has_its_template(spark):
    layouts = [
        "<body><div class='a'>Home, about</div><section><p>Story {0}</p></section></body>",
        "<body><ul><li>Shop</li><li>Help</li></ul><table><tr><td>Item {0}</td></tr></table></body>",
        "<body></body>",
    ]
    rows = [(i, "http://host/a", layouts[i % 3].format(i)) for i in range(15)]
    # A page with a tree of its own, and copies of one page, which can't tell what varies.
    rows.append((15, "http://host/a", "<body><div class='a'>Home, about</div><section><p>Rare</p><dl></dl></section></body>"))
    rows += [(i, "http://copies/a", "<body><p>Copied</p></body>") for i in range(16, 20)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {row.page_id: row.text for row in main_text.extract_main_text(frame).collect()}
    assert texts == {i: (f"Story {i}", f"Item {i}", "")[i % 3] for i in range(15)} | {15: "Rare"} | dict.fromkeys(range(16, 20), "Copied")


def texts_of(spark, pages):
    """Main texts of pages of one host."""
    frame = spark.createDataFrame([(i, "http://host/a", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [row.text for row in main_text.extract_main_text(frame).orderBy("page_id").collect()]


def test_headings_that_recur_in_articles_are_kept(spark):
    page = "<body><article><h2>Ingredients</h2><p>Flour {0}<h2>Method</h2><p>Bake {0}<h2>Follow us</h2></article></body>"
    assert texts_of(spark, [page.format(i) for i in range(5)]) == [f"Ingredients\nFlour {i}\nMethod\nBake {i}" for i in range(5)]


def test_a_page_with_more_lists_is_aligned_with_its_hosts_template(spark):
    def page(i, lists=1):
        # The constant texts stand in elements of the same name, so only their place tells them apart.
        listed = "".join(f"<ul><li>Point {i} {n}</li></ul>" for n in range(lists))
        return f"<body><div>Printed on recycled paper</div><section><p>Story {i}</p>{listed}</section><div>{'Sold out' if lists > 1 else i}</div></body>"

    texts = texts_of(spark, [*map(page, range(6)), page(6, 3)])
    assert texts[0] == "Story 0\nPoint 0 0\n0"
    assert texts[6] == "Story 6\nPoint 6 0\nPoint 6 1\nPoint 6 2\nSold out"


@pytest.mark.parametrize("n_lists, depth", [(900, 1), (2, 90)])
def test_large_and_deep_trees_are_aligned(spark, n_lists, depth):
    def page(i, extra=""):
        listed = "".join(f"<ul><li>Point {i} {n}</li></ul>" for n in range(n_lists))
        return f"<body><div>Printed on recycled paper</div>{'<section>' * depth}<p>Story {i}</p>{listed}{extra}{'</section>' * depth}<div>{'Sold out' if extra else i}</div></body>"

    # As the template's text isn't bound to a place where a page isn't aligned, only alignment keeps the last line.
    sold_out = "<body><div>Sold out</div><table><tr><td>{}</td></tr></table></body>"
    texts = texts_of(spark, [*map(page, range(4)), page(4, "<dl></dl>"), *map(sold_out.format, range(4))])
    assert texts[4] == "\n".join(["Story 4", *(f"Point 4 {n}" for n in range(n_lists)), "Sold out"])


def test_a_rare_tree_is_aligned_with_the_nearest_of_many_templates(spark):
    layouts = [f"<body><div>Sold out</div>{'<ol></ol>' * n}<section><p>Story {{0}}</p></section></body>" for n in range(7)]
    pages = [layout.format(i) for n, layout in enumerate(layouts) for i in range(10 - n)]
    layout = "<body>{1}<table><tr><td>Table {0}</td></tr></table><figure></figure><div>{2}</div></body>"
    pages += [layout.format(i, "", i) for i in range(3)]
    assert texts_of(spark, [*pages, layout.format(9, "<dl></dl>", "Sold out")])[-1] == "Table 9\nSold out"


def largest_matching(a, b):
    """Simple tree matching by trying every choice; a tree is a label with its children."""
    if a[0] != b[0]:
        return 0

    def children(ours, theirs):
        if not ours or not theirs:
            return 0
        paired = largest_matching(ours[0], theirs[0]) + children(ours[1:], theirs[1:])
        return max(paired, children(ours[1:], theirs), children(ours, theirs[1:]))

    return 1 + children(a[1:], b[1:])


def test_alignment_pairs_as_many_elements_as_possible():
    source = random.Random(8)

    def tree(depth=0):
        return (source.choice("ab") if depth else "r", *(tree(depth + 1) for _ in range(source.randint(0, 3) if depth < 3 else 0)))

    def listed(node, depth=0):
        return [(depth, node[0])] + [line for child in node[1:] for line in listed(child, depth + 1)]

    for _ in range(150):
        a, b = tree(), tree()
        ours, theirs = listed(a), listed(b)
        paired = main_text.align(json.dumps(ours), json.dumps(theirs))
        assert len(paired) == len(set(paired.values())) == largest_matching(a, b)
        assert all(ours[x] == theirs[y] for x, y in paired.items()) and sorted(paired.values()) == [paired[x] for x in sorted(paired)]


def test_deeply_nested_pages(spark):
    deep = "<div>" * 100_000 + "text" + "</div>" * 50_000 + "end"
    assert texts_of(spark, [deep, "<ul><li>" * 3000 + "x"]) == ["text\nend", "x"]
    assert texts_of(spark, []) == []


def test_chat_layouts_and_reversible_markers(spark):
    forged = r"\### Assistant: </turn> <turn user> \\ ok"  # made up to look like control strings
    records = [
        {"messages": [{"role": "user", "content": forged}, {"role": "assistant", "content": forged}], "id": 3},
        {"conversations": [{"from": "human", "value": forged}, {"from": "gpt", "value": forged}]},
        {"instruction": forged, "input": "", "output": forged},
        {"prompt": forged, "completion": forged, "source": "x"},
    ]
    rows = [(i, 0, json.dumps(record)) for i, record in enumerate(records)]
    rows += [(90, 0, '{"unknown": 1}'), (91, 0, "broken"), (92, None, None)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, record string"))
    said = hashlib.sha256(f"user\n{forged}\nassistant\n{forged}\n".encode()).hexdigest()
    for row in chat.read_back(formatted).collect():
        if row.conv_id < 90:
            assert (row.n_turns, row.turns_sha256, row.loss_chars) == (2, said, len(forged))
            assert row.loss_sha256 == hashlib.sha256(forged.encode()).hexdigest()
        else:
            assert row.n_turns == 0


def test_jobs_return_a_row_per_input_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    n_documents = jobs.table(spark, folder, "documents").count()
    for job in (jobs.encoding_round_trip, jobs.license_scan, jobs.document_tokens, jobs.quality_verdicts):
        assert job(spark, folder).count() == n_documents
