"""Merkle proofs, spelling variants and address rules against brute-force versions, on made-up rows."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from marketlens.llm import jobs, merkle, spelling, url_filters


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_of(nodes):
    """All levels of a tree, from its nodes to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 16])) for i in range(0, len(below), 16)])
    return levels


def siblings(levels, place):
    for level in levels[:-1]:
        start = place // 16 * 16
        yield from level[start:place] + level[place + 1 : start + 16]
        place //= 16


def expected_proofs(rows):
    """What `document_proofs` returns for (doc_id, source, lang, n_chars, text, found_text)."""

    def leaf(values):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row[:5]), leaf([*row[:4], row[5]]), row[0]))
    order = sorted(sources, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: tree_of([row[2] for row in sorted(sources[source])]) for source in order}
    top = tree_of([trees[source][-1][0] for source in order])
    for number, source in enumerate(order):
        for place, (_, _, was, now, doc_id) in enumerate(sorted(sources[source])):
            proof = "".join([*siblings(trees[source], place), *siblings(top, number)])
            yield doc_id, was, trees[source][-1][0], top[-1][0], digest(proof), was == now


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, found_text string, root string"


@pytest.mark.parametrize("n_large", [0, 17, 4096, 4097])
def test_proofs_equal_a_tree_built_in_one_piece(spark, n_large):
    rows = [
        (2**60 + 1, "b", "en", 3, "Abc", "abc", "x"),
        (7, "b", None, None, None, None, "x"),
        (7, "b", None, None, "", "", None),
        (None, "b", "en", 1, "é", "é", "x"),
        (5, None, "de", 2, "ß☃", "ß☃", "x"),
        (6, "", "de", 2, "ab", "ab!", "x"),
        (8, "é", "de", 2, "ab", None, "x"),
    ]
    rows += [(n * 3, "large", "en", 4, f"text {n}", f"text {n}" if n % 5 else "other", "x") for n in range(n_large)]
    random.Random(1).shuffle(rows)
    found = jobs.document_proofs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, expected_proofs([row[:6] for row in rows]))) == sorted(
        str((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified)) for r in found
    )
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_a_single_proof_leads_to_the_root(spark):
    rows = [(n, "s", "en", 1, str(n), str(n), None) for n in range(40)]
    proved = merkle.verify_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {merkle.fold(row.leaf, row.proof) for row in proved} == {proved[0].root}


def test_no_documents_have_no_proofs(spark):
    assert jobs.document_proofs(spark.createDataFrame([], SCHEMA)).collect() == []


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, len(near[word]), counts.get(forms[word])


@pytest.mark.parametrize("block_letters", [spelling.BLOCK_LETTERS, 60])
def test_variants_equal_all_pairs_of_words(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    monkeypatch.setattr(spelling, "TASK_LETTERS", 50 * block_letters)
    source = random.Random(3)
    words = {"".join(source.choices("abé", k=source.randint(6, 8))) for _ in range(300)}
    words |= {"aaaaaa", "aaaaaaa", "a" * 40, "a" * 41, "a" * 20_000, "a" * 20_001, "Éaaaaa", "éaaaaa"}
    counts = {word: source.choice([5, 6, 25, 30, 130, 700]) for word in words if len(word) < 100}
    counts |= {word: 5 for word in words if len(word) >= 100}
    texts = [" 1".join([word] * n) for word, n in counts.items()] + [None, "", "rarely short abcde " * 4, "SHORT " * 9]
    frame = spark.createDataFrame([(text.replace("a", "A", 1) if text else text, 1) for text in texts], "text string, n int")
    found = spelling.spelling_variants(frame).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected_variants(counts)))


def test_no_texts_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []


URLS = [
    None, "", "example.net", "http://", "http://NET", "http://net/", "https://a.b.Example.NET/en/x?y#z", "http://example.net/en",
    "http://example.net/en/", "http://xexample.net/en/", "ftp://example.com/de/?q=/fr/", "http://example.com?/de/",
    "http://example.com#/de/", "http://www.org/fr/a", "http://example.org/FR/a", "x://y://org/fr/", "http://net:80/",
    "http://a\nb.net/\n?", "http://..net/é☃", "http://deep." + "a." * 300 + "net/" + "b/" * 5000, "http://wiki.org/page", "http://wiki.org/pages/2",
]


def expected_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])] if url and "://" in url else []
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return url, host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts_equal_a_search_through_all_rules(spark):
    more = [("wiki.org", "/page", "block"), ("wiki.org", "/page", "allow"), ("wiki.org", "", "allow"), ("a.net", "/b/b", "allow")]
    odd = [("net", "no slash", "block"), (None, "/", "block"), ("a/b", "/", "block")]  # fit no address
    rules = spark.createDataFrame(jobs.URL_RULES + more + odd, "host string, path string, verdict string")
    pages = spark.createDataFrame([(url, "x") for url in URLS * 2], "url string, rule string")
    found = url_filters.judge_urls(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    expected = [expected_verdict(url, jobs.URL_RULES + more) for url in URLS * 2]
    assert Counter(map(tuple, found)) == Counter(expected)
    without_rules = url_filters.judge_urls(pages, rules.limit(0), default="block")
    assert {row.verdict for row in without_rules.collect()} == {"block"}
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0
