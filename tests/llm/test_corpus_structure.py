"""Repeated lines, Merkle versions and ranked search against plain Python, on invented texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import lexical_search, merkle, repeated_lines

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string"
ODD = ["", None, " ", "\n", "\n\n a \n", "Éa b", "\tA line that many documents share \r\n", "x" * 3000, "a b c\n" * 3000]


def lower(text):
    return re.sub("[A-Z]+", lambda x: x[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Random texts from few lines and words, odd ones, and columns named like results."""
    draw = random.Random(5)
    lines = [" ".join(draw.choices("the a cat Dog née über x1 sat on mat".split(), k=draw.randint(0, 9))) for _ in range(60)]
    lines += ["A line that many documents share", " a LINE that many documents share\x0b"]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(1, 12))) for _ in range(300)] + ODD
    draw.shuffle(texts)
    return [
        (i * 3, text, draw.choice(["en", "de", None, "Z", "ß"]), draw.choice(["a", None]), draw.choice([None, 5, len(text or "")]), 0.5, "r")
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repeated_lines_stay_in_the_last_document_only(docs, rows):
    split = {row[0]: (row[1] or "").split("\n") for row in rows}

    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc_id, lines in split.items():
        for line in lines:
            holders[key(line)].add(doc_id)
    expected = {}
    for doc_id, lines in split.items():
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        expected[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = repeated_lines.drop_repeated_lines(docs)
    assert {x.row.doc_id: (x.kept_text, x.n_lines, x.n_dropped) for x in found.collect()} == expected
    assert sum(x[2] for x in expected.values()) > 100


def test_lines_of_rows_that_repeat_an_id_or_have_none(spark):
    line = "A line that many documents share"
    rows = [(1, line), (1, f"x\n{line}"), (2, line), (3, line), (3, line), (None, line)]
    found = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(found.collect(), key=str) == sorted(
        [(1, ""), (1, "x"), (2, ""), (3, line), (3, line), (None, line)], key=str
    )
    twice = spark.createDataFrame([(1, line), (2, line), (2, line)], "doc_id long, text string")
    assert repeated_lines.without_repeated_lines(twice).where(f"text = '{line}'").count() == 3


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf what is hashed on its way there, before and after the node."""
    paths, groups, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        pairs = [list(range(i, min(i + 2, len(nodes)))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for i in pair:
                for j in groups[i]:
                    paths[j].append(("".join(nodes[x] for x in pair if x < i), "".join(nodes[x] for x in pair if x > i)))
        groups = [sum((groups[i] for i in pair), []) for pair in pairs]
        nodes = [sha("".join(nodes[i] for i in pair)) for pair in pairs]
    return nodes[0], paths


def plain_proofs(rows):
    def leaf(row, more=0):
        values = [row[0], row[3], row[2], None if row[4] is None else row[4] + more, row[1]]
        return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))

    trees = defaultdict(list)
    for row in sorted(rows, key=lambda x: x[0]):
        trees[row[2]].append(row)
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: plain_tree([leaf(row) for row in trees[lang]]) for lang in order}
    root, upper = plain_tree([built[lang][0] for lang in order])
    result = {}
    for lang, above in zip(order, upper):
        for row, path in zip(trees[lang], built[lang][1]):
            node = leaf(row, more=zlib.crc32(str(row[0]).encode()) % 7 == 0)
            for before, after in path + above:
                node = sha(before + node + after)
            proof = sha("".join(a + b for a, b in path + above))
            result[row[0]] = (leaf(row), built[lang][0], root, proof, node, node == root)
    return result


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_proofs_equal_those_of_a_plain_tree(spark, rows, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(merkle.versions, "__defaults__", (levels,))
    some = rows if levels == 12 else rows[:40]
    spark.createDataFrame(some, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle.document_proofs(spark, str(tmp_path)).collect()
    expected = plain_proofs(some)
    assert {row[0]: tuple(row[1:]) for row in found} == expected
    assert {x[-1] for x in expected.values()} == {True, False}


def test_a_lone_document_is_its_own_root(spark, rows, tmp_path):
    spark.createDataFrame(rows[:1], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = merkle.document_proofs(spark, str(tmp_path)).collect()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == sha("")


def test_versions_of_rows_that_repeat_an_id_or_have_none(spark):
    rows = [(1, None, "a", "a"), (1, None, "a", "b"), (None, "x", "c", "c"), (None, "x", "c", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, branch string, leaf string, now string")
    found = merkle.versions(docs).collect()
    assert len(found) == 4 and len({x.root for x in found}) == 1
    assert sorted(x.copied[-1] == x.root for x in found) == [False, True, True, True]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))


def plain_search(rows, items, limit):
    counts = {row[0]: Counter(terms(row[1])) for row in rows if terms(row[1])}
    documents, length = len(counts), sum(x.total() for x in counts.values())
    holding = Counter(term for x in counts.values() for term in x)
    result = []
    for item_id, text in items:
        scored = []
        for doc_id, held in counts.items():
            m = 100 - 25 + 25 * held.total() * documents // length
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[x] + 1)))
                * (1_000_000_000 * held[x] // (1000 * held[x] + 12 * m))
                for x in terms(text)
            )
            scored.append((-score, doc_id))
        best = sorted(x for x in scored if x[0] < 0)[:limit]
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(result)


ITEMS = [
    (0, "the cat sat"), (1, "Née, née ÜBER!"), (2, None), (3, ""), (4, "absent words"), (5, "x1 " * 50 + "dog"),
    (6, " ".join(f"w{i}" for i in range(100)) + " mat the a documents"),
]


@pytest.mark.parametrize("limit, item_bytes", [(20, 16_000_000), (3, 100)])
def test_search_equals_scoring_every_document(spark, docs, rows, monkeypatch, limit, item_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = lexical_search.search(docs, items, limit).collect()
    assert sorted(tuple(x) for x in found) == plain_search(rows, ITEMS, limit)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = "one Two-three é " * 500
    monkeypatch.setattr(lexical_search, "PIECE", 7)
    assert lexical_search.term_counts(text.encode()) == Counter(x.encode() for x in terms(text))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    leaves = none.select("doc_id", *[none["lang"].alias(x) for x in ("branch", "leaf", "now")])
    assert merkle.versions(leaves).count() == 0
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
