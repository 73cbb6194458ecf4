"""The whole corpus pipeline on small tables, and operators against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import secret_scan, source_mix

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, row string, score double, name string, key long, rate double"
TEXTS = ["", None, " ", "One", "ONE", "one", "Éa b", "éa b", "word " * 5000, "x" * 50_000, "a b c d e f g", "a b c d e f g"]


@pytest.mark.parametrize("n_texts", [0, len(TEXTS)])
def test_pipeline_of_odd_rows_without_labels(spark, scratch, n_texts):
    rows = [(i, text, None, "s" if i % 2 else None, None, "r", 0.9, "n", 1, 2.0) for i, text in enumerate(TEXTS[:n_texts])]
    rows += [(None, "no id", None, "s", None, None, None, None, None, None), *rows[3:4]] if rows else []
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [column.split()[0] for column in DOCUMENT.split(", ")]
    kept = sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect())
    first: dict[str, tuple[int, str]] = {}
    for i, text in enumerate(TEXTS[:n_texts]):
        first.setdefault((text or "").translate({c: c + 32 for c in range(65, 91)}), (i, text or ""))
    assert kept == sorted([*first.values(), (-1, "no id")] if rows else [])
    tokens = corpus_pipeline.run(spark, scratch).collect()
    digests = {hashlib.sha256(text.encode()).hexdigest() for _, text in kept}
    assert {r.decoded_sha256 for r in tokens} <= digests and bool(tokens) == bool(rows)


def test_repetitions_follow_the_inverted_distribution(spark):
    means = [0.0, 1e-9, 0.3, 1.0, 2.5, 17.0, 99.9]
    rows = spark.range(700).withColumn("mean", F.element_at(F.lit(means), (F.col("id") % len(means) + 1).cast("int")))
    drawn = rows.select("mean", source_mix.uniform(F.col("id"), F.lit(1)).alias("at"), source_mix.poisson(F.col("mean"), F.col("id")).alias("n"))
    for row in drawn.collect():
        count, chance = 0, math.exp(-row.mean)
        total = chance
        while total < row["at"]:
            count += 1
            chance *= row.mean / count
            total += chance
        assert row.n == count


def test_secrets_equal_those_of_a_plain_search(spark):
    # Made-up credentials, put together at random.
    parts = ["token", "Secret", "api_key", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGHIJ0123456789", "0123456789abcdef", "beef", "é😀", "\n", "x.y-z"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(400)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = [("assign", assign, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    found = secret_scan.scan(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string"))
    for row in found.collect():
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, pattern, group, least) in enumerate(kinds)
            for m in pattern.finditer(texts[row.doc_id])
            if len(m[group]) >= least
        ]
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert row.base_sha256 == hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()
