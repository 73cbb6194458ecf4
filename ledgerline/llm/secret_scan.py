"""Secrets in documents, judged by how many owners hold the same value.

Patterns find candidates.  Each candidate's digest is then counted over the
whole corpus by distinct repositories and owners.  A value that many of them
hold is an example copied from documentation; one that a single owner holds
and that looks random is probably a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables
from ledgerline.llm.matches import located

#: Kind, pattern, group holding the value, least length of that group.
BASE_KINDS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Shorter runs of hex digits are common in prose, so the pattern skips them itself.
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Credentials that their issuer marks by a prefix, and private keys.
MORE_KINDS = [
    ("issued", r"(?:gh[opsur]_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{16,}", 0, 20),
    ("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 64),
]

#: A value held by this many owners or repositories counts as a copied example.
COPIED_FROM = 5
PLACEHOLDER = r"(?i)example|changeme|placeholder|dummy|your|(.)\1{5}"

SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def candidates_of(text: Column, rank: int, kind: str, pattern: str, group: int, shortest: int) -> Column:
    found = F.filter(located(text, pattern, group), lambda x: F.char_length(x["value"]) >= shortest)
    spans = F.transform(
        found,
        lambda x: F.struct(
            x["start"].alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            x["end"].alias("end"),
            x["value"].alias("value"),
        ),
    )
    return F.when(text.rlike(pattern), spans.cast(SPANS)).otherwise(F.array().cast(SPANS))


def candidates(text: Column) -> Column:
    """All candidates in ``text`` by start, then kind."""
    kinds = enumerate(BASE_KINDS + MORE_KINDS)
    return F.array_sort(F.concat(*(candidates_of(text, rank, *kind) for rank, kind in kinds)))


def count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )


def ownership(found: DataFrame) -> DataFrame:
    """``value_id, repositories, owners``: how many distinct ones hold each value."""
    held = found.select("value_id", "repository", "owner").distinct()
    sides = [
        held.select("value_id", F.lit(side).alias("side"), F.col(side).alias("name")).distinct()
        for side in ("repository", "owner")
    ]
    return sides[0].union(sides[1]).groupBy("value_id").agg(
        F.count_if(F.col("side") == "repository").alias("repositories"),
        F.count_if(F.col("side") == "owner").alias("owners"),
    )


def scan(docs: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id, text`` and the two named columns).

    Returns per row ``doc_id``, the number of candidates of each base kind, the
    digest of the base spans, all spans, and ``n_copied`` and ``n_live``: how
    many candidates are copied examples and how many look live.  A null text
    counts as empty.  A null owner counts as one owner.  Rows that share a
    document id share the last two columns.
    """
    rows = tables.stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        ).select("doc_id", "repository", "owner", candidates(F.col("text")).alias("spans")),
        "secret-candidates",
    )
    found = rows.select("doc_id", "repository", "owner", F.explode("spans").alias("x")).select(
        "doc_id", "repository", "owner", "x.value", F.xxhash64("x.value").alias("value_id")
    )
    copied = (F.col("repositories") >= COPIED_FROM) | (F.col("owners") >= COPIED_FROM)
    varied = F.size(F.array_distinct(F.split("value", ""))) >= 6
    judged = (
        found.join(ownership(found), "value_id")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(
            F.count_if(copied).alias("n_copied"),
            F.count_if(~copied & varied & ~F.col("value").rlike(PLACEHOLDER)).alias("n_live"),
        )
    )
    base = F.filter("spans", lambda x: x["rank"] < len(BASE_KINDS))
    return rows.join(judged, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        *(count_kind(kind) for kind, *_ in BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``."""
    return scan(tables.read(spark, data_dir, "documents"))
