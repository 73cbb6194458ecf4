"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is the number of times its text must be read for the
source to reach its share of the mixture.  Each document repeats as often as a
Poisson variable with that mean says, found by inverting the distribution at a
number hashed from the seed and the document.  Documents are thus drawn
independently of each other: no source is ever gathered, and the same seed
gives the same mixture on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables

#: Means above this are drawn as a sum of smaller ones, so that exp(-mean) stays exact.
LARGEST_MEAN = 100.0


def uniform(*key: Column) -> Column:
    """A number between 0 and 1 hashed from ``key``."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + 0.5) / float(2**53)


def poisson(mean: Column, key: Column) -> Column:
    """Smallest count at which the distribution with ``mean`` reaches the hashed number."""
    parts = F.greatest(F.ceil(mean / LARGEST_MEAN), F.lit(1)).cast("int")

    def draw(part: Column) -> Column:
        small, at = mean / parts, uniform(key, part)
        # Beyond this count less is left than a double can tell from 1.
        last = (small + 12 * F.sqrt(small) + 40).cast("int")
        chance = F.exp(-small)
        start = F.struct(chance.alias("chance"), chance.alias("sum"), F.lit(0).alias("count"))

        def step(s: Column, n: Column) -> Column:
            chance = s["chance"] * small / n
            further = F.struct(chance.alias("chance"), (s["sum"] + chance).alias("sum"), n.alias("count"))
            return F.when(s["sum"] >= at, s).otherwise(further)

        return F.aggregate(F.sequence(F.lit(1), last), start, step)["count"]

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + draw(part))


def rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, epochs: float) -> DataFrame:
    """``name, rate``: how often each source's documents are to repeat on average."""
    sizes = docs.groupBy(F.col("source").alias("name")).agg(
        F.sum(F.char_length(F.coalesce("text", F.lit("")))).cast("double").alias("size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        weighted = sizes.join(given, F.col("name") == F.col("source"), "left").select(
            "name", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    weighted = tables.stored(weighted, "source-sizes")
    total = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = epochs * (total["size"] or 0.0) / (total["weight"] or 1.0)
    return weighted.select(
        "name", F.when(F.col("size") > 0, F.col("weight") * scale / F.col("size")).otherwise(0.0).alias("rate")
    )


def mix(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = 0.7,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` (``doc_id, source, text``), repeated and shuffled.

    ``weights`` gives each source's share of the characters in the mixture; a
    source without a weight is left out.  By default a source's share is its
    size to the power of ``temperature``, which raises small sources.
    ``epochs`` is the size of the mixture relative to the corpus.

    Adds ``repetition`` (from 1) and ``position``, a hashed number by which the
    result is dealt to partitions and sorted; both replace columns of these
    names.  A null source is a source of its own.  Sources without any text
    are left out.  Repeated rows repeat alike.
    """
    rate = tables.broadcast_if_small(rates(docs, weights, temperature, epochs))
    key = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.text"))
    drawn = (
        docs.select(F.struct("*").alias("row"))
        .join(rate, F.col("row.source").eqNullSafe(F.col("name")))
        .select("row", key.alias("key"), "rate")
        .withColumn("count", poisson(F.col("rate"), F.col("key")))
        .where("count > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("n"))
        .select("row", "n", F.xxhash64("key", "n", F.lit("position")).alias("at"))
    )
    columns = [f"row.`{name}`" for name in docs.columns if name.lower() not in ("repetition", "position")]
    return (
        drawn.repartition("at")
        .sortWithinPartitions("at")
        .select(*columns, F.col("n").alias("repetition"), F.col("at").alias("position"))
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` mixed to their sources' tempered weights."""
    return mix(tables.read(spark, data_dir, "documents"))
