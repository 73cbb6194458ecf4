"""Approximate nearest neighbours along shifted Hilbert curves.

Every curve is a Hilbert ordering of the vectors, projected to a few random
directions and shifted.  Neighbours in space are mostly neighbours on some
curve.  Spark sorts each curve and cuts it into blocks of equal size; a query
is compared with the blocks around its own, and its best finds on all curves
merge.

How many blocks that takes depends on the vectors, not on the size of the
table: where they form clusters, the next block is enough; where they fill all
directions evenly, no ordering keeps neighbours close.  So the reach is
measured: a bounded sample of queries is compared with every vector, and the
reach is the least that finds ``RECALL`` of their true neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import tables

CURVES = 16
DIRECTIONS = 16
#: Bits of a curve's grid in each direction.
BITS = 3
#: Vectors in a block of a curve.
BLOCK = 500
#: Share of true neighbours that the reach must find, over so many sampled queries.
RECALL = 0.94
SAMPLED = 300


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of every row of grid coordinates."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            # In an upper half the first axis is mirrored, in a lower one swapped.
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> bit & 1)
    return index


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector that is not zero, of the most common length."""
    value = F.col("embedding")
    finite = F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    rows = rows.where(F.col("vec_id").isNotNull() & value.isNotNull()).where(finite)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").head()
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def with_places(vectors: DataFrame, seed: int) -> DataFrame:
    """Adds ``places``: where the vector lies on each curve."""
    first = vectors.head()
    size = len(first["embedding"]) if first else 1
    random = np.random.default_rng(seed)
    directions = random.normal(size=(size, CURVES * DIRECTIONS)) / np.sqrt(size)
    shifts = random.random(CURVES * DIRECTIONS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("embedding")) @ directions
            sums = {"at": np.arange(x.shape[1]), "n": np.full(x.shape[1], float(len(x))), "x": x.sum(0), "xx": (x * x).sum(0)}
            yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in sums.items()})

    summed = vectors.select("embedding").mapInArrow(moments, "at long, n double, x double, xx double")
    summed = summed.groupBy("at").agg(F.sum("n").alias("n"), F.sum("x").alias("x"), F.sum("xx").alias("xx"))
    n, x, xx = np.array([[r.n, r.x, r.xx] for r in summed.orderBy("at").collect()] or [[1.0, 0.0, 1.0]]).T
    mean = x / n
    spread = np.sqrt(np.maximum(xx / n - mean**2, 1e-300))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = 1 << BITS
        for batch in batches:
            # Four standard deviations either way, moved by up to a fifth of the grid.
            scaled = ((matrix(batch.column("embedding")) @ directions - mean) / spread + 4) / 10 + shifts / 5
            grid = np.clip(scaled * side, 0, side - 1).astype(np.int64)
            places = [hilbert_index(grid[:, i : i + DIRECTIONS], BITS) for i in range(0, grid.shape[1], DIRECTIONS)]
            rows = pa.array(list(np.stack(places, axis=1)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], [*batch.schema.names, "places"])

    return vectors.mapInArrow(place, T.StructType([*vectors.schema, T.StructField("places", T.ArrayType(T.LongType()))]))


FOUND = "query_id long, vec_id long, score double"


def compare(k: int):
    """For each query of a block its ``k`` nearest candidates, ties to smaller ids."""

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(candidates):
            q, x = matrix(queries["embedding"]), matrix(candidates["embedding"])
            q_ids, x_ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            squares = (x * x).sum(1)
            for at in range(0, len(q), 256):
                rough = squares + (q[at : at + 256] ** 2).sum(1)[:, None] - 2 * q[at : at + 256] @ x.T
                for row, query, query_id in zip(rough, q[at:], q_ids[at:]):
                    last = np.partition(row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
                    # Rounding may misplace near ties, so all of them are measured exactly.
                    near = np.flatnonzero(row <= last + 1e-9 * (1 + squares.max()))
                    exact = np.sqrt(((x[near] - query) ** 2).sum(1))
                    best = np.lexsort((x_ids[near], exact))[:k]
                    found["query_id"].append(np.full(len(best), query_id))
                    found["vec_id"].append(x_ids[near[best]])
                    found["score"].append(exact[best])
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({n: pa.array(np.concatenate(v) if v else [], types[n]) for n, v in found.items()})

    return run


def distinct_vectors(rows: DataFrame, is_query: Column, copies: int) -> DataFrame:
    """``vec_id, embedding, first, asked, point``: the ``copies`` smallest ids of each vector.

    ``first`` marks one row of each vector, ``asked`` the vectors of queries;
    ``point`` numbers the rows.
    """
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    kept = rows.distinct().withColumn("n", F.row_number().over(equal)).where(F.col("n") <= copies)
    asked = rows.where(is_query).select("embedding").distinct().withColumn("asked", F.lit(True))
    return kept.join(asked, "embedding", "left").select(
        "vec_id",
        "embedding",
        (F.col("n") == 1).alias("first"),
        F.coalesce("asked", F.lit(False)).alias("asked"),
        F.monotonically_increasing_id().alias("point"),
    )


def with_blocks(points: DataFrame, seed: int) -> DataFrame:
    """Adds ``blocks``: the number of the vector's block on each curve."""
    order = ["curve", "place", "point"]
    placed = with_places(points, seed).select("point", F.posexplode("places").alias("curve", "place"))
    # The id counts the rows of each sorted partition; the partition is in its upper bits.
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = tables.stored(placed.select("point", "curve", F.monotonically_increasing_id().alias("spot")), "curves")
    part, row = F.shiftright("spot", 33), F.col("spot").bitwiseAND((1 << 33) - 1)
    sizes = {r.part: r["count"] for r in placed.groupBy(part.cast("int").alias("part")).count().collect()}
    starts, total = [], 0
    for at in range(max(sizes, default=0) + 1):
        starts.append(total)
        total += sizes.get(at, 0)
    start = F.get(F.array(*map(F.lit, starts)).cast("array<long>"), part.cast("int"))
    on_curve = start + row - F.col("curve") * (total // CURVES)
    block = F.struct("curve", F.floor(on_curve / BLOCK).cast("int").alias("block"))
    blocks = placed.groupBy("point").agg(F.sort_array(F.collect_list(block))["block"].alias("blocks"))
    return points.join(blocks, "point")


def measured_reach(points: DataFrame, k: int) -> int:
    """Blocks to either side that hold ``RECALL`` of the true neighbours of sampled queries."""
    sample = points.where("first AND asked").orderBy(F.xxhash64("point"), "point").limit(SAMPLED)
    sample = sample.select(F.col("point").alias("vec_id"), "embedding").toArrow()
    search = compare(k + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search(sample, pa.Table.from_batches([batch])).to_batches()

    found = points.select(F.col("point").alias("vec_id"), "embedding").mapInArrow(run, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.where("query_id != vec_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    there = points.select(F.col("point").alias("vec_id"), "blocks")
    here = points.select(F.col("point").alias("query_id"), F.col("blocks").alias("own"))
    gap = F.array_min(F.zip_with("blocks", "own", lambda x, y: F.abs(x - y)))
    gaps = found.join(there, "vec_id").join(here, "query_id").agg(F.percentile(gap, F.lit(RECALL)).alias("gap"))
    return max(1, math.ceil(gaps.head()["gap"] or 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, seed: int = 7) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` selects the queries among
    them.  Nearness is the Euclidean distance in double precision, ties go to
    smaller ids, and a query does not find its own id.  Vectors that are null,
    zero, of odd length, or hold a null or non-finite number take no part.
    Repeated rows count once; an id with several vectors is as near as its nearest.

    Equal vectors are searched once, for one neighbour more than asked, so that
    each of their queries can leave itself out.
    """
    rows = usable(vectors)
    points = tables.stored(distinct_vectors(rows, is_query, k + 1), "vectors")
    points = tables.stored(with_blocks(points, seed), "blocks")
    reach = measured_reach(points, k)

    key = ["curve", "block"]
    asked = points.where("first AND asked").select("point", "embedding", F.posexplode("blocks").alias(*key))
    around = F.explode(F.sequence(F.greatest(F.col("block") - reach, F.lit(0)), F.col("block") + reach))
    asked = asked.select(F.col("point").alias("vec_id"), "embedding", "curve", around.alias("block"))
    others = points.select("vec_id", "embedding", F.posexplode("blocks").alias(*key))
    found = asked.groupBy(key).cogroup(others.groupBy(key)).applyInArrow(compare(k + 1), FOUND)
    found = found.groupBy(F.col("query_id").alias("point"), "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("point").orderBy("score", "vec_id")
    found = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    found = found.groupBy("point").agg(F.collect_list(F.struct("vec_id", "score")).alias("found"))

    answers = points.where("first AND asked").select("point", "embedding").join(found, "point").drop("point")
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
    pairs = queries.join(answers, "embedding").select("query_id", F.inline("found")).where("query_id != vec_id")
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest ``embeddings`` of every hundredth one, among all."""
    return nearest(tables.read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
