"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors of one label are compared. Each is projected on 32 random directions, and every
projection is sorted. The vectors in a window around a query's place collide with it there. A
pair at the least similarity collides on a known share of directions, which gives the number
of collisions that 99.5% of such pairs reach. Pairs that reach it are verified by their cosine.

Equal vectors are compared once and counted. A label's vectors are dealt into blocks of about
equal size, and every pair of blocks is a task of its own, whatever the label's share of all
rows. Tasks return counts and a forest of links, never all pairs.

Vectors that are null, zero, or hold a null or a non-finite number, and vectors without a
label, are linked with nothing. Rows with equal ids and vectors count as copies. An empty
table gives an empty result.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators.components import connected_components
from clickledger.session import checkpoint_root
from clickledger.sources.tables import read_table

SIMILARITY = 0.93
DIRECTIONS = 32
RECALL = 0.995
#: Vectors in a block, about.
BLOCK = 2000


def directions(size: int) -> np.ndarray:
    """Random directions; projections of a difference d on them are normal with deviation |d|."""
    return np.random.default_rng(93).normal(size=(size, DIRECTIONS))


def window_and_count(similarity: float, recall: float) -> tuple[float, int]:
    """Half the window's width, and the collisions that pairs at that cosine reach with that recall.

    The window is one standard deviation of such a pair's difference, so each direction
    collides with a chance of 68%, independently of the others.
    """
    chance = erf(1 / sqrt(2))
    missed, count = 0.0, 0
    while True:
        missed += comb(DIRECTIONS, count) * chance**count * (1 - chance) ** (DIRECTIONS - count)
        if missed > 1 - recall:
            return sqrt(2 - 2 * similarity), count
        count += 1


def similar(left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which unit vectors of the two blocks are similar: candidates by collisions, then their cosine."""
    window, least = window_and_count(similarity, RECALL)
    axes = directions(left.shape[1])
    queries, others = left @ axes, right @ axes
    counts = np.zeros((len(left), len(right)), np.uint8)
    edges = np.zeros((len(left), len(right) + 1), np.uint8)
    rows = np.arange(len(left))
    for query, other in zip(queries.T, others.T):
        order = np.argsort(other)
        # A one where a query's window begins and a minus one behind its end; their running sum marks it.
        edges[:] = 0
        edges[rows, np.searchsorted(other[order], query - window, "left")] += 1
        edges[rows, np.searchsorted(other[order], query + window, "right")] -= 1
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        counts += np.cumsum(edges, axis=1, dtype=np.uint8)[:, place]
    found = counts >= least
    rows, columns = np.nonzero(found)
    for at in range(0, len(rows), 100_000):
        i, j = rows[at : at + 100_000], columns[at : at + 100_000]
        found[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= similarity
    return found


def forest(links: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of nodes that connect what a symmetric link matrix connects, one less than nodes at most."""
    pairs = []
    rest = np.ones(len(links), bool)
    for root in np.flatnonzero(links.any(1)):
        if not rest[root]:
            continue
        rest[root] = False
        queue = [root]
        while queue:
            near = np.flatnonzero(links[queue.pop()] & rest)
            rest[near] = False
            pairs += [(int(root), int(x)) for x in near]
            queue += near.tolist()
    return pairs


def compare_blocks(group: pa.Table, similarity: float) -> pa.Table:
    """Links of one pair of blocks: (a, null, n) counts a's links, (a, b, 0) connects two vectors."""
    vectors = np.stack(group["vector"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, copies, side = (group[c].to_numpy() for c in ("vec_id", "copies", "side"))
    found = np.zeros((len(ids), len(ids)), bool)
    left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    found[np.ix_(left, right)] = similar(vectors[left], vectors[right], similarity)
    found |= found.T
    np.fill_diagonal(found, False)
    counts = found @ copies.astype(np.float64)
    some = np.flatnonzero(counts)
    pairs = forest(found)
    return pa.table({
        "a": pa.array([*ids[some].tolist(), *(int(ids[i]) for i, _ in pairs)], pa.int64()),
        "b": pa.array([*[None] * len(some), *(int(ids[j]) for _, j in pairs)], pa.int64()),
        "n": pa.array([*counts[some].astype(int).tolist(), *[0] * len(pairs)], pa.int64()),
    })


def link_embeddings(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links (similar vectors besides itself), component_id and kept of every row.

    `vectors` holds vec_id, embedding and label.
    """
    checkpoint_root(vectors.sparkSession)
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", numbers.alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # A null or non-finite part makes the sum null, infinite or NaN.
    valid = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (square > 0) & (square < float("inf"))
    rows = rows.withColumn("valid", F.coalesce(valid, F.lit(False)))
    keys = [F.xxhash64("label", "vector").alias("k1"), F.xxhash64("vector", F.lit(1), "label").alias("k2")]
    rows = rows.select("*", *keys)
    distinct = rows.where("valid").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector"),
    ).checkpoint()

    sized = distinct.withColumn("dim", F.size("vector"))
    labels = sized.groupBy("label", "dim").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block")
    dealt = sized.join(labels, ["label", "dim"]).select("*", block)
    # Each block meets each other one and itself; side tells the two apart, 0 is both.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other"))
    dealt = dealt.withColumn("side", F.signum(F.col("block") - F.col("other")).cast("int"))
    task = ["label", "dim", "x", "y"]
    # Dealt by block pair, else the join above would leave a label's blocks in one task.
    dealt = dealt.select(*task, "side", "vec_id", "copies", "vector").repartition(*task)
    found = dealt.groupBy(*task).applyInArrow(
        lambda group: compare_blocks(group, similarity), "a long, b long, n long"
    ).checkpoint()
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b")).toDF("rep", "component")
    reps = distinct.select("k1", "k2", F.col("vec_id").alias("rep"), "copies")
    reps = reps.join(counts, "rep", "left").join(groups, "rep", "left")
    joined = rows.drop("vector").join(reps.withColumn("valid", F.lit(True)), ["k1", "k2", "valid"], "left")
    links = F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return joined.select(
        "vec_id", links.cast("long").alias("n_links"), F.coalesce("component", "rep", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.93 or more; see `link_embeddings`."""
    return link_embeddings(read_table(spark, base_dir, "embeddings"))
