"""Near-duplicate documents by MinHash, through an inverted join on signature coordinates.

A document is the set of its 5-word shingles; two documents are linked when these sets have a
Jaccard similarity of 0.75 or more. Documents with equal sets count as one from the start.

1. Every distinct set gets a signature of 32 coordinates and is posted under each pair of
   coordinate and value. Pairs that nobody else has are dropped.
2. Linked sets agree in at least 14 coordinates (one pair in 20,000 at exactly 0.75 doesn't).
   So only sets with 14 shared coordinates stay, and of those all but the 13 most frequent
   are enough to meet every partner: two sets without a common one there can't reach 14.
   Sets that meet there, directly or through others, form a circle.
3. Within a circle collisions are counted over whole signatures. Pairs with 14 or more form
   families, so sets that only share some boilerplate fall apart before any text is sent.
4. Within a family these pairs are compared by their full sets.

Large circles and families are cut into blocks, and every pair of blocks is a task of its own.
Tasks return a forest of links, never all pairs.

Texts are lower-cased (A-Z) and split at white space; fewer than five words make one shingle.
A null or empty text has no shingles and is linked with nothing. Rows with the same doc_id are
one document. A null doc_id stays out of all groups. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.arrays import LOWER, flat, pieces, slice_hashes, window_hashes, word_bounds
from clickledger.operators.components import connected_components
from clickledger.session import checkpoint_root
from clickledger.sources.tables import read_table

SHINGLE = 5
COORDINATES = 32
COLLISIONS = 14
#: Least similarity in hundredths.
SIMILARITY = 75
#: Text that one block of a family holds, and signatures that one block of a circle holds, on average.
BLOCK_BYTES = 4 << 20
BLOCK_SIGNATURES = 1 << 13

_FACTORS = np.random.default_rng(75).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of every text."""
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets)
    words = slice_hashes(data, starts, ends)
    windows = window_hashes(words, SHINGLE)
    bounds = firsts.tolist()
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= SHINGLE:
            sets.append(np.unique(windows[a : b - SHINGLE + 1]))
        elif b > a:
            # Too short for a window: the whole sequence, marked by its length.
            sets.append(np.frombuffer(blake2b(words[a:b].tobytes(), digest_size=8).digest(), np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions.

    All 64 bits are kept: the least of many values is small, so its upper half says little.
    """
    return np.array([(shingles * factor).min() for factor in _FACTORS], np.uint64).view(np.int64)


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (a digest of the set) and signature of every row; the last two null without words."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = shingle_sets(piece["text"])
                keys = [blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
                signatures = pa.array([signature(x) if len(x) else None for x in sets], pa.list_(pa.int64()))
                columns = [piece["doc_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, signatures], names=["doc_id", "n_shingles", "set_key", "signature"]
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(signed, "doc_id long, n_shingles long, set_key binary, signature array<long>")


def find_circles(sets: DataFrame) -> DataFrame:
    """`rep` and `circle` of the sets that can have a partner; `sets` holds rep and signature."""
    posted = sets.select("rep", F.posexplode("signature").alias("place", "value"))
    shared = posted.groupBy("place", "value").count().where("count > 1")
    places = F.sort_array(F.collect_list(F.struct("count", "place", "value")))
    rare = posted.join(shared, ["place", "value"]).groupBy("rep").agg(places.alias("places"))
    rare = rare.where(F.size("places") >= COLLISIONS)
    prefix = F.explode(F.slice("places", F.lit(1), F.size("places") - (COLLISIONS - 1)))
    prefix = rare.select("rep", prefix.alias("p")).select("rep", "p.place", "p.value").checkpoint()
    leaders = prefix.groupBy("place", "value").agg(F.min("rep").alias("leader"), F.count("*").alias("n")).where("n > 1")
    links = prefix.join(leaders, ["place", "value"]).select("rep", "leader")
    return connected_components(links).toDF("rep", "circle")


def link_forest(ids: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> pa.Table:
    """Links (a, b) that connect the same members as all links do.

    `near` returns those of some members that are linked with a given one. Starting from one
    member, every other found near is taken out and compared with the rest in turn, so the rest
    shrinks and a group of copies costs little more than its size.
    """
    links = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    rest = np.arange(len(ids))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        root = ids[queue[0]]
        while queue and len(rest):
            found = near(queue.pop(), rest)
            if len(found):
                links.append((ids[found], np.full(len(found), root)))
                queue += found.tolist()
                rest = np.setdiff1d(rest, found, assume_unique=True)
    a, b = (np.concatenate(x) for x in zip(*links))
    return pa.table({"a": a, "b": b})


def colliding(signatures: np.ndarray, at: int, rest: np.ndarray) -> np.ndarray:
    """Those of `rest` that agree with a signature in enough coordinates."""
    return rest[(signatures[rest] == signatures[at]).sum(1) >= COLLISIONS]


def similar_links(sets: list[np.ndarray], ids: np.ndarray) -> pa.Table:
    """A forest of the links between similar sets."""
    signatures = np.stack([signature(x) for x in sets])
    sizes = np.array([len(x) for x in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(places, np.cumsum(sizes)[:-1])
    present = np.zeros(len(values), bool)

    def near(at: int, rest: np.ndarray) -> np.ndarray:
        some = colliding(signatures, at, rest)
        if not len(some):
            return some
        present[places[at]] = True
        both = np.add.reduceat(
            present[np.concatenate([places[i] for i in some])].astype(np.int64),
            np.concatenate([[0], np.cumsum(sizes[some])[:-1]]),
        )
        present[places[at]] = False
        return some[100 * both >= SIMILARITY * (sizes[at] + sizes[some] - both)]

    return link_forest(ids, near)


def block_pairs(rows: DataFrame, group: str, size: Column, most: int) -> DataFrame:
    """Deal each group in blocks of about `most` (by `size`), and each block to a task with every other and itself.

    Adds x and y, the numbers of the two blocks, and repeats a row once for each pair its block is in.
    """
    blocks = rows.groupBy(group).agg(F.ceil(F.sum(size) / most).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.join(blocks, group).withColumn("block", block).withColumn("other", others)
    rows = rows.withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other"))
    # Dealt by block pair, else the join above would leave a group's blocks in one task.
    return rows.drop("blocks", "block", "other").repartition(group, "x", "y")


def count_collisions(members: DataFrame) -> DataFrame:
    """`rep` and `family` of the sets that agree with another in enough coordinates; `members` holds rep, signature and circle."""
    def linked(group: pa.Table) -> pa.Table:
        signatures = group["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        return link_forest(group["rep"].to_numpy(), lambda at, rest: colliding(signatures, at, rest))

    rows = block_pairs(members.select("circle", "rep", "signature"), "circle", F.lit(1), BLOCK_SIGNATURES)
    links = rows.groupBy("circle", "x", "y").applyInArrow(linked, "a long, b long")
    return connected_components(links).toDF("rep", "family")


def link_families(texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar sets of each family; `texts` holds rep, text and family."""
    def linked(group: pa.Table) -> pa.Table:
        sets = [x for batch in group.select(["text"]).to_batches() for x in shingle_sets(batch["text"])]
        return similar_links(sets, group["rep"].to_numpy())

    rows = block_pairs(texts.select("family", "rep", "text"), "family", F.octet_length("text"), BLOCK_BYTES)
    return rows.groupBy("family", "x", "y").applyInArrow(linked, "a long, b long")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (the least doc_id of the group) and kept of every row."""
    checkpoint_root(docs.sparkSession)
    signed = sign(docs).checkpoint()
    sets = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("signature").alias("signature")
    )
    families = count_collisions(sets.join(find_circles(sets.select("rep", "signature")), "rep"))
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text").join(families, "rep")
    links = link_families(texts)
    # A doc_id with several rows joins the groups of all of them.
    same = signed.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    reps = sets.select("set_key", "rep")
    extra = signed.join(same, "doc_id").join(reps, "set_key").select("doc_id", "rep").where("doc_id <> rep")
    found = connected_components(links.union(extra)).toDF("rep", "component")
    groups = reps.join(found, "rep", "left").select("set_key", F.coalesce("component", "rep").alias("component"))
    return signed.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_representatives(docs: DataFrame) -> DataFrame:
    """The rows of one document per group, with all their columns."""
    dropped = group_near_copies(docs).where("NOT kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"].cast("long") == dropped["dropped_id"], "left_anti")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents; see `group_near_copies`."""
    return group_near_copies(read_table(spark, base_dir, "documents").select("doc_id", "text"))
