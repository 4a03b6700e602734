"""Merkle manifest of a dataset: a digest for every row, combined level by level into one root.

Rows belong to branches (say, languages). Within a branch they are numbered in order, and every
run of eight neighbours becomes one parent until a single node is left, the branch's root. The
branch roots form the top tree in the same way, whose last node is the root of the dataset. The
nodes beside a row on its way up prove that the row belongs to the root: anyone who holds them
can recompute it from the row alone.

Every level is one equijoin: each node asks for the other seven slots of its run by their
computed numbers, and the node in slot zero, which then knows the run, emits the parent. Proofs
are handed down from the root, so a level is joined with one an eighth of its size. No task
collects more than one run, however many rows a branch has.

A null branch is one of its own and comes first. Null values differ from empty ones. Rows that
tie in the order are ordered by their digests, so repeated rows give the same tree whatever
order they are read in. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.storage import written
from clickledger.operators import number_rows
from clickledger.sources.tables import read_table

#: Nodes that become one parent.
ARITY = 8

#: Type of a row's way up to the root.
STEPS = "array<struct<slot:int,siblings:array<string>>>"

#: Columns that a document's digest covers.
DOCUMENT = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the columns as text, each led by its length in bytes; null is a dash."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def combine(digests: Column) -> Column:
    """The parent of an array of digests."""
    return F.sha2(F.array_join(digests, ""), 256)


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Every node (branch, place, digest) with `siblings`, the digests of the others in its run by slot."""
    slot = F.col("place") % ARITY
    shift = F.explode(F.sequence(F.lit(1), F.lit(ARITY - 1)))
    asked = nodes.select("branch", "place", shift.alias("shift")).select(
        "branch", "place", (F.col("place") - slot + (slot + F.col("shift")) % ARITY).alias("sibling")
    )
    beside = nodes.select("branch", F.col("place").alias("sibling"), F.col("digest").alias("other"))
    found = asked.join(beside, ["branch", "sibling"]).groupBy("branch", "place").agg(
        F.sort_array(F.collect_list(F.struct("sibling", "other")))["other"].alias("siblings")
    )
    none = F.array().cast("array<string>")
    return nodes.join(found, ["branch", "place"], "left").withColumn("siblings", F.coalesce("siblings", none))


def build(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all branches from the leaves up; `leaves` holds branch, place (from 0) and digest.

    Each level also has siblings and `last`, true for the root of a branch. The lowest keeps the
    further columns of `leaves`.
    """
    levels = []
    nodes = leaves
    while True:
        alone = (F.col("place") == 0) & (F.size("siblings") == 0)
        level = written(with_siblings(nodes).withColumn("last", alone), "merkle")
        levels.append(level)
        first = level.where(f"place % {ARITY} = 0 AND NOT last")
        if first.isEmpty():
            return levels
        run = F.concat(F.array("digest"), "siblings")
        nodes = first.select("branch", (F.col("place") / ARITY).cast("long").alias("place"), combine(run).alias("digest"))


def hand_down(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with all their columns, `subroot` and `steps`, their whole way up.

    `roots` holds branch and `above`, the steps from the branch's root on. A step has `slot`,
    the node's slot in its run, and `siblings`; the step of a node without siblings hashes it alone.
    """
    step = F.array(F.struct((F.col("place") % ARITY).cast("int").alias("slot"), "siblings"))
    parents = None
    for level in reversed(levels):
        ends = level.where("last").join(roots, "branch").withColumn("subroot", F.col("digest")).withColumn("steps", F.col("above"))
        ways = ends.drop("siblings", "last", "above")
        if parents is not None:
            below = level.where("NOT last").withColumn("parent", (F.col("place") / ARITY).cast("long"))
            below = below.join(parents, ["branch", "parent"]).withColumn("steps", F.concat(step, "above"))
            ways = ways.unionByName(below.drop("siblings", "last", "above", "parent"))
        parents = ways.select("branch", F.col("place").alias("parent"), "subroot", F.col("steps").alias("above"))
    return ways


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest leads to on its way up."""
    def up(digest: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], F.lit(1), step["slot"])
        after = F.slice(step["siblings"], step["slot"] + 1, F.lit(ARITY))
        return combine(F.concat(before, F.array(digest), after))

    return F.aggregate(steps, leaf, up)


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings on the way up, left to right."""
    return combine(F.flatten(F.transform(steps, lambda step: step["siblings"])))


def manifest(rows: DataFrame, branch: str, order: str) -> DataFrame:
    """Add subroot, root and steps to every row; `rows` holds its digest as `leaf`.

    `steps` is the proof: an array of slot and siblings from the leaf up to the root.
    """
    # A mark before the name keeps the order of branches and tells null, which has none, from empty text.
    name = F.coalesce(F.concat(F.lit("="), F.col(branch).cast("string")), F.lit(""))
    rows = written(rows.select(F.struct("*").alias("row"), name.alias("branch"), F.col("leaf").alias("digest")), "leaves")
    keys = [F.col(f"row.{order}").asc_nulls_first(), F.col("digest").asc()]
    levels = build(_placed(rows, "branch", keys))

    tops = [level.where("last").select(F.lit("").alias("branch"), F.col("branch").alias("name"), "digest") for level in levels]
    above = build(_placed(reduce(DataFrame.unionByName, tops), "branch", [F.col("name").asc()]))
    start = rows.sparkSession.range(1).select(F.lit("").alias("branch"), F.array().cast(STEPS).alias("above"))
    ways = hand_down(above, start).select("name", F.col("subroot").alias("root"), F.col("steps").alias("above"))
    ways = written(ways.withColumnRenamed("name", "branch"), "merkle")
    root = ways.select("root").first()
    return hand_down(levels, ways.drop("root")).select("row.*", "subroot", F.lit(root and root[0]).alias("root"), "steps")


def _placed(rows: DataFrame, branch: str, order: list[Column]) -> DataFrame:
    """Add `place`, the number of each row in its branch from 0, and write the rows down."""
    numbered = number_rows(rows, [branch], order, "place", kind="long")
    return written(numbered.withColumn("place", F.col("place") - 1), "merkle")


def verify(offered: Column, steps: Column, root: Column) -> Column:
    """Whether a row's digest leads to the root by the row's proof."""
    return fold(offered, steps) == root


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of all documents by language, checked against a copy in which a third of the texts lost their capitals.

    Columns: doc_id, leaf, subroot, root, proof_sha256 (a digest of the row's proof), folded_root
    (what the copy's row leads to) and verified.
    """
    docs = read_table(spark, base_dir, "documents").select(*DOCUMENT)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    copy = [F.when(changed, lower).otherwise(F.col(c)) if c == "text" else F.col(c) for c in DOCUMENT]
    rows = docs.select("doc_id", "lang", row_digest([F.col(c) for c in DOCUMENT]).alias("leaf"), row_digest(copy).alias("offered"))
    proven = manifest(rows, "lang", "doc_id").withColumn("folded_root", fold(F.col("offered"), F.col("steps")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
