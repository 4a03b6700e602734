"""Mix sources to target weights by hierarchical budgeting over domains, languages and sources.

Every node of the tree gets a share of its parent's token budget by weight, but no more than
its documents can give in the allowed number of epochs. What a node can't use goes to its
siblings first; only when all of them are full is less asked of their parent, whose siblings
then take over. A leaf fills its budget with whole epochs over its documents and a prefix of
one more epoch, in an order that the seed and the epoch fix.

A null domain, language or source is a node of its own. Documents without tokens are never
chosen. Repeated rows count as documents of their own; rows that tie in the seeded order are
taken together. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickledger.session import checkpoint_root
from clickledger.sources.tables import read_table

#: Slots of the seeded order per leaf; only the slot in which a budget ends is sorted by row.
SLOTS = 1 << 12
#: Leaves up to which the plan is broadcast; a longer plan is joined.
BROADCAST_LEAVES = 50_000

#: Weights of the registered mix; nodes that are not named weigh 1.
DOMAIN_WEIGHTS = {"web": 2.0, "reference": 1.0, "forum": 1.0, "code": 1.0}
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def source_domain(source: Column) -> Column:
    """The domain of numbered sources: five sources in a row make one domain, any other source is web."""
    number = F.regexp_extract(source, r"^src(\d{1,9})$", 1)
    names = F.array(*[F.lit(x) for x in DOMAIN_WEIGHTS])
    at = F.floor(F.when(number != "", number.cast("int")).otherwise(0) / 5) % len(DOMAIN_WEIGHTS)
    return F.element_at(names, (at + 1).cast("int"))


def _weight(name: Column, weights: dict[str, float]) -> Column:
    weight = F.lit(1.0)
    for key, value in weights.items():
        weight = F.when(name == key, F.lit(float(value))).otherwise(weight)
    return weight


def _fill(children: DataFrame) -> DataFrame:
    """Deal each parent's budget (`given`) to its children by `weight`, none above its `capacity`.

    The children are taken in order of capacity per weight. Each in turn would get the level
    that is left for it and all later ones; the first for which that is below its capacity
    sets the level of all that follow, and those before it are full.
    """
    need = F.col("capacity") / F.col("weight")
    siblings = Window.partitionBy("parent").orderBy(need, "node")
    before = F.coalesce(F.sum("capacity").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(siblings.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("given") - before) / later
    reached = F.first(F.when(F.col("level") < need, F.col("level")), ignorenulls=True)
    filled = children.withColumn("level", level).withColumn(
        "level", reached.over(siblings.rowsBetween(Window.unboundedPreceding, 0))
    )
    share = F.least("capacity", F.coalesce(F.col("level") * F.col("weight"), "capacity"))
    return filled.select("node", share.alias("given"))


def plan_mix(leaves: DataFrame, weights: list[dict[str, float]], budget: float, epochs: int) -> DataFrame:
    """Token budgets of the tree's leaves.

    `leaves` holds `leaf`, a struct of the levels from the top down, and `tokens`. Returns leaf,
    tokens and given. Nodes of weight 0 get nothing and count as empty for their parents.
    """
    levels = leaves.schema["leaf"].dataType.fieldNames()
    node = lambda depth: F.struct(*[F.col("leaf")[c].alias(c) for c in levels[:depth]])
    chances = [_weight(F.col("leaf")[c], w) for c, w in zip(levels, weights)]
    open_leaves = leaves.where(F.least(*chances, F.lit(1.0)) > 0).where("tokens > 0")
    given = None
    for depth in range(1, len(levels) + 1):
        children = open_leaves.groupBy(node(depth).alias("node")).agg(
            (F.sum("tokens") * float(epochs)).alias("capacity"),
            F.first(chances[depth - 1]).alias("weight"),
            F.first(node(depth - 1) if depth > 1 else F.lit(0)).alias("parent"),
        )
        if given is None:
            children = children.withColumn("given", F.lit(float(budget)))
        else:
            children = children.join(given.withColumnRenamed("node", "parent"), "parent")
        given = _fill(children)
    return open_leaves.join(given.withColumnRenamed("node", "leaf"), "leaf")


def token_estimate(text: str = "text") -> Column:
    """About four bytes to a token; null and empty texts have none."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: list[dict[str, float]],
    share: float = 0.8,
    epochs: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Choose documents so that the tree's leaves reach their budgets.

    `share` is the wanted number of tokens as a share of all, `epochs` how often a document
    may be used at most. Returns the chosen rows as the struct `row`, with `leaf`, `tokens`
    and `copies`, the number of times a row is used.
    """
    checkpoint_root(docs.sparkSession)
    leaf = F.struct(*[c.alias(k) for k, c in levels.items()])
    rows = docs.select(F.struct("*").alias("row"), leaf.alias("leaf"), token_estimate().alias("tokens"))
    leaves = rows.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = plan_mix(leaves, weights, share * total, epochs)
    full = F.floor(F.col("given") / F.col("tokens") + 1e-9)
    plan = plan.select(
        "leaf", full.cast("int").alias("full"), (F.col("given") - full * F.col("tokens")).alias("rest")
    ).checkpoint()
    small = plan.count() <= BROADCAST_LEAVES
    near = F.broadcast if small else (lambda table: table)

    # The order of the last epoch, cut into slots; running totals over slots find where it ends.
    key = F.xxhash64(F.col("row.doc_id"), F.lit(seed), F.col("full"))
    rows = rows.join(near(plan), "leaf").withColumn("key", key).withColumn("slot", F.pmod("key", F.lit(SLOTS)))
    slots = rows.where("rest > 0").groupBy("leaf", "slot").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    earlier = Window.partitionBy("leaf").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    ends = slots.withColumn("passed", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    ends = ends.where((F.col("passed") < F.col("rest")) & (F.col("passed") + F.col("n") >= F.col("rest")))
    ends = ends.select("leaf", F.col("slot").alias("last"), "passed").checkpoint()
    rows = rows.join(near(ends), "leaf", "left")

    # Only rows of the slot in which a leaf's budget ends are put in order.
    within = Window.partitionBy("leaf", "slot").orderBy("key").rangeBetween(Window.unboundedPreceding, -1)
    edge = rows.where(F.col("slot") == F.col("last"))
    passed = F.col("passed") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    edge = edge.withColumn("more", (passed < F.col("rest")).cast("int"))
    clear = rows.where(~F.col("slot").eqNullSafe(F.col("last")))
    clear = clear.withColumn("more", F.coalesce(F.col("slot") < F.col("last"), F.lit(False)).cast("int"))
    chosen = clear.unionByName(edge).withColumn("copies", F.col("full") + F.col("more"))
    return chosen.where("copies > 0 AND tokens > 0").select("row", "leaf", "tokens", "copies")


def default_levels() -> dict[str, Column]:
    return {"domain": source_domain(F.col("source")), "lang": F.col("lang"), "source": F.col("source")}


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents: 80% of their tokens, at most two epochs, weighted by domain and language.

    Columns: doc_id, domain, lang, source, tokens and copies; documents left out have no row.
    """
    docs = read_table(spark, base_dir, "documents")
    mix = mix_sources(docs, default_levels(), [DOMAIN_WEIGHTS, LANGUAGE_WEIGHTS, {}])
    return mix.select("row.doc_id", "leaf.*", "tokens", "copies")
