"""Mixing sources to target weights by budgets over a tree.

A token budget goes down a tree such as domain - language - source in proportion
to the weights of each node's children. A child that has too few tokens, even
repeated for the allowed epochs, passes its shortage to its siblings; only what
these can't take goes up to the siblings of their parent. Each leaf then takes
whole epochs of its documents and a prefix of the next one, in an order that a
seed and the epoch decide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import column, read_table, saved

MAX_EPOCHS = 4
SEED = 17
# An epoch's order is cut into 2**RANGE_BITS ranges of a hash, so that finding
# the end of a leaf's prefix needs the exact order of one range only.
RANGE_BITS = 12
LONG_TEXT_CHARS = 2_000
# Target weights of the document mix: by form of text, language and source. Values that aren't named weigh 1.
DOCUMENT_WEIGHTS = ({"long": 3.0, "short": 1.0}, {"en": 4.0, "de": 1.0, "fr": 1.0, "es": 1.0}, {})


def word_count(text: Column) -> Column:
    """Words between white space, as a cheap count of tokens; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: int, weights: Sequence[Mapping[str, float]],
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The level columns, `tokens` and the tokens that each leaf is to give, `budget`.

    `leaves` has one row for each leaf. `weights` has a mapping for each level, from
    a node's name to its weight among its siblings; others, and null, weigh 1. Below
    a weight of zero nothing is given. The budgets sum to `budget`, but for rounding,
    or to all that the leaves can give in `max_epochs` epochs if that is less.
    """
    for i, (level, known) in enumerate(zip(levels, weights)):
        weight = reduce(lambda rest, x: F.when(F.col(level) == x[0], F.lit(float(x[1]))).otherwise(rest), known.items(), F.lit(1.0))
        leaves = leaves.withColumn(f"weight_{i}", weight)
    used = reduce(mul, (F.col(f"weight_{i}") for i in range(len(levels)))) > 0
    leaves = leaves.withColumn("can", F.when(used, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    now = None
    for depth in range(1, len(levels) + 1):
        above = list(levels[:depth - 1])
        nodes = leaves.groupBy(*levels[:depth]).agg(F.first(f"weight_{depth - 1}").alias("weight"), F.sum("can").alias("can"))
        if now is None:
            whole = leaves.agg(F.sum("can")).first()[0] or 0.0
            nodes = nodes.withColumn("given", F.lit(min(float(budget), whole)))
        else:
            nodes = _joined(nodes, now.select(*above, "given"), above)
        now = _dealt(nodes, above, levels[depth - 1]).select(*levels[:depth], "given")
    return _joined(leaves.select(*levels, "tokens"), now, levels).select(*levels, "tokens", F.round("given").cast("bigint").alias("budget"))


def _joined(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """An inner join on columns that both have; null equals null."""
    right = right.withColumnsRenamed({c: f"right_{c}" for c in on})
    return left.join(right, [F.col(c).eqNullSafe(F.col(f"right_{c}")) for c in on]).drop(*(f"right_{c}" for c in on))


def _dealt(nodes: DataFrame, parent: Sequence[str], name: str) -> DataFrame:
    """`given` of each parent dealt to its children by weight, none getting more than it can give.

    Children are taken in order of what they can give for their weight. The first
    ones are full as long as an even share would fill them; the rest share what is left.
    """
    siblings = Window.partitionBy(*parent)
    before = siblings.orderBy(F.when(F.col("weight") > 0, F.col("can") / F.col("weight")).otherwise(0.0), name).rowsBetween(
        Window.unboundedPreceding, -1)
    nodes = (nodes.withColumn("left", F.col("given") - F.coalesce(F.sum("can").over(before), F.lit(0.0)))
             .withColumn("weights", F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
             .withColumn("full", F.col("can") * F.col("weights") <= F.col("weight") * F.col("left")))
    first = F.min(F.when(~F.col("full") & (F.col("weight") > 0), F.struct(
        (F.col("can") / F.col("weight")).alias("order"), (-F.col("weights")).alias("place"), (F.col("left") / F.col("weights")).alias("rate")))).over(siblings)
    return nodes.withColumn("rate", first["rate"]).withColumn("given", F.when(F.col("full"), F.col("can")).otherwise(
        F.greatest(F.lit(0.0), F.least("can", F.col("weight") * F.col("rate")))))


def _told_apart(copies: DataFrame) -> DataFrame:
    """Rows that share their mark, with a mark for each.

    Copies are numbered within the tasks that wrote them, behind those of earlier tasks, so no task needs all of them.
    """
    copies = saved(copies.withColumn("id", F.monotonically_increasing_id()), "copies").withColumn("task", F.shiftright("id", 33))
    earlier = Window.partitionBy("mark").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = (copies.groupBy("mark", "task").agg(F.count("*").alias("n"))
              .select("mark", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    number = F.row_number().over(Window.partitionBy("mark", "task").orderBy("id"))
    numbered = copies.withColumn("number", number).join(before, ["mark", "task"])
    return numbered.withColumn("mark", F.xxhash64("mark", F.col("before") + F.col("number"))).drop("id", "task", "number", "before")


def mix(docs: DataFrame, levels: Sequence[Column], weights: Sequence[Mapping[str, float]], budget_share: float = 1.0,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The documents that fill the leaves' budgets, one row for each epoch in which one is taken.

    Returns the struct `row` of all input columns with the levels as `level_0` and
    so on, `epoch` (from 0), `tokens`, and `taken`: the document's tokens in the
    leaf's prefix, which are all but at the prefix's end. `levels` are the tree's
    columns from the root down; nulls form a node of their own. The budget is
    `budget_share` of all tokens. Documents without tokens are never taken.
    Repeated rows have places of their own in the order.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    rows = docs.select(F.struct(*(column(c) for c in docs.columns)).alias("row"), word_count(F.col("text")).alias("tokens"),
                       *(level.alias(name) for level, name in zip(levels, names)),
                       F.xxhash64("doc_id", "text").alias("mark")).where("tokens > 0")
    narrow = saved(rows.drop("row"), "mixing")
    repeated = saved(narrow.groupBy("mark").count().where("count > 1").select("mark"), "repeated")
    if not repeated.isEmpty():
        rows = rows.join(repeated, "mark", "left_anti").unionByName(_told_apart(rows.join(repeated, "mark", "left_semi")))
        narrow = saved(rows.drop("row"), "mixing")
    leaves = narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    # Whole epochs of each leaf, and the tokens still missing after them.
    plan = saved(leaf_budgets(leaves, names, int(total * budget_share), weights, max_epochs).where("budget > 0").select(
        *names, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("epochs"), (F.col("budget") % F.col("tokens")).alias("rest")), "budgets")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epochs", "mark"), 1)

    # The end of each prefix: sums by ranges of the order, then the exact order inside the range where the budget ends.
    last = _joined(narrow, plan, names).where("rest > 0").withColumn("place", place).withColumn("range", F.shiftright("place", 63 - RANGE_BITS))
    earlier = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ending = (last.groupBy(*names, "range", "rest").agg(F.sum("tokens").alias("sum"))
              .withColumn("before", F.coalesce(F.sum("sum").over(earlier), F.lit(0)))
              .where("before < rest and before + sum >= rest").select(*names, "range", "before"))
    within = Window.partitionBy(*names, "range").orderBy("place", "mark").rowsBetween(Window.unboundedPreceding, -1)
    ends = (_joined(last, saved(ending, "ranges"), [*names, "range"])
            .withColumn("so_far", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).where("so_far < rest")
            .groupBy(*names).agg(F.max(F.struct("place", "mark", "so_far")).alias("end")))
    whole = plan.select(*names, "epochs", "rest", F.lit(None).cast("struct<place:bigint,mark:bigint,so_far:bigint>").alias("end"))
    plan = saved(whole.unionByName(_joined(plan, ends, names)).groupBy(*names, "epochs", "rest").agg(F.max("end").alias("end")), "ends")

    # Spark broadcasts the plan as long as its leaves stay below the session's broadcast limit.
    taken = _joined(rows, plan, names).withColumn("at", F.struct(place.alias("place"), F.col("mark")))
    end = F.struct(F.col("end.place").alias("place"), F.col("end.mark").alias("mark"))
    times = F.col("epochs") + F.when(F.col("end").isNotNull() & (F.col("at") <= end), 1).otherwise(0)
    taken = taken.where(times > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), times - 1)))
    at_end = (F.col("epoch") == F.col("epochs")) & (F.col("at") == end)
    return taken.select("row", *names, "epoch", "tokens", F.when(at_end, F.least("tokens", F.col("rest") - F.col("end.so_far"))).otherwise(
        F.col("tokens")).alias("taken"))


def document_levels() -> list[Column]:
    """The tree of the document mix: long or short form, language, source."""
    return [F.when(F.length("text") >= LONG_TEXT_CHARS, "long").otherwise("short"), F.col("lang"), F.col("source")]


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents, in which epochs, make a mix of the target weights as large as the corpus."""
    mixed = mix(read_table(spark, tables_dir, "documents"), document_levels(), DOCUMENT_WEIGHTS)
    return mixed.select("row.doc_id", F.col("level_0").alias("form"), F.col("level_1").alias("lang"), F.col("level_2").alias("source"),
                        "epoch", "tokens", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the target mix with all their columns, one row for each epoch."""
    return mix(docs, document_levels(), DOCUMENT_WEIGHTS).select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
