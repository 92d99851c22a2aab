"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, once per pass over it. A
document's virtual finish time is the source's words up to and including it,
divided by the source's target. Merged by finish time, the queues advance in
proportion to their targets, and the mix ends where its total budget is spent.

Only built-in functions run here. Running totals of a source or of the whole
mix are sums over ranges of the order first and sums inside each range then,
so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironbook.functions.joins import broadcast_if_few

#: A word is a run of other characters than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of the shuffled order of a source, and of the finish times.
_RANGES = 4096
#: A source is taken at most so many times.
PASSES = 2


def word_count(text: str | Column) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _totals_before(rows: DataFrame, groups: list[str], by: str) -> DataFrame:
    """(groups, by, before): the size of all rows of a group in ranges before this one."""
    order = Window.partitionBy(*groups).orderBy(by)
    return (rows.groupBy(*groups, by).agg(F.sum("size").alias("own"))
            .select(*groups, by, (F.sum("own").over(order) - F.col("own")).alias("before")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, size), a row for each source.

    Sources in code point order, null last, get the weights in turn and share
    ``budget`` times the size of everything. No target exceeds the source's
    size times ``PASSES``; what that cuts off goes to the others by weight.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(cycle, (F.row_number().over(place) - 1) % len(weights)))
               .withColumn("most", F.col("source_size") * float(PASSES)))
    # Words for each unit of weight if the sources before this one, in the order in which they reach their
    # limit, are full and the others share the rest. The highest such level is the one that spends the budget.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * budget - full)
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def queue_ends(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, ends): for each pass over a source, the (order, doc_id) of the last document in the mix.

    ``sizes`` has (doc_id, source, size, order), ``targets`` the result of
    ``source_targets``.
    """
    words = sizes.where("size > 0").withColumn("range", F.shiftright("order", 52))
    before = _totals_before(words, ["source"], "range")
    inside = Window.partitionBy("source", "range").orderBy("order", "doc_id", "size")
    queued = (words.withColumn("inside", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .join(before.withColumnRenamed("source", "s").withColumnRenamed("range", "r"),
                    F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
              .select("doc_id", "source", "size", "order", (F.col("before") + F.col("inside")).alias("served")))
    named = targets.withColumnRenamed("source", "s")
    timed = (queued.join(named, F.col("source").eqNullSafe(F.col("s")))
             .withColumn("pass", F.explode(F.array(*[F.lit(k) for k in range(PASSES)])))
             .withColumn("finish", (F.col("served") + F.col("pass") * F.col("source_size")) / F.col("target"))
             # Finish times have no upper bound; this keeps their order between 0 and 1.
             .withColumn("slot", F.floor(F.col("finish") / (1 + F.col("finish")) * _RANGES)))
    total = targets.agg(F.sum("target").alias("total"))
    slots = _totals_before(timed, [], "slot").join(F.broadcast(total)).where("before < total")
    merged = Window.partitionBy("slot").orderBy("finish", "source", "order", "doc_id", "size")
    taken = (timed.join(F.broadcast(slots), "slot")
             .withColumn("spent", F.col("before") + F.sum("size").over(merged.rowsBetween(Window.unboundedPreceding, 0)))
             .where(F.col("spent") <= F.col("total")))
    last = F.max(F.struct("order", "doc_id"))
    return taken.groupBy("source", "pass").agg(last.alias("last")).groupBy("source").agg(F.collect_list("last").alias("ends"))


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """What ``times_taken`` needs for a mix of ``documents`` (doc_id, text, source).

    Returns (doc_id, source, size, order) for every document, and (source,
    source_size, target, ends) for every source. The shuffled order is a hash
    of doc_id, so reruns agree.
    """
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"),
                             F.xxhash64(F.lit("mix"), "doc_id").alias("order")).checkpoint()
    targets = source_targets(sizes, weights, budget).checkpoint()
    ends = queue_ends(sizes, targets).withColumnRenamed("source", "s")
    sources = targets.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").checkpoint()
    return sizes, sources


def times_taken(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` (doc_id, source, ...) in the struct ``row``, with source_size, target and times: how often the mix takes each.

    Every source is one row, so they go to all tasks while they are few, and
    are joined by source otherwise. Rows that repeat a doc_id are taken alike.
    """
    row = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    place = F.struct(F.xxhash64(F.lit("mix"), "row.doc_id").alias("order"), F.col("row.doc_id").alias("doc_id"))
    times = F.coalesce(F.size(F.filter("ends", lambda end: place <= end)), F.lit(0))
    return (row.join(broadcast_if_few(sources), F.col("row.source").eqNullSafe(F.col("source")))
            .select("row", "source_size", "target", F.when(F.col("ends").isNull(), 0).otherwise(times).alias("times")))


def mix(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5) -> DataFrame:
    """The mix itself: whole rows of ``documents``, each as often as it is taken, with all their columns.

    Null and empty texts have no words and are left out. Rows without a source
    form a source of their own.
    """
    taken = times_taken(documents, plan_mix(documents, weights, budget)[1]).where(word_count("row.text") > 0)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))).select("row.*")
