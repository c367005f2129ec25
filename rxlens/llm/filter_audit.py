"""What each of several text filters removes, for every order in which they can run.

Which filters a document fails does not depend on their order, so documents are first counted by
their set of failures. Orders are paths through the lattice of filter sets: a state is the set of
filters that have run, an edge runs one more. A document is removed on the edge whose filter it
fails, if it fails none that has run. The number of orders that use an edge is the number of ways
to reach its start times the number of ways on from its end; removals weighted by it give each
filter's Shapley value, and every single order reads its steps from the same edges.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.session import stored

_BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def text_failures(text: str = "text") -> dict[str, Column]:
    """Five common quality filters as conditions of failure; a missing text counts as empty.

    A: under 100 words. B: under 80 % different words. C: over 10 % capitals A-Z. D: any of ``#$%&*|``.
    E is left to :func:`count_failures`: a copy of the text of a smaller id.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.array_remove(F.split(value, _BETWEEN_WORDS), "")
    capitals = F.char_length(value) - F.char_length(F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.char_length(value), "D": value.rlike("[#$%&*|]")}


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents counted by ``part`` and by the filters they fail (bits in the order A to E).

    ``docs`` needs ``doc_id``, ``text`` and the part column, ``labels`` ``doc_id``, ``quality`` and ``toxic``. Also counts those labelled
    as good and as toxic. A missing part becomes an empty string; a missing id is larger than all others. Of
    rows with the same text and id, one counts as the first.
    """
    fails = list(text_failures().values())
    mask = reduce(Column.bitwiseOR, [F.when(c, 1 << k).otherwise(0) for k, c in enumerate(fails)])
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                       F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))).alias("text_key"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flag = lambda c: F.coalesce(F.col(c), F.lit(False)).cast("int").alias(c)
    # One row for each text and kind of document, with the smallest id: copies meet here, already counted by each task.
    kinds = ["part", "mask", "good", "toxic"]
    texts = stored(rows.join(marks, "doc_id", "left").select("doc_id", "part", "mask", "text_key", flag("good"), flag("toxic"))
                   .groupBy("text_key", *kinds).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id")), "texts")
    first = texts.groupBy("text_key").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", *kinds)).alias("first"))
    # All but the first row of a text also fail E.
    copy = 1 << len(fails)
    firsts = first.select(*[f"first.{k}" for k in kinds])
    counted = (texts.select("part", (F.col("mask") + copy).alias("mask"), "good", "toxic", "n")
               .union(firsts.select("part", (F.col("mask") + copy).alias("mask"), "good", "toxic", F.lit(-1).cast("long")))
               .union(firsts.select("part", "mask", "good", "toxic", F.lit(1).cast("long"))))
    return counted.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def orders_through_edges(n: int) -> dict[tuple[int, int], int]:
    """For each edge (filters that have run as bits, next filter) the number of orders of ``n`` filters that use it."""
    full = (1 << n) - 1
    inside, outside = (lambda s: [f for f in range(n) if s >> f & 1]), (lambda s: [f for f in range(n) if not s >> f & 1])
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in inside(state))
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << f] for f in outside(state))
    return {(state, f): reaching[state] * leaving[state | 1 << f] for state in range(full + 1) for f in outside(state)}


def audit_orders(counted: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row for each part, order of the filters and step, from the counts of :func:`count_failures`.

    ``kept`` after the step; ``removed`` by it, and of these ``good_lost`` and ``toxic_lost``; ``redundant``: fail its filter but went
    earlier; ``unique_fails``: fail its filter only; ``shapley``: removals of its filter summed over all orders.
    """
    spark, n = counted.sparkSession, len(names)
    through = orders_through_edges(n)
    edges = F.array(*[F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(1 << f).alias("bit"), F.lit(w).cast("long").alias("orders"))
                      for (s, f), w in through.items()])
    fails, earlier = F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("mask").bitwiseAND(F.col("state")) != 0
    total = lambda condition, c="n": F.coalesce(F.sum(F.when(condition, F.col(c))), F.lit(0)).cast("long")
    steps = counted.select("*", F.inline(edges)).groupBy("part", "state", "filter", "orders").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("mask") == F.col("bit")).alias("unique_fails"), total(fails & ~earlier, "good").alias("good_lost"),
        total(fails & ~earlier, "toxic").alias("toxic_lost"))
    shapley = steps.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    places = [("".join(names[f] for f in order), k + 1, sum(1 << f for f in order[:k]), order[k])
              for order in permutations(range(n)) for k in range(n)]
    orders = spark.createDataFrame(places, "filter_order string, step int, state int, filter int")
    return steps.join(shapley, ["part", "filter"]).join(F.broadcast(orders), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
