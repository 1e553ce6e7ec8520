"""How quality filters interact, for every order in which they can run.

Each document is reduced to a mask of the filters that it fails, and the documents of a
part to counts per mask.  A mask then tells the outcome for any order: a fold over the
filters of an order removes its documents at the first one they fail.  So all orders are
evaluated on at most ``2 ** len(FILTERS)`` rows per part, whatever the number of documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.joins import lookup_join
from encore.session import materialize

#: The filters by letter: few words, repeated words, capitals, markup characters, copies.
FILTERS = "ABCDE"
_SPACES = r"[\x20\x09-\x0D]+"
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _text_failures(text: Column) -> Column:
    """The letters of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, _SPACES), "")
    distinct = F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = {
        "A": F.size(words) < 200,
        "B": 100 * distinct.cast("long") < 50 * F.size(words),
        "C": 100 * capitals.cast("long") > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in failed.items()])


def failure_masks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """``(doc_id, part, mask)``, one row per document; ``mask`` lists the filters it fails.

    Filter E removes texts that a document with a smaller id has too.  Among rows
    that repeat both the smallest id and the text, none counts as a copy, and
    neither does a row without an id.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
            _text_failures(text).alias("mask"),
            F.unhex(F.sha2(text, 256)).alias("content"),
        )
    )
    repeated = rows.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copy = F.when(F.col("doc_id") > F.col("first"), "E").otherwise("")
    return lookup_join(rows, repeated, "content").select("doc_id", "part", F.concat("mask", copy).alias("mask"))


def _outcomes(orders: Column) -> Column:
    """For one mask, its documents' part in each step of each order, as an array of structs."""

    def counted(condition: Column, column: str = "n") -> Column:
        return F.when(condition, F.col(column)).otherwise(F.lit(0)).cast("long")

    def after(state: Column, step: Column) -> Column:
        fails = F.col("mask").contains(step)
        removed = ~state["gone"] & fails
        outcome = F.struct(
            step.alias("filter"),
            counted(~state["gone"] & ~removed).alias("kept"),
            counted(removed).alias("removed"),
            counted(state["gone"] & fails).alias("redundant"),
            counted(F.col("mask") == step).alias("unique_fails"),
            counted(removed, "good").alias("good_lost"),
            counted(removed, "toxic").alias("toxic_lost"),
        )
        return F.struct(
            (state["gone"] | removed).alias("gone"), F.concat(state["steps"], F.array(outcome)).alias("steps")
        )

    fields = ", ".join(["filter: string", *(f"{name}: bigint" for name in _COUNTS)])
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<{fields}>>").alias("steps"))

    def follow(order: Column) -> Column:
        steps = F.aggregate(F.split(order, ""), start, after, lambda state: state["steps"])
        return F.transform(
            steps,
            lambda outcome, n: F.struct(
                order.alias("filter_order"), (n + 1).alias("step"), *[outcome[c].alias(c) for c in ["filter", *_COUNTS]]
            ),
        )

    return F.flatten(F.transform(orders, follow))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, one row per part, order and step.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, the part (NULL: empty string); a NULL text
    is empty.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good or toxic
    if any row of its id there says 1.  Columns, all counts of the part's documents:

    * ``kept``: left after this step; ``removed``: removed by it;
    * ``redundant``: failing its filter, but removed earlier;
    * ``unique_fails``: failing this filter and no other;
    * ``good_lost``, ``toxic_lost``: good and toxic ones among those removed;
    * ``shapley``: what its filter removes, summed over all orders.

    Rows are counted as often as they occur; other columns are ignored.  A table without
    rows has no parts and gives no rows.
    """
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cells = (
        lookup_join(failure_masks(docs), marked.where("good = 1 or toxic = 1"), "doc_id")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "toxic")})
    )
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = (
        cells.select("part", F.inline(_outcomes(orders)))
        .groupBy("part", "filter_order", "step", "filter")
        .agg(*[F.sum(c).alias(c) for c in _COUNTS])
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return steps.withColumn("shapley", shapley).select("part", "filter_order", "step", *_COUNTS, "shapley")
