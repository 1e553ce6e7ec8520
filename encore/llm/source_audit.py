"""Where the sources of a language differ in their use of words.

Each source's share of every term is set against the same share in each other source and
in the whole language.  Shares are integers in billionths, so all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.packed_terms import term_counts
from encore.operators.joins import lookup_join
from encore.session import materialize, shared_root

MIN_DOCUMENTS = 3
LISTED_TERMS = 200
#: Cells of the table of terms and sources that a task compares at once.
BLOCK_CELLS = 500_000


def _share(count: Column, total: Column) -> Column:
    """``1 + floor(10**9 * (count + 1) / total)``, exact for any count."""
    billion = F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", (count + 1).cast("decimal(19,0)") * billion, total.cast("decimal(19,0)")) + 1


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays, three digits at a time so that no product overflows."""
    found, rest = 0, counts + 1
    for _ in range(3):
        digits, rest = np.divmod(1000 * rest, totals)
        found = 1000 * found + digits
    return found + 1


def _compare_sources(places: dict[tuple[str, str], int], totals: dict[str, np.ndarray]):
    """Sum the excess of each source over each other one, for blocks of terms.

    ``places`` numbers the sources of each language; ``totals`` has their smoothed sums.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang = batch.column(0).dictionary_encode()
            for code, lang in enumerate(by_lang.dictionary.to_pylist()):
                uses = batch.column(1).filter(pa.array(by_lang.indices.to_numpy() == code))
                total = totals[lang]
                step = max(1, BLOCK_CELLS // len(total))
                for part in (uses.slice(begin, step) for begin in range(0, len(uses), step)):
                    source, count = (part.flatten().field(n) for n in range(2))
                    source = source.dictionary_encode()
                    place = np.array([places[lang, name] for name in source.dictionary.to_pylist()])
                    term = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                    counts = np.zeros((len(part), len(total)), dtype=np.int64)
                    counts[term, place[source.indices.to_numpy()]] = count.to_numpy()
                    shares = _shares(counts, total)
                    sums = [((own[:, None] - shares) ** 2 // shares).sum(axis=0) for own in shares.T]
                    columns = [[lang] * len(sums), range(len(sums)), sums]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.list_(pa.int64())))],
                        names=["lang", "place", "sums"],
                    )

    return compare


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    A language keeps the terms that at least ``MIN_DOCUMENTS`` of its documents hold.  With
    ``p`` the share of a term in the source, smoothed by one, and ``q`` the one that it is
    held against, its excess is ``(p - q)**2 / q``, rounded down.

    * part ``pair``: ``item`` is each other source of the language and ``value`` the excess
      over it, summed over all kept terms;
    * part ``term``: ``item`` is each term that the source has and uses more than the language
      does, ``value`` its excess over the language; the ``LISTED_TERMS`` first are listed.

    Ranks go by falling value, then by item.  NULL texts, languages and sources are empty
    strings; repeated rows count as documents each; other columns are ignored.  The
    names and sums of all sources are sent to every task, as the result has a row for
    each two of a language.
    """
    spark = docs.sparkSession
    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text_col, lang_col, source_col))
    rows = docs.select(text.alias("text"), lang.alias("lang"), source.alias("source"))
    folder = f"{shared_root(spark)}/terms-{uuid4().hex}"
    (
        rows.mapInArrow(term_counts, "lang string, source string, term string, n long, docs long")
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("docs").alias("docs"), F.sum("n").alias("all_n"))
        .where(F.col("docs") >= MIN_DOCUMENTS)
        .write.parquet(folder)
    )
    kept = spark.read.parquet(folder)
    used = kept.select("lang", "term", "all_n", F.inline("uses"))

    kinds = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("all_n").alias("lang_n"))
    groups = materialize(
        rows.select("lang", "source")
        .distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left")
        .join(kinds, "lang", "left")
        .select(
            "lang",
            "source",
            (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place"),
            (F.coalesce("source_n", F.lit(0)) + F.col("kinds")).alias("total"),
            (F.col("lang_n") + F.col("kinds")).alias("lang_total"),
        )
    )
    listed = groups.orderBy("lang", "place").toPandas()
    places = dict(zip(zip(listed["lang"], listed["source"]), listed["place"]))
    totals = {name: part.to_numpy() for name, part in listed.dropna().groupby("lang")["total"]}

    sums = (
        kept.select("lang", "uses")
        .mapInArrow(_compare_sources(places, totals), "lang string, place long, sums array<long>")
        .select("lang", "place", F.posexplode("sums").alias("other", "value"))
        .groupBy("lang", "place", "other")
        .agg(F.sum("value").alias("value"))
    )
    others = groups.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = (
        groups.join(others, "lang")
        .where("place != other")
        .join(sums, ["lang", "place", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )

    group = F.struct("lang", "source").alias("group")
    terms = (
        lookup_join(used.select("term", "n", "all_n", group), groups.select("total", "lang_total", group), "group")
        .withColumns({"p": _share(F.col("n"), F.col("total")), "q": _share(F.col("all_n"), F.col("lang_total"))})
        .where("p > q")
        .select("group.*", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= LISTED_TERMS))
