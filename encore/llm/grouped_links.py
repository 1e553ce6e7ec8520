"""Find the links inside groups of rows without comparing all pairs of a group.

Rows that share a group may be linked; ``near`` decides.  What matters is which
rows are connected, so a row already connected to the rest isn't compared again:
a group of copies costs one comparison per row.  A group too heavy for one task
is dealt over blocks.  All blocks also get a few common rows, through which most
of the group connects; the rows left outside its largest connected part are then
compared, block by block, with every row of the group.  No pair of unconnected
rows is skipped, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.operators.joins import lookup_join
from encore.session import materialize

COMMON_ROWS = 16


def whole_units(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join batches sorted by ``keys`` so that no unit is cut; yield tables with the bounds of their units."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        if held and any(held[-1][k][-1].as_py() != table[k][0].as_py() for k in keys):
            yield _joined(held, keys)
            held = []
        if not len(cuts):
            held.append(table)
            continue
        yield _joined([*held, table.slice(0, cuts[-1])], keys)
        held = [table.slice(cuts[-1])]
    if held:
        yield _joined(held, keys)


def _joined(tables: list[pa.Table], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.concat_tables(tables).combine_chunks()
    values = [table[k].to_numpy() for k in keys]
    cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
    return table, np.concatenate(([0], cuts, [table.num_rows]))


def spanning_links(labels: np.ndarray, near: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all rows which ``near`` connects.

    ``labels`` tells which rows are connected already; ``near(i)`` marks the rows
    that link with row ``i``.  Every two rows end up connected or compared.
    """
    part = np.unique(labels, return_inverse=True)[1]
    open_rows = np.ones(len(part), dtype=bool)
    links, row = [], 0
    while True:
        open_rows[row] = False
        hits = np.flatnonzero(near(row) & (part != part[row]))
        for other, first in zip(*np.unique(part[hits], return_index=True)):
            links.append((row, int(hits[first])))
            part[part == other] = part[row]
        left = part[open_rows]
        if not len(left) or (left == left[0]).all():
            return links
        row = int(np.flatnonzero(open_rows & (part != np.bincount(left).argmax()))[0])


def _link_units(near_in: Callable[[pa.Array], Callable[[int], np.ndarray]], payload: str):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_units(batches, ["grp", "unit"]):
            ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
            column = table[payload].combine_chunks()
            found: list[tuple[int, int]] = []
            for begin, end in zip(bounds[:-1], bounds[1:]):
                if end - begin > 1:
                    near = near_in(column.slice(begin, end - begin))
                    found += [(ids[begin + i], ids[begin + j]) for i, j in spanning_links(labels[begin:end], near)]
            if found:
                a, b = np.array(found, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return link


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    near_in: Callable[[pa.Array], Callable[[int], np.ndarray]],
    block_weight: int,
) -> DataFrame:
    """Links ``(a, b)`` that connect the rows of each group as all its true links would.

    ``members`` has ``(grp, id, weight)``, all of type long; an id may be in many
    groups.  ``payloads`` has ``id`` and the column to compare.
    ``near_in(column)`` gets the payloads of one task's rows and returns the
    function that marks the rows linking with a given one.  A task holds rows of
    about ``block_weight`` together, or twice that in the second pass.
    """
    payload = next(c for c in payloads.columns if c != "id")
    large = materialize(
        members.groupBy("grp")
        .agg(F.sum("weight").alias("total"), F.count("*").alias("rows"))
        .where(F.col("total") > block_weight)
        .withColumn("blocks", F.ceil(F.col("total") / block_weight))
    )

    def linked(placed: DataFrame) -> DataFrame:
        units = placed.join(payloads, "id").select("grp", "unit", "id", "label", payload)
        units = units.repartition("grp", "unit").sortWithinPartitions("grp", "unit")
        return materialize(units.mapInArrow(_link_units(near_in, payload), "a long, b long"))

    if large.isEmpty():
        return linked(members.select("grp", F.lit(0).cast("long").alias("unit"), "id", F.col("id").alias("label")))

    sized = lookup_join(members, large, "grp").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))

    def every(blocks: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)

    common = F.pmod(F.xxhash64("id", F.lit("common")), F.coalesce("rows", F.lit(1))) < COMMON_ROWS
    first = linked(
        sized.select(
            "grp",
            F.explode(F.when((F.col("blocks") > 1) & common, every("blocks")).otherwise(F.array(own))).alias("unit"),
            "id",
            F.col("id").alias("label"),
        )
    )

    parts = connected_components(first).withColumnRenamed("component", "label")
    labelled = lookup_join(sized.where("blocks > 1"), parts, "id").withColumn("label", F.coalesce("label", "id"))
    labelled = materialize(labelled)
    main = (
        labelled.groupBy("grp", "label")
        .agg(F.count("*").alias("n"))
        .groupBy("grp")
        .agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    )
    outside = lookup_join(labelled, main, "grp").withColumn("outside", F.col("label") != F.col("main"))
    rest = (
        outside.where("outside").groupBy("grp").agg(F.ceil(F.sum("weight") / block_weight).alias("rest_blocks"))
    )
    facing = lookup_join(outside, rest, "grp", "inner").withColumn("own", own)
    rest_own = F.pmod(F.xxhash64("id", F.lit("rest")), F.col("rest_blocks"))
    across = facing.select("grp", "id", "label", "own", "blocks", F.explode(every("rest_blocks")).alias("r")).select(
        "grp", (F.col("r") * F.col("blocks") + F.col("own")).alias("unit"), "id", "label"
    )
    probes = facing.where("outside").select(
        "grp", "id", "label", "blocks", rest_own.alias("r"), F.explode(every("blocks")).alias("b")
    ).select("grp", (F.col("r") * F.col("blocks") + F.col("b")).alias("unit"), "id", "label")
    return first.union(linked(across.union(probes).distinct()))
