"""Dense, deterministic numbering without a single-partition window.

A global ``row_number()`` pulls every row into one task.  Instead the rows are
range-partitioned and sorted on the ordering columns, each row takes its
position inside its partition, and each partition adds the row count of all
partitions before it.  The per-partition counts are one number per partition
(and group), bounded by the partition count whatever the data size; they are
gathered once and enter the plan as a constant array indexed by partition, so no
join, window or search is needed.

Range bounds come from sampling, so the sorted, position-tagged rows are
checkpointed once: both the counts and the positions read the same
partitions, even after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

_PART = "_part"
_POS = "_pos"
_GROUP = "_group"


def value_by_partition(values: dict[int, int], partition: str) -> Column:
    """The value of the row's partition number, read by position from a constant array.

    The array is folded into one literal, so a lookup costs the same for any
    number of partitions.
    """
    listed = ",".join(str(values.get(part, 0)) for part in range(max(values, default=0) + 1))
    return F.get(F.split(F.lit(listed), ",").cast("array<bigint>"), F.col(partition))


def numbered(
    df: DataFrame,
    order: list[Column],
    index_col: str = "idx",
    restart_by: str | None = None,
    num_partitions: int | None = None,
) -> tuple[DataFrame, dict]:
    """Add ``index_col``, the 0-based position of each row in ``order``, and
    return the row count of each group.

    With ``restart_by`` (a non-NULL column that leads ``order``, with few
    distinct values) numbering restarts at 0 for each of its values; the
    returned dict maps each value (as text) to its row count, else ``""`` to
    the total.  Positions are dense.  Rows that tie on every ordering column
    get distinct positions in an unspecified order, so callers order on a
    unique combination when they need a deterministic result.
    """
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *order)
    else:
        ranged = df.repartitionByRange(*order)
    group = F.col(restart_by).cast("string") if restart_by else F.lit("")
    tagged = ranged.sortWithinPartitions(*order).select(
        "*",
        group.alias(_GROUP),
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_POS),
    )
    tagged = materialize(tagged)

    stats = tagged.groupBy(_GROUP, _PART).agg(
        F.count(F.lit(1)).alias("n"), F.min(_POS).alias("first")
    ).collect()
    shifts, totals = {}, {}
    for row in sorted(stats, key=lambda r: (r[_GROUP], r[_PART])):
        before = totals.get(row[_GROUP], 0)
        shifts.setdefault(row[_GROUP], {})[row[_PART]] = before - row["first"]
        totals[row[_GROUP]] = before + row["n"]
    shift = F.lit(None).cast("long")
    for value, by_part in shifts.items():
        shift = F.when(F.col(_GROUP) == value, value_by_partition(by_part, _PART)).otherwise(shift)
    return tagged.select(*df.columns, (F.col(_POS) + shift).cast("long").alias(index_col)), totals


def ordered_index(
    df: DataFrame,
    order: list[Column],
    index_col: str = "idx",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: the dense 0-based position of each row in ``order``."""
    return numbered(df, order, index_col, num_partitions=num_partitions)[0]


def dense_ids(
    df: DataFrame, column: str, id_col: str, order: list[Column] | None = None
) -> DataFrame:
    """One row per distinct ``column`` value with its dense 0-based id.

    By default ids follow ascending binary (code point) order of the value.
    """
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    return ordered_index(distinct, order or [F.col(column).asc()], id_col)
