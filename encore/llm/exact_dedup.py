"""Exact duplicates: group by a 128-bit content hash, then compare the bytes.

Only hashes, lengths and ids are shuffled for all documents.  Texts move only for
hashes that several documents share: if the smallest and the largest text of such
a group are equal, all are; both are combined before the shuffle, so a group
of copies sends one text per task.  A group that holds different texts is a hash
collision, and its documents are regrouped by their whole text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import lookup_join
from encore.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """``(id_col, keep_id, group_size, kept, text_sha256)``, one row per document.

    Texts are equal when they are identical without their ASCII white space; NULL
    counts as empty.  Of equal texts the longest original stays, then the smallest
    id (``keep_id``).  ``text_sha256`` is of the text without white space.  Rows
    that repeat an id count as copies of each other and are all returned; a NULL
    id stays only where no other document has the text.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    bare = without_white_space(text)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), bare.alias("bare"), F.char_length(text).alias("length"))
    hashed = materialize(
        texts.select("id", "length", content_hash(F.col("bare")).alias("hash"), F.sha2("bare", 256).alias("text_sha256"))
    )
    shared = materialize(hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    keyed = texts.withColumn("hash", content_hash(F.col("bare")))
    collided = materialize(
        lookup_join(keyed, shared, "hash", "left_semi")
        .groupBy("hash")
        .agg(F.min("bare").alias("low"), F.max("bare").alias("high"))
        .where("low != high")
        .select("hash")
    )
    if not collided.isEmpty():
        apart = lookup_join(keyed, collided, "hash", "left_semi")
        apart = apart.select("id", "length", F.concat_ws(":", "hash", "bare").alias("hash"), F.sha2("bare", 256).alias("text_sha256"))
        hashed = materialize(lookup_join(hashed, collided, "hash", "left_anti").unionByName(apart))

    groups = hashed.groupBy("hash").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("length")).alias("length"), F.col("id").isNull().alias("no_id"), "id"))["id"].alias("keep_id"),
    )
    several = groups.where("group_size > 1")
    return lookup_join(hashed, several, "hash").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
