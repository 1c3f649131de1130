"""Exact duplicates by the digest of the text without white space.

Some texts are copied so often that their digest alone would fill a task.
A Misra-Gries summary names the digests that may be that frequent, an exact
count confirms them, and the confirmed few are broadcast: their rows learn
which copy stays without being shuffled. All other digests are grouped by an
ordinary shuffle, where no group can be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import cut_lineage, read_table

#: Digests held by the frequency summary. One that more than about 1 in so
#: many rows share is always found; the broadcast never holds more rows.
TRACKED_DIGESTS = 10_000


def without_white_space(text):
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _original(text):
    """Names the text as it is, white space included, by 128 bits."""
    return F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text))


def exact_duplicates(docs: DataFrame, tracked: int = TRACKED_DIGESTS) -> DataFrame:
    """One row per row of ``docs``: the group of equal texts it belongs to.

    Texts are equal when nothing but white space (space, tab to carriage
    return) sets them apart. The row with the longest original text stays, of
    these the one with the smallest ``doc_id``. A null text counts as empty; a
    row without ``doc_id`` stays only in a group where no row has one. If a
    whole row is repeated, one of the repeats stays. Columns besides
    ``doc_id`` and ``text`` are ignored.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    return _grouped(docs, tracked).drop("original")


def _grouped(docs: DataFrame, tracked: int = TRACKED_DIGESTS) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(
        docs.select(
            "doc_id",
            F.length(text).alias("length"),
            F.unhex(F.sha2(without_white_space(text), 256)).alias("digest"),
            _original(text).alias("original"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    # The smallest of these is the row that stays.
    order = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), (-F.col("length")).alias("shorter"), "doc_id", "row"
    )
    frequent = (
        rows.agg(F.expr(f"approx_top_k(hex(digest), {tracked}, {tracked})").alias("top"))
        .select(F.explode("top").alias("top"))
        .select(F.unhex("top.item").alias("digest"))
    )
    winners = (
        rows.join(F.broadcast(frequent), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    )
    winners = cut_lineage(winners)
    hot = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = (
        rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
        .withColumn("best", F.min(order).over(group))
        .withColumn("group_size", F.count("*").over(group))
    )
    return hot.unionByName(rest).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "original",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies that :func:`exact_duplicates` finds. A row is
    known by its doc_id and text, so rows that share only one of them are told
    apart, and rows that repeat both count as one."""
    kept = _grouped(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("original").alias("kept_text"))
    marked = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _original(F.coalesce("text", F.lit(""))).alias("original"))
    same = marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked["original"] == kept["kept_text"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "original"]).select("row.*")


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group every document of the corpus with its exact copies."""
    return exact_duplicates(read_table(spark, folder, "documents"))


#: The same groups in plain SQL.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS kept,
       text_sha256
FROM d
"""
