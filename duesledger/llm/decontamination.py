"""Find and remove passages of benchmark items in training documents.

The benchmark's windows of ten words are hashed and broadcast; every window of
every document is looked up in that set. What the lookup finds is compared
word by word with the benchmark before it counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ascii_lower, cut_lineage, read_table

WINDOW_WORDS = 10
#: Distinct benchmark windows up to which their table is broadcast (about
#: 200 bytes each). A larger table is joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

BREAKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words(text: Column) -> Column:
    """The words of a text: letters, digits and all characters past ASCII, A-Z
    in lower case. A null text has none."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), f"[{BREAKS}]+", -1)
    return F.array_remove(parts, "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once per row however often
    ``use`` refers to it, also from within other functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def window_starts(n_words: Column, length: int) -> Column:
    """0 .. n_words - length, or nothing for shorter texts."""
    none = F.array().cast("array<int>")
    return F.when(n_words >= length, F.sequence(F.lit(0), n_words - length)).otherwise(none)


def window_keys(length: int) -> Callable[[Column], Column]:
    """Hashes of all windows of ``length`` words, as a function of the words."""
    return lambda w: F.transform(window_starts(F.size(w), length), lambda i: F.xxhash64(F.slice(w, i + 1, length)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: words, their hash and the items that hold
    them. An item with fewer words than a window is one window; an item
    without words has none."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    whole = items.where(F.size("words") < window).select("item_id", F.col("words").alias("gram"))
    cut = F.transform(window_starts(F.size("words"), window), lambda i: F.slice("words", i + 1, window))
    grams = items.where(F.size("words") >= window).select("item_id", F.explode(cut).alias("gram"))
    return (
        grams.unionByName(whole)
        .groupBy("gram")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .withColumn("key", F.xxhash64("gram"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (the row, as a struct), ``n_words``
    and ``hits``, the confirmed occurrences of benchmark windows as (start,
    length, items), in words.

    Documents are matched by ``doc_id``; rows that share one, or have none,
    are still judged each by its own text. A null or empty text has no words
    and no hits. An empty benchmark finds nothing.
    """
    grams = cut_lineage(benchmark_windows(benchmark, window))
    sizes = grams.groupBy(F.size("gram").alias("length")).count().collect()
    if sum(r["count"] for r in sizes) <= BROADCAST_WINDOWS:
        grams = F.broadcast(grams)
    found = None
    for length in sorted(r["length"] for r in sizes) or [window]:
        keys = once(words(F.col("text")), window_keys(length))
        part = docs.select("doc_id", F.posexplode(keys).alias("start", "key"))
        part = part.withColumn("length", F.lit(length))
        found = part if found is None else found.unionByName(part)
    found = (
        found.join(grams, "key")
        .where(F.size("gram") == F.col("length"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "length", "gram", "items"))).alias("found"))
    )
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    joined = rows.join(found, F.col("doc.doc_id").eqNullSafe(found["doc_id"]), "left").select("doc", "found")

    def judge(w):
        same = F.filter("found", lambda h: F.slice(w, h["start"] + 1, h["length"]) == h["gram"])
        hits = F.transform(same, lambda h: F.struct(h["start"], h["length"], h["items"]))
        return F.struct(F.size(w).cast("long").alias("n_words"), F.coalesce(hits, F.array()).alias("hits"))

    return joined.select("doc", F.inline(F.array(once(words(F.col("doc.text")), judge))))


def covered_words(hits: Column) -> Column:
    """Words inside any hit; overlaps count once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def step(acc, hit):
        end = hit["start"] + hit["length"]
        new = F.greatest(F.lit(0), end - F.greatest(acc["end"], hit["start"]))
        return F.struct((acc["n"] + new).alias("n"), F.greatest(acc["end"], end).alias("end"))

    return F.aggregate(hits, start, step, lambda acc: acc["n"])


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` without benchmark passages: contaminated documents go whole
    (``remove="documents"``) or lose just the words inside hits, each with the
    characters up to the next word (``remove="spans"``)."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    judged = find_contamination(docs, benchmark, window)
    if remove == "documents":
        return judged.where(F.size("hits") == 0).select("doc.*")
    pieces = F.regexp_extract_all("doc.text", F.lit(f"[^{BREAKS}]+[{BREAKS}]*"), F.lit(0))
    kept = F.filter(
        pieces, lambda _, i: ~F.exists("hits", lambda h: (h["start"] <= i) & (i < h["start"] + h["length"]))
    )
    cleaned = F.concat(F.regexp_extract("doc.text", f"^[{BREAKS}]*", 0), F.array_join(kept, ""))
    text = F.when(F.size("hits") > 0, cleaned).otherwise(F.col("doc.text"))
    return judged.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report, for every document, how much of it stands in the benchmark."""
    judged = find_contamination(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.col("hits.items"))))
    return judged.select("doc.doc_id", "n_words", covered_words(F.col("hits")).alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
