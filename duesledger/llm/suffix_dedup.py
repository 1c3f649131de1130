"""Remove long byte strings that occur more than once in the corpus.

Every string of ``LENGTH`` bytes is named by the least hash of the short strings
inside it. Equal strings get equal names, so strings that begin next to each
other and share a name travel together as one segment, and all copies of a
string meet under its name. Segments that are equal as a whole are counted, not
shipped. For names whose segments differ, the distinct segments are collected in
shards; each shard gets a suffix array and common prefixes, and neighbours that
share ``LENGTH`` bytes or more are copies.

A name with more segments than a shard holds, such as that of a notice in very many
texts, is first reduced to the strings whose own hash occurs in several segments.
What is left, equal runs once, is cut into blocks if it still exceeds a shard. Each
block has a suffix array of its own, and blocks are merged two by two: the strings
of one are looked up in the other's array by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut_lineage, mix, read_table, stored
from .suffix_array import common_prefixes, suffix_array

LENGTH = 400
#: Length of the hashed short strings: a power of two. Texts that share less
#: than this never meet.
GRAM = 128
#: The least power of two that covers a string twice over.
HALF = 256
#: Bytes in a shard.
SHARD_BYTES = 2_000_000
#: Longer texts are hashed in stretches of this many bytes.
STRETCH = 1_000_000

_rng = np.random.default_rng(19911)
_BYTE_VALUES = _rng.integers(0, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64(2**21 - 1)  # larger than a stretch
_BASE = int(_rng.integers(0, 2**62)) * 2 + 1


def _rolling(text: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes, a power of two."""
    h, size, power = _BYTE_VALUES[text], 1, _BASE
    while size < length:
        h = h[:-size] * np.uint64(power) + h[size:]
        size, power = 2 * size, power * power % 2**64
    return h


def string_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ``LENGTH`` bytes, each from its first and last
    ``HALF`` bytes, which overlap."""
    h = _rolling(text, HALF)
    return mix(mix(h[: len(h) - (LENGTH - HALF)]) + h[LENGTH - HALF :])


def window_names(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``LENGTH`` bytes in ``text``: the least hash of the
    strings of ``GRAM`` bytes inside it, and where that one first begins. The
    lowest hash bits give way to the place, so ties go to the first."""
    h = mix(_rolling(text, GRAM))
    least, wide, size = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64), LENGTH - GRAM + 1, 1
    while 2 * size <= wide:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    place = np.minimum(least[: len(least) - (wide - size)], least[wide - size :]) & _PLACE
    return h[place], place


def segments_of(text: bytes) -> Iterator[tuple[int, int, int, int]]:
    """(name, digest, start, starts): ``starts`` strings in a row get their
    name from the same place; the digest is that of all their bytes. Equal
    strings in one text always lie in different segments."""
    data = np.frombuffer(text, dtype=np.uint8)
    for at in range(0, len(data) - LENGTH + 1, STRETCH):
        names, place = window_names(data[at : at + STRETCH + LENGTH - 1])
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        counts = np.diff(np.append(first, len(names)))
        for name, start, n in zip(names[first].view(np.int64).tolist(), (first + at).tolist(), counts.tolist()):
            yield name, _digest(text[start : start + n + LENGTH - 1]), start, n


def _digest(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _as_bytes(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["text_key", "name", "digest", "start", "starts"]
    for batch in batches:
        rows = []
        for key, text in zip(batch["text_key"], batch["text"]):
            rows += [(key, *segment) for segment in segments_of(_as_bytes(text))]
            if len(rows) > 100_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)


def _fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch["text"], batch["wanted"]):
            data = _as_bytes(text)
            for w in wanted:
                rows.append((w["name"], w["digest"], w["blocks"], data[w["start"] : w["start"] + w["starts"] + LENGTH - 1]))
        yield pd.DataFrame(rows, columns=["name", "digest", "blocks", "data"])


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of every string in each segment, and where it begins."""
    for batch in batches:
        hashes = [string_hashes(np.frombuffer(d, dtype=np.uint8)).view(np.int64) for d in batch["data"]]
        sizes = [len(h) for h in hashes]
        yield pd.DataFrame(
            {
                "name": np.repeat(batch["name"].to_numpy(), sizes),
                "digest": np.repeat(batch["digest"].to_numpy(), sizes),
                "at": np.concatenate([np.arange(n) for n in sizes] or [[]]).astype(np.int32),
                "string": np.concatenate(hashes or [[]]).astype(np.int64),
            }
        )


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The runs of strings that begin at ``places`` of each segment."""
    for batch in batches:
        rows = []
        for name, digest, data, places in zip(batch["name"], batch["digest"], batch["data"], batch["places"]):
            flags = np.zeros(len(data), dtype=bool)
            flags[places] = True
            for a, b in _runs(flags):
                piece = data[a : b + LENGTH - 1]
                rows.append((name, digest, a, b - a, _digest(piece), piece))
        yield pd.DataFrame(rows, columns=["name", "digest", "offset", "starts", "piece", "data"])


class Shard:
    """Segments with a suffix array over all of them."""

    def __init__(self, segments: list[bytes]):
        self.text = np.frombuffer(b"".join(segments), dtype=np.uint8)
        sizes = np.array([len(s) for s in segments])
        self.first = np.cumsum(sizes) - sizes
        self.starts = sizes - LENGTH + 1
        self.order = suffix_array(self.text)
        inside = np.zeros(len(self.text) + 1, dtype=np.int64)
        inside[self.first] += 1
        inside[self.first + self.starts] -= 1
        self.valid = np.cumsum(inside[:-1]) > 0  # a whole string begins here, within one segment

    def repeated(self) -> np.ndarray:
        """Starts whose string begins at another valid start too."""
        group = np.cumsum(common_prefixes(self.text, self.order) < LENGTH)
        valid = self.valid[self.order]
        found = np.zeros(len(self.text), dtype=bool)
        found[self.order] = valid & (np.bincount(group, weights=valid)[group] > 1)
        return found

    def found_in(self, other: Shard) -> np.ndarray:
        """Starts whose string begins at a valid start of ``other``, by binary
        search in its suffix array."""
        theirs = other.order[other.valid[other.order]]
        mine = np.flatnonzero(self.valid)
        low, high = np.zeros(len(mine), dtype=np.int64), np.full(len(mine), len(theirs))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            smaller = np.zeros(len(mine), dtype=bool)
            smaller[open_] = _compare(other.text, theirs[middle[open_]], self.text, mine[open_]) < 0
            low, high = np.where(open_ & smaller, middle + 1, low), np.where(open_ & ~smaller, middle, high)
        found = np.zeros(len(self.text), dtype=bool)
        hit = low < len(theirs)
        found[mine[hit]] = _compare(other.text, theirs[low[hit]], self.text, mine[hit]) == 0
        return found

    def runs(self, found: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each segment, the runs (from, to) of found starts."""
        out = []
        for first, starts in zip(self.first.tolist(), self.starts.tolist()):
            out.append(_runs(found[first : first + starts]))
        return out


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _compare(a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray) -> np.ndarray:
    """-1, 0 or 1 for each pair of strings of ``LENGTH`` bytes."""
    result, live = np.zeros(len(at_a), dtype=np.int8), np.arange(len(at_a))
    for i in range(0, LENGTH, 8):
        step = np.arange(i, min(i + 8, LENGTH))
        x = a[at_a[live, None] + step].astype(np.int16) - b[at_b[live, None] + step]
        differs = (x != 0).any(axis=1)
        at = (x[differs] != 0).argmax(axis=1)
        result[live[differs]] = np.sign(x[differs][np.arange(len(at)), at])
        live = live[~differs]
        if not len(live):
            break
    return result


def _match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shards of whole names: rows come ordered by name."""

    def results(rows):
        shard = Shard([r[2] for r in rows])
        found = [(n, d, a, b) for (n, d, _), runs in zip(rows, shard.runs(shard.repeated())) for a, b in runs]
        return pd.DataFrame(found, columns=["name", "digest", "from", "to"])

    rows, size, last = [], 0, None
    for batch in batches:
        for row in zip(batch["name"], batch["digest"], batch["data"]):
            if size > SHARD_BYTES and row[0] != last:
                yield results(rows)
                rows, size = [], 0
            rows.append(row)
            size, last = size + len(row[2]), row[0]
    if rows:
        yield results(rows)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings of one block that the other holds, and the other way round; for
    a block with itself, those it repeats."""
    sides = [rows[rows["block"] == b] for b in sorted(rows["block"].unique())]
    shards = [Shard(s["data"].tolist()) for s in sides]
    if rows["one"].iat[0] == rows["two"].iat[0]:
        found = [shards[0].repeated()]
    elif len(shards) == 2:
        found = [shards[0].found_in(shards[1]), shards[1].found_in(shards[0])]
    else:
        found = []
    out = []
    for side, shard, flags in zip(sides, shards, found):
        for name, digest, runs in zip(side["name"], side["digest"], shard.runs(flags)):
            out += [(name, digest, a, b) for a, b in runs]
    return pd.DataFrame(out, columns=["name", "digest", "from", "to"])


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, runs in zip(batch["text"], batch["runs"]):
            data = _as_bytes(text)
            if runs is None or not len(runs):
                kept.append(data)
                removed.append(0)
                spans.append(0)
                continue
            change = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(change, [r["from"] for r in runs], 1)
            np.add.at(change, [r["to"] for r in runs], -1)
            gone = np.cumsum(change[:-1]) > 0
            kept.append(np.frombuffer(data, dtype=np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(len(_runs(gone)))
        yield batch[["doc_id"]].assign(kept=kept, n_removed=removed, n_spans=spans)


MATCHES = "name long, digest long, from long, to long"


def repeated_strings(segments: DataFrame, texts: DataFrame, shard_bytes: int) -> DataFrame:
    """(name, digest, from, to): in segments of this name and digest, the
    strings that begin from ``from`` up to before ``to`` occur elsewhere."""
    kinds = segments.groupBy("name", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "starts")).alias("at")
    )
    names = (
        kinds.groupBy("name")
        .agg(F.sum("copies").alias("all"), F.count("*").alias("kinds"), F.sum(F.col("at.starts") + LENGTH).alias("size"))
        .where("all > 1")
        .select("name", "kinds", F.ceil(F.col("size") / shard_bytes).cast("int").alias("blocks"))
    )
    kinds = cut_lineage(kinds.join(names, "name"))
    whole = kinds.where("copies > 1").select("name", "digest", F.lit(0).alias("from"), F.col("at.starts").alias("to"))

    # Segments that differ from others of their name: fetch one copy of each.
    wanted = (
        kinds.where("kinds > 1")
        .groupBy(F.col("at.text_key").alias("wanted_key"))
        .agg(F.collect_list(F.struct("name", "digest", "blocks", "at.start", "at.starts")).alias("wanted"))
    )
    holders = texts.join(wanted, texts["text_key"] == wanted["wanted_key"]).dropDuplicates(["text_key"])
    data = stored(
        holders.select("text", "wanted").mapInPandas(_fetch, "name long, digest long, blocks int, data binary"),
        "segments",
    )
    few = _matches(data.where("blocks = 1").select("name", "digest", "data", "blocks"))
    return whole.unionByName(few).unionByName(_crowded(data.where("blocks > 1"), shard_bytes))


def _matches(data: DataFrame) -> DataFrame:
    """Strings that distinct segments of a name have in common."""
    small = data.where("blocks = 1").repartition("name").sortWithinPartitions("name").select("name", "digest", "data")
    block = F.pmod(F.xxhash64("digest"), "blocks").cast("int")
    paired = data.where("blocks > 1").withColumn("block", block).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner")
    )
    merged = (
        paired.withColumn("one", F.least("block", "partner"))
        .withColumn("two", F.greatest("block", "partner"))
        .groupBy("name", "one", "two")
        .applyInPandas(_merge, MATCHES)
    )
    return small.mapInPandas(_match, MATCHES).unionByName(merged)


def _crowded(data: DataFrame, shard_bytes: int) -> DataFrame:
    """The same for names with more segments than a shard holds. Strings whose
    hash occurs in one segment alone have no copy in another; only runs of the
    others go on, and equal runs go on as one."""
    strings = data.select("name", "digest", "data").mapInPandas(_strings, "name long, digest long, at int, string long")
    again = strings.groupBy("string").count().where("count > 1").select("string")
    places = strings.join(again, "string").groupBy("name", "digest").agg(F.collect_list("at").alias("places"))
    pieces = stored(
        data.join(places, ["name", "digest"])
        .select("name", "digest", "data", "places")
        .mapInPandas(_pieces, "name long, digest long, offset long, starts long, piece long, data binary"),
        "pieces",
    )
    kinds = pieces.groupBy("name", "piece").agg(
        F.count("*").alias("copies"), F.first("starts").alias("starts"), F.first("data").alias("data")
    )
    sizes = kinds.groupBy("name").agg(F.ceil(F.sum(F.length("data")) / shard_bytes).cast("int").alias("blocks"))
    kinds = stored(kinds.join(sizes, "name").withColumnRenamed("piece", "digest"), "kinds")
    equal = kinds.where("copies > 1").select("name", "digest", F.lit(0).alias("from"), F.col("starts").alias("to"))
    found = equal.unionByName(_matches(kinds.select("name", "digest", "data", "blocks")))
    return pieces.drop("data").join(found.withColumnRenamed("digest", "piece"), ["name", "piece"]).select(
        "name", "digest", (F.col("from") + F.col("offset")).alias("from"), (F.col("to") + F.col("offset")).alias("to")
    )


def remove_repeated_strings(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, the bytes that stay (``kept``),
    ``n_removed`` bytes and ``n_spans``, the runs they formed.

    A byte goes when it lies in a string of ``LENGTH`` bytes that begins
    anywhere else too, in this text or another; all copies go. Texts are UTF-8;
    null counts as empty. Shorter texts stay as they are. Rows are told apart
    by their text, so repeated, missing or shared doc_ids do no harm, and a
    repeated row counts as a copy. No documents give no rows.
    """
    # A 128-bit hash of the text names it; rows with equal texts share their fate.
    texts = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    segments = stored(
        texts.select("text_key", "text").mapInPandas(
            _cut, "text_key binary, name long, digest long, start long, starts long"
        ),
        "names",
    )
    found = repeated_strings(segments, texts, shard_bytes)
    runs = (
        segments.join(found, ["name", "digest"])
        .select("text_key", F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to") + LENGTH - 1).alias("to")).alias("run"))
        .groupBy("text_key")
        .agg(F.collect_set("run").alias("runs"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(runs, "text_key", "left")
        .select("doc_id", "text", "runs")
        .mapInPandas(_remove, f"doc_id {kind}, kept binary, n_removed long, n_spans long")
    )


def run_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated strings from the whole corpus and report what is left."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
