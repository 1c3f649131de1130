"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers see a text with a space before it. Wherever a token of one ends
at the same byte as a token of the other, a group closes; tokens that share
bytes are linked. How often two ids are linked over the whole corpus tells which
ids stand for each other, as needed to carry embeddings or scores from one
vocabulary to the other.

Workers handle the tokens of many texts as Arrow columns: lengths are summed up
to end positions in the joined text, and a full outer join on those positions
gives one row per link. Counts of id pairs are grouped in each task and added
up by Spark. Pairs with a noticeable share of all links are then looked up from
a broadcast table, whose size that share bounds; all other pairs are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import read_table, stored
from .tokens import ByteLevelEncoder, token_bytes

#: Texts of about this many characters, or with so many links, are handled at once.
GROUP = 100_000
#: A pair is broadcast if it holds at least one in so many links, so there are
#: never more such pairs than this.
FREQUENT = 1_000_000
#: Distinct pairs that a task counts before it passes them on.
HELD_PAIRS = 2_000_000
#: Partial counts are added up when they have so many rows more than before.
SMALL_TABLES = 500_000

ALIGNED = "doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


class TwoTokenizers:
    """A byte-level file (A) and a piece model with byte fallback (B)."""

    def __init__(self, spec: str, model: bytes):
        content = json.loads(spec)
        self.spec = spec
        self.fast = ByteLevelEncoder(spec).encoding
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocab = content["model"]["vocab"]
        a_size = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        for token, data in token_bytes(content).items():
            a_size[vocab[token]] = len(data)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_size = pa.array(a_size)
        self.b_size = pa.array(list(map(len, self.b_bytes)), pa.int64())

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        if self.pieces.is_byte(number):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode_a(self, text: str) -> list[int]:
        """Ids as the library gives them; names of special tokens are plain text."""
        try:
            return self.fast.encode_ordinary(text)
        except ValueError:  # about a million blanks in a row exceed the pattern's stack
            library = Tokenizer.from_str(self.spec)
            library.encode_special_tokens = True
            return library.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both for each text; none where one of them changes the text."""
        a_lists, b_lists = [], []
        for text, b in zip(texts, self.pieces.encode([t or "" for t in texts], num_threads=1)):
            # A keeps every text byte by byte, so B alone can differ.
            same = bool(text) and b"".join(map(self.b_bytes.__getitem__, b)) == f" {text}".encode()
            a_lists.append(self.encode_a(" " + text) if same else [])
            b_lists.append(b if same else [])
        return a_lists, b_lists


@lru_cache(maxsize=2)
def tokenizers_of(spec: str, model: bytes) -> TwoTokenizers:
    return TwoTokenizers(spec, model)


def _ends(ids: pa.ListArray, size: pa.Array, name: str) -> pa.Table:
    """Each token with its document and where it ends in the joined text of all."""
    token = pc.list_flatten(ids)
    return pa.table({
        "end": pc.cumulative_sum(size.take(token)),
        name: token,
        f"{name}_doc": pc.list_parent_indices(ids).cast(pa.int32()),
    })


def _filled(column: pa.ChunkedArray) -> pa.Array:
    """Each null replaced by the next value: the token that covers that end."""
    return pc.fill_null_backward(column.combine_chunks())


def _grouped_text(ids: pa.Array, closes: pa.Array) -> pa.Array:
    """The ids of each group in decimal, comma-separated."""
    offsets = np.concatenate([[0], np.flatnonzero(closes.to_numpy(zero_copy_only=False)) + 1]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), ids.cast(pa.string())), ",")


def _per_document(docs: pa.Array, count: int) -> np.ndarray:
    return np.bincount(docs.to_numpy(zero_copy_only=False), minlength=count)


def pack_links(a: np.ndarray, b: np.ndarray) -> bytes:
    """The ids of a text's links in a compact form, all of A before those of B."""
    return pa.compress(np.concatenate([a, b]).astype("<u4").tobytes(), codec="zstd", asbytes=True)


def unpack_links(links: bytes, n_links: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids that :func:`pack_links` packed."""
    ids = np.frombuffer(pa.decompress(links, 8 * n_links, codec="zstd", asbytes=True), dtype="<u4").astype(np.int64)
    return ids[:n_links], ids[n_links:]


def align_texts(tokenizers: TwoTokenizers, texts: list[str | None]) -> dict[str, list | np.ndarray | pa.Array]:
    """n_a, n_b, n_groups, n_links, groups_sha256 and the links of each text."""
    a_ids, b_ids = (pa.array(ids, pa.list_(pa.int32())) for ids in tokenizers.encode(texts))
    a_ends = _ends(a_ids, tokenizers.a_size, "a")
    b_ends = _ends(b_ids, tokenizers.b_size, "b")
    links = a_ends.join(b_ends, "end", join_type="full outer", use_threads=False).sort_by("end")
    both = pc.and_(links["a"].is_valid(), links["b"].is_valid()).combine_chunks()
    doc = pc.coalesce(links["a_doc"], links["b_doc"]).combine_chunks()
    in_a, in_b = (links[c].is_valid().combine_chunks() for c in ("a", "b"))
    groups = pc.binary_join_element_wise(
        _grouped_text(a_ends["a"].combine_chunks(), both.filter(in_a)),
        _grouped_text(b_ends["b"].combine_chunks(), both.filter(in_b)),
        "|",
    )
    n_groups, n_links = (_per_document(d, len(texts)).astype(np.int64) for d in (doc.filter(both), doc))
    group_ends, link_ends = (np.concatenate([[0], np.cumsum(n)]).astype(np.int32) for n in (n_groups, n_links))
    a, b = (_filled(links[c]).to_numpy() for c in ("a", "b"))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(group_ends), groups), ";")
    return {
        "n_a": pc.list_value_length(a_ids).cast(pa.int64()),
        "n_b": pc.list_value_length(b_ids).cast(pa.int64()),
        "n_groups": n_groups,
        "n_links": n_links,
        "groups_sha256": [hashlib.sha256(g.as_buffer()).hexdigest() if g.as_buffer().size else "" for g in joined],
        "links": [pack_links(a[i:j], b[i:j]) for i, j in zip(link_ends[:-1], link_ends[1:])],
    }


def _portions(batch: pa.RecordBatch, length: pa.Array) -> Iterator[pa.RecordBatch]:
    """Slices of the batch, each as long as ``GROUP`` allows by the rows' lengths."""
    ends = np.cumsum(pc.fill_null(length, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + GROUP, side="right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def _link_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the ids of all their links."""
    for batch in batches:
        for part in _portions(batch, batch.column("n_links")):
            rows = zip(part.column("links").to_pylist(), part.column("n_links").to_pylist())
            a, b = zip(*(unpack_links(*row) for row in rows))
            yield part, np.concatenate(a), np.concatenate(b)


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, groups_sha256,
    n_links, and the ids of every link in text order (see :func:`unpack_links`).

    ``groups_sha256`` names the groups: the hash of ``a1,a2|b1;a3|b2,b3``. Texts
    that are null or empty, or that a tokenizer doesn't keep byte by byte, have
    no tokens, no links and ``''`` for a hash. Repeated rows are aligned one by
    one, and columns besides doc_id and text are ignored.
    """
    spec, model = Path(byte_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizers_of(spec, model)
        for batch in batches:
            for part in _portions(batch, pc.utf8_length(batch.column("text"))):
                found = align_texts(tokenizers, part.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **found})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, ALIGNED.format(id=kind))


def _added_up(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(["a", "b"], use_threads=False)
    return grouped.aggregate([("links", "sum")]).rename_columns(["a", "b", "links"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each pair of ids: a, b, links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, merged = [], 0
        for _, a, b in _link_portions(batches):
            pairs = pa.table({"a": a.astype(np.int32), "b": b.astype(np.int32)})
            counted = pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            held.append(counted.rename_columns(["a", "b", "links"]))
            if sum(t.num_rows for t in held) > 2 * merged + SMALL_TABLES:
                held = [_added_up(held)]
                merged = held[0].num_rows
                if merged > HELD_PAIRS:
                    yield from held[0].to_batches()
                    held, merged = [], 0
        if held:
            yield from _added_up(held).to_batches()

    partial = aligned.select("n_links", "links").mapInArrow(run, "a int, b int, links long")
    return partial.groupBy("a", "b").agg(F.sum("links").alias("links"))


def _pair_key(a, b):
    return F.shiftleft(F.col(a).cast("long"), 32) + F.col(b)


def link_scores(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``aligned`` (see :func:`align`) without the links but with what they add
    up to: n_best, the links whose pair is the most frequent one of its
    b id, ties included; and count_sum, the corpus-wide counts of all links.

    ``aligned`` must be stored, as it is read several times. ``frequent`` bounds
    the broadcast pairs and changes no result.
    """
    spark = aligned.sparkSession
    counts = stored(pair_counts(aligned), "pair-counts")
    best = counts.groupBy("b").agg(F.max("links").alias("best"))  # one row per id of b
    total = counts.agg(F.sum("links")).first()[0] or 0
    common = counts.where(F.col("links") >= total / frequent).join(F.broadcast(best), "b")
    table = common.select(
        _pair_key("a", "b").alias("pair"), "links", (F.col("links") == F.col("best")).cast("long").alias("is_best")
    ).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in table.column_names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, links, is_best = known.value
        for batch, a, b in _link_portions(batches):
            ends = np.concatenate([[0], np.cumsum(batch.column("n_links").to_numpy())])
            key = (a << 32) + b
            at = np.minimum(np.searchsorted(pair, key), max(len(pair) - 1, 0))
            found = pair[at] == key if len(pair) else np.zeros(len(key), dtype=bool)
            sums = [
                np.diff(np.concatenate([[0], np.cumsum(np.where(found, v[at], 0))])[ends]) if len(pair) else np.zeros(batch.num_rows, dtype=np.int64)
                for v in (links, is_best)
            ]
            rest_ends = np.concatenate([[0], np.cumsum(~found)])[ends].astype(np.int32)
            rest = pa.ListArray.from_arrays(pa.array(rest_ends), pa.array(key[~found]))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(sums[0]), pa.array(sums[1]), rest],
                names=[*kept, "count_sum", "n_best", "rest"],
            )

    kept = [c for c in aligned.columns if c != "links"]
    head = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept)
    looked_up = stored(
        aligned.mapInArrow(run, f"{head}, count_sum long, n_best long, rest array<long>")
        .withColumn("row", F.monotonically_increasing_id()),
        "linked-documents",
    )
    rare = counts.where(F.col("links") < total / frequent).join(F.broadcast(best), "b").select(
        _pair_key("a", "b").alias("pair"), "links", (F.col("links") == F.col("best")).cast("long").alias("is_best")
    )
    rest = (
        looked_up.select("row", F.explode("rest").alias("pair"))
        .join(rare, "pair")
        .groupBy("row")
        .agg(F.sum("links").alias("rare_sum"), F.sum("is_best").alias("rare_best"))
    )
    zero = F.lit(0).cast("long")
    return looked_up.join(rest, "row", "left").select(
        *kept,
        (F.col("n_best") + F.coalesce("rare_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", zero)).alias("count_sum"),
    )


def run_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level and the piece tokenizer over the whole corpus."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align(
        read_table(spark, folder, "documents"),
        os.path.join(files, "byte_bpe_50k.json"),
        os.path.join(files, "piece_bpe_32k.model"),
    )
    return link_scores(stored(aligned, "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
