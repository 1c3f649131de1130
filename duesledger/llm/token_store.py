"""A compressed store of token ids.

``write_tokens`` lays a corpus out in the order of doc_id, in blocks coded with
one frequency table for the whole corpus; ``read_tokens`` decodes them in
parallel. The store is a folder of two Parquet tables: ``frequencies`` (id,
share) and ``blocks``. A block holds whole documents: their ids and lengths,
the coded ids, entry points and a checksum.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_dir
from . import rans
from .common import cut_lineage, read_table
from .tokens import WordEncoder, encoder

END_ID = 2
#: Ids after which a block is closed at the end of the document.
BLOCK_IDS = 500_000

BLOCKS = (
    "part int, block int, ids_before long, doc_ids array<long>, lengths array<long>, "
    "n_ids long, entries binary, stream binary, checksum long"
)


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids): the ids of each text and ``end_id``, as little-endian
    unsigned 16-bit numbers, or 32-bit for vocabularies that need them. A null
    text counts as empty. The tokenizer is one that drops white space."""
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(WordEncoder, spec)
        width = id_type(tokens.tokenizer.get_vocab_size())
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            ids = [np.frombuffer(b + end, "<u4").astype(width).tobytes() for b in tokens.encode_all(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, "doc_id long, ids binary")


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _count(width: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"]), width))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    return run


def _encode_blocks(table: rans.FrequencyTable, width: str, block_ids: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        names, held, size, number, before = [], [], 0, 0, 0

        def close():
            lengths = [len(x) for x in held]
            coded = rans.encode(np.concatenate(held), table)
            row = {"part": part, "block": number, "ids_before": before, "doc_ids": names, "lengths": lengths}
            return pd.DataFrame([row | coded])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
                names.append(None if pd.isna(doc_id) else int(doc_id))
                held.append(np.frombuffer(ids, width))
                size += len(held[-1])
                if size >= block_ids:
                    yield close()
                    names, held, size, number, before = [], [], 0, number + 1, before + size
        if held:
            yield close()

    return run


def write_tokens(encoded: DataFrame, path: str, vocabulary: int, block_ids: int = BLOCK_IDS) -> None:
    """Write (doc_id, ids) rows, as :func:`token_ids` gives them, to a new
    store at ``path``. Rows without doc_id come first; rows that share one
    follow each other. An empty table gives a store without blocks."""
    spark, width = encoded.sparkSession, id_type(vocabulary)
    encoded = cut_lineage(encoded)
    found = encoded.select("ids").mapInPandas(_count(width), "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(vocabulary, dtype=np.int64)
    for row in found.collect():  # at most one row per id of the vocabulary
        counts[row["id"]] = row["n"]
    table = rans.FrequencyTable.from_counts(counts)
    shares = pd.DataFrame({"id": np.arange(len(table.share)), "share": table.share.astype(np.int64)})
    spark.createDataFrame(shares, "id int, share long").coalesce(1).write.parquet(f"{path}/frequencies")
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInPandas(_encode_blocks(table, width, block_ids), BLOCKS).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before
    it) and ids (little-endian unsigned 32-bit numbers)."""
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()
    share = np.array([r["share"] for r in rows], dtype=np.uint64)
    table = rans.FrequencyTable.from_shares(int(share.sum()).bit_length() - 1, share)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = table.by_slot()
        for batch in batches:
            for block in batch.to_dict("records"):
                ids = rans.decode(block, table, slots).astype("<u4")
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(x) else int(x) for x in block["doc_ids"]], dtype="Int64"),
                        "start": block["offset"] + block["ids_before"] + starts,
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)],
                    }
                )

    return blocks.join(F.broadcast(parts), "part").mapInPandas(run, "doc_id long, start long, ids binary")


def run_token_store(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus to a new store, read it back and report each
    document's place, length and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_dir(spark, "tokens")
    vocabulary = encoder(WordEncoder, Path(tokenizer).read_text(encoding="utf-8")).tokenizer.get_vocab_size()
    write_tokens(token_ids(read_table(spark, folder, "documents"), tokenizer), path, vocabulary)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
