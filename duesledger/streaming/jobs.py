"""Streaming jobs: staged import, payment posting and collection totals.

Each micro-batch is handled by the batch job over the ledger version the
store holds at that moment and published as the next version with a run id
derived from the batch id, so a batch replayed after a restart (the
checkpoint re-delivers it) is not published twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.imports import collections_totals, import_payments, quarantined, rejected_rows
from ..operators.payments import post_payments, posted_rows
from ..operators.views import DEFAULT_AS_OF
from ..plans.delta import ledger_rows
from ..plans.store import LedgerStore
from ..session import cut_lineage
from ..sources.tables import Tables


def batch_run(label: str, checkpoint: str, batch_id: int) -> str:
    """The run id of a micro-batch: the same after a restart from its
    checkpoint, another for a stream with a checkpoint of its own."""
    return f"{label}-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-{batch_id}"


def _start(df: DataFrame, handler, checkpoint: str, name: str, mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def import_payments_stream(
    staged: DataFrame, store: LedgerStore, base: Tables, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Import staged rows as they arrive: per micro-batch the new ledger
    lines are appended to the ledger (no rewrite) and rejected rows to
    ``import_quarantine``, in one version."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run("import", checkpoint, batch_id)
        if store.version_of_run(run_id) is not None:
            return
        t = store.tables(base=base)
        now = dt.datetime.now(dt.timezone.utc)
        lines = import_payments(t, batch).withColumn("timestamp", F.lit(now).cast("timestamp"))
        store.publish(
            job="import_payments_stream",
            run_id=run_id,
            append={"accountlines": ledger_rows(lines), "import_quarantine": quarantined(rejected_rows(t, batch))},
        )

    return _start(staged, handle, checkpoint, "import_payments_stream", once=once)


def post_payments_stream(
    fields: DataFrame,
    store: LedgerStore,
    base: Tables,
    checkpoint: str,
    as_of: dt.date = DEFAULT_AS_OF,
    once: bool = True,
) -> StreamingQuery:
    """Post form fields as they arrive (micro-batches of rising seq).

    The fee balances left by earlier batches follow from the current ledger
    version, so each batch is judged by the batch posting against it. A batch
    adds its payment lines, links and balance changes in one version and
    rewrites nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run("post", checkpoint, batch_id)
        if store.version_of_run(run_id) is not None:
            return
        t = store.tables(base=base).replace(payment_fields=batch)
        posted = cut_lineage(post_payments(t, as_of))
        store.publish(job="payment_fields_stream", run_id=run_id, append=posted_rows(posted))

    return _start(fields, handle, checkpoint, "payment_fields_stream", once=once)


def collections_totals_stream(
    staged: DataFrame, store: LedgerStore, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Running totals per collector and payment month. No watermark: late
    rows update old months whenever they arrive; the key space (collectors x
    months) is small, so the full totals table is republished per batch."""
    totals = collections_totals(staged)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.publish({"collections_totals": batch}, job="collections_stream_totals", run_id=batch_run("totals", checkpoint, batch_id))

    return _start(totals, handle, checkpoint, "collections_stream_totals", mode="complete", once=once)


# Runners: stream the table under ``path`` to completion into a new store in
# the session's scratch folder and return the final result.


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def run_import_payments_stream(spark: SparkSession, path: str) -> DataFrame:
    from ..session import scratch_dir
    from ..sources.tables import load_tables
    from .sources import stream_table

    root = scratch_dir(spark, "import-stream")
    store = LedgerStore(spark, f"{root}/store")
    query = import_payments_stream(
        stream_table(spark, path, "import_acountlines"), store, load_tables(spark, path), f"{root}/checkpoint"
    )
    query.awaitTermination()
    cols = ["borrowernumber", "date", "amount", "description", "accounttype", "amountoutstanding"]
    added = store.added("accountlines")
    if added is None:
        return _empty(spark, "borrowernumber bigint, date date, amount decimal(18,2), description string, accounttype string, amountoutstanding decimal(18,2)")
    return added.select(*cols)


def run_payment_fields_stream(spark: SparkSession, path: str) -> DataFrame:
    from ..session import scratch_dir
    from ..sources.tables import load_tables
    from .sources import stream_table

    root = scratch_dir(spark, "posting-stream")
    store = LedgerStore(spark, f"{root}/store")
    query = post_payments_stream(
        stream_table(spark, path, "payment_fields"), store, load_tables(spark, path), f"{root}/checkpoint"
    )
    query.awaitTermination()
    cols = ["seq", "borrowernumber", "fee_accountno", "paid", "outstanding_before", "outstanding_after", "date", "amount", "description"]
    added = store.added("posted_payments")
    if added is None:
        return _empty(spark, "seq bigint, borrowernumber bigint, fee_accountno int, paid decimal(18,2), outstanding_before decimal(18,2), outstanding_after decimal(18,2), date date, amount decimal(18,2), description string")
    return added.select(*cols)


def run_collections_stream_totals(spark: SparkSession, path: str) -> DataFrame:
    from ..session import scratch_dir
    from .sources import stream_table

    root = scratch_dir(spark, "totals-stream")
    store = LedgerStore(spark, f"{root}/store")
    query = collections_totals_stream(stream_table(spark, path, "import_acountlines"), store, f"{root}/checkpoint")
    query.awaitTermination()
    if store.current_version() is None:
        return _empty(spark, "collector string, year int, month int, rows bigint, amount decimal(28,2)")
    return store.table("collections_totals")
