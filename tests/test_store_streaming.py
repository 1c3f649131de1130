"""Versioned publishing, ledger deltas and the streaming jobs in several
micro-batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from duesledger.operators import charges, imports
from duesledger.plans.delta import LedgerDelta, apply_delta, delta_counts
from duesledger.plans.store import LedgerStore
from duesledger.sources.tables import load_tables
from duesledger.streaming import jobs
from duesledger.streaming.sources import stream_table

from .builders import line, link, tables

KEY = ["borrowernumber", "accountno"]


def test_apply_delta_laws(spark, sf001):
    t = load_tables(spark, sf001)
    delta = charges.generate_period_fees_delta(t).combine(charges.delete_period_fees_delta(t, "5_2011"))
    ledger, links = apply_delta(t.accountlines, t.accountlines_fees, delta)
    counts = {r.table: r for r in delta_counts(t.accountlines, t.accountlines_fees, delta).collect()}
    for name, after in (("accountlines", ledger), ("accountlines_fees", links)):
        c = counts[name]
        assert c.after == c.before + c.inserted - c.deleted
        assert after.count() == c.after
    assert counts["accountlines"].deleted > 0 and counts["accountlines"].inserted > 0


def test_update_and_delete_same_key(spark):
    t = tables(spark, accountlines=[line(1, 1, "5.00"), line(1, 1, "5.00"), line(1, 2, "7.00")],
               accountlines_fees=[link(1, 1, 2011, 1), link(1, 2, 2011, 1)])
    upd = spark.createDataFrame([(1, 1, None, "x"), (1, 2, None, "y")],
                                "borrowernumber long, accountno int, amountoutstanding decimal(18,2), description string")
    dele = spark.createDataFrame([(1, 2)], "borrowernumber long, accountno int")
    ledger, links = apply_delta(t.accountlines, t.accountlines_fees, LedgerDelta(updates=upd, deleted_keys=dele))
    assert sorted((r.accountno, r.description) for r in ledger.collect()) == [(1, "x"), (1, "x")]
    assert [r.accountno for r in links.collect()] == [1]


def test_store_versions_and_rerun(spark, scratch):
    store = LedgerStore(spark, os.path.join(scratch, "store"))
    t = tables(spark, accountlines=[line(1, 1, "5.00")], accountlines_fees=[link(1, 1, 2011, 1)])
    extra = tables(spark, accountlines=[line(1, 2, "6.00")]).accountlines
    v1 = store.publish({"accountlines": t.accountlines, "accountlines_fees": t.accountlines_fees}, job="init", run_id="a")
    v2 = store.publish(job="more", run_id="b", append={"accountlines": extra})
    again = store.publish(job="more", run_id="b", append={"accountlines": extra})
    assert (v1, v2, again) == (1, 2, 2)
    assert store.tables(1).accountlines.count() == 1
    assert store.tables().accountlines.count() == 2
    assert store.tables().accountlines_fees.count() == 1


def _split(src: str, dst: str, key: str, parts: int) -> None:
    table = pq.read_table(src).sort_by(key)
    os.makedirs(dst)
    n = table.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(dst, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(dst, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def test_import_stream_in_batches_equals_batch(spark, sf0001, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split(os.path.join(sf0001, "import_acountlines.parquet"), os.path.join(src, "import_acountlines"), "fechaPago", 4)
    base = load_tables(spark, sf0001)
    store = LedgerStore(spark, os.path.join(scratch, "store"))
    q = jobs.import_payments_stream(
        stream_table(spark, src, "import_acountlines", max_files_per_trigger=1), store, base, os.path.join(scratch, "ck")
    )
    q.awaitTermination()
    assert store.current_version() == 4
    got = store.added("accountlines")
    want = imports.import_payments(base)
    cols = ["borrowernumber", "date", "amount", "description", "accounttype", "amountoutstanding"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
    top = base.accountlines.select(*KEY).unionByName(base.accountlines_fees.select(*KEY)).groupBy("borrowernumber").agg(
        F.max("accountno").alias("m"))
    per = got.join(top, "borrowernumber", "left").groupBy("borrowernumber").agg(
        F.min("accountno").alias("lo"), F.max("accountno").alias("hi"), F.count("*").alias("n"),
        F.countDistinct("accountno").alias("d"), F.first(F.coalesce("m", F.lit(0))).alias("m"))
    bad = per.filter((F.col("lo") != F.col("m") + 1) | (F.col("hi") != F.col("m") + F.col("n")) | (F.col("d") != F.col("n")))
    assert bad.count() == 0


def test_totals_stream_with_late_rows(spark, sf0001, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    # Files in arrival order that is not date order: late rows arrive last.
    _split(os.path.join(sf0001, "import_acountlines.parquet"), os.path.join(src, "import_acountlines"), "monto", 3)
    store = LedgerStore(spark, os.path.join(scratch, "store"))
    q = jobs.collections_totals_stream(
        stream_table(spark, src, "import_acountlines", max_files_per_trigger=1), store, os.path.join(scratch, "ck")
    )
    q.awaitTermination()
    got = sorted(tuple(r) for r in store.table("collections_totals").collect())
    want = sorted(tuple(r) for r in imports.collections_totals(load_tables(spark, sf0001).import_acountlines).collect())
    assert got == want


def test_balance_changes_end_with_the_next_full_version(spark, scratch):
    store = LedgerStore(spark, os.path.join(scratch, "store"))
    t = tables(spark, accountlines=[line(1, 1, "25.00"), line(1, 1, "25.00"), line(1, 2, None), line(2, 1, "9.00")])
    store.publish({"accountlines": t.accountlines}, run_id="start")
    changes = spark.createDataFrame([(1, 1, -5), (1, 1, -7), (1, 2, -3)], "borrowernumber long, accountno int, change int")
    changed = changes.withColumn("change", F.col("change").cast("decimal(18,2)"))
    store.publish(run_id="pay", append={"balance_changes": changed})
    store.publish(run_id="pay", append={"balance_changes": changed})

    def balances():
        return sorted((r.borrowernumber, r.accountno, str(r.amountoutstanding)) for r in store.tables().accountlines.collect())

    want = [(1, 1, "13.00"), (1, 1, "13.00"), (1, 2, "None"), (2, 1, "9.00")]
    assert balances() == want
    store.publish({"accountlines": store.table("accountlines")}, run_id="rewrite")
    assert balances() == want and "balance_changes" not in store.layout()
