"""Staged CSV reading, the posting invariant and stream restarts."""

from __future__ import annotations

import os
import shutil

import pytest

from duesledger.operators import imports
from duesledger.plans.store import LedgerStore
from duesledger.sources.staging import read_staged_csv
from duesledger.sources.tables import load_tables
from duesledger.streaming import jobs
from duesledger.streaming.sources import stream_table

from .test_store_streaming import _split


def test_staged_csv_quarantines_unreadable(spark, scratch):
    path = os.path.join(scratch, "staged.csv")
    # Rows made up for the test; the third has a bad date, the fourth a bad amount.
    with open(path, "w") as f:
        f.write("socio,fechaPago,fechaCobro,cobrador,monto\n")
        f.write("100,2010-05-02,2010-05-01,lito,12.50\n")
        f.write("101,2010-05-03,5/2010,123,25\n")
        f.write("102,not-a-date,5/2010,lito,25\n")
        f.write("103,2010-05-03,5/2010,lito,abc\n")
    good, bad = read_staged_csv(spark, path)
    assert sorted(r.socio for r in good.collect()) == ["100", "101"]
    assert sorted(r.record.split(",")[0] for r in bad.collect()) == ["102", "103"]


def test_import_stream_restart(spark, sf0001, scratch):
    parts = os.path.join(scratch, "parts")
    _split(os.path.join(sf0001, "import_acountlines.parquet"), os.path.join(parts, "import_acountlines"), "fechaPago", 4)
    src = os.path.join(scratch, "in", "import_acountlines")
    os.makedirs(src)
    names = sorted(os.listdir(os.path.join(parts, "import_acountlines")))
    for n in names[:2]:
        shutil.copy2(os.path.join(parts, "import_acountlines", n), src)
    base = load_tables(spark, sf0001)
    store = LedgerStore(spark, os.path.join(scratch, "store"))
    ck = os.path.join(scratch, "ck")
    root = os.path.dirname(src)
    jobs.import_payments_stream(stream_table(spark, root, "import_acountlines"), store, base, ck).awaitTermination()
    first = store.added("accountlines").count()
    # Restart with nothing new: no rows added.
    jobs.import_payments_stream(stream_table(spark, root, "import_acountlines"), store, base, ck).awaitTermination()
    assert store.added("accountlines").count() == first
    for n in names[2:]:
        shutil.copy2(os.path.join(parts, "import_acountlines", n), src)
    jobs.import_payments_stream(stream_table(spark, root, "import_acountlines"), store, base, ck).awaitTermination()
    cols = ["borrowernumber", "date", "amount", "description", "accounttype", "amountoutstanding"]
    got = store.added("accountlines").select(*cols)
    want = imports.import_payments(base).select(*cols)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_reads_a_folder_of_part_files(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/import_acountlines.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/import_acountlines.parquet")
    stream = stream_table(spark, scratch, "import_acountlines")
    query = stream.writeStream.format("memory").queryName("staged_parts").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("staged_parts").count() == rows.count() > 0
    with pytest.raises(FileNotFoundError):
        stream_table(spark, scratch, "payment_fields")
