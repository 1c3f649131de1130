"""The ledger repair on made-up rows, against its SQL, and run twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from duesledger.operators import audits, repair
from duesledger.plans.jobs import LedgerJobs
from duesledger.sources.tables import Tables, load_tables

from .builders import TS, line, link, tables
from .compare import duck_rows, same_bag, spark_rows

LATER = TS + dt.timedelta(days=3)


def test_numbers_links_and_periods(spark):
    t = tables(
        spark,
        accountlines=[
            line(1, 1, 25), line(1, 1, 25),  # stored twice
            line(1, 2, -5, "Pay", desc="paid"), line(1, 2, 25, ts=LATER, desc="Couta 13-2009, 06-2010 y 7-2010"),
            line(1, 2, 3, "F", desc="fine"), line(1, 3, 4, "F"),
            line(2, 1, 9, desc="Couta 11-20111", date=dt.date(2009, 4, 5)), line(2, 1, 9, "fee", desc="none", date=None, ts=LATER),
        ],
        accountlines_fees=[link(1, 1, 2011, 1, "Ana", 7), link(1, 7, 2011, 2), link(1, 2, 2008, 1)],
    )
    done = repair.repair_ledger(t)
    got = {(r.borrowernumber, r.old_accountno, r.description): (r.accountno, r.year, r.fees) for r in done.lines.collect()}
    assert got == {
        (1, 1, "line 1"): (1, 2011, 1),
        (1, 2, "Couta 13-2009, 06-2010 y 7-2010"): (2, 2008, 1),
        (1, 2, "paid"): (8, None, None),
        (1, 2, "fine"): (9, None, None),
        (1, 3, "line 3"): (3, None, None),
        (2, 1, "Couta 11-20111"): (1, 2009, 4),
        (2, 1, "none"): (2, None, None),
    }
    assert [(r.accountno, r.merged) for r in done.repeated.collect()] == [(1, 1)]
    assert [(r.accountno, r.reason) for r in done.removed.collect()] == [(7, "no ledger line")]
    links = {(r.borrowernumber, r.accountno): (r.collector, r.receipt_number) for r in done.links.collect()}
    assert links == {(1, 1): ("Ana", 7), (1, 2): ("", 0), (2, 1): ("", 0)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repair_matches_sql_and_changes_nothing_when_repeated(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    same, difference = same_bag(spark_rows(repair.run_repair_ledger(spark, folder)), duck_rows(folder, repair.REPAIR_LEDGER_SQL))
    assert same, difference
    done = repair.repair_ledger(load_tables(spark, folder))
    after = Tables.of(spark, accountlines=done.lines.drop("old_accountno", "year", "fees"), accountlines_fees=done.links)
    again = repair.repair_ledger(after)
    for before, now in ((done.lines.drop("old_accountno"), again.lines.drop("old_accountno")), (done.links, again.links)):
        assert same_bag(spark_rows(before), spark_rows(now))[0]
    assert again.lines.filter("accountno != old_accountno").isEmpty()
    assert again.repeated.isEmpty() and again.removed.isEmpty()


def test_repaired_version_has_no_key_violations(spark, data_dir, scratch):
    jobs = LedgerJobs(spark, os.path.join(data_dir, "odd"), os.path.join(scratch, "store"))
    rows = jobs.current().accountlines.count()
    version = jobs.repair_ledger(run_id="once")
    assert jobs.repair_ledger(run_id="once") == version
    t = jobs.current()
    merged = jobs.store.table("ledger_quarantine").agg({"merged": "sum"}).first()[0] or 0
    assert t.accountlines.count() + merged == rows
    for table in (t.accountlines, t.accountlines_fees):
        assert table.groupBy("borrowernumber", "accountno").count().filter("count > 1").isEmpty()
    left = audits.ledger_key_violations(t).collect()
    assert not [v for v in left if "duplicate" in str(v)], left[:3]
