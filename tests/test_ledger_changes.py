"""Deletions and updates stored as added rows. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from duesledger.plans.delta import LedgerDelta, apply_delta, row_mark
from duesledger.plans.jobs import LedgerJobs
from duesledger.sources.schemas import TABLE_SCHEMAS

from .builders import D, line, link, tables

KEYS = "borrowernumber long, accountno int"
UPDATE = f"{KEYS}, amountoutstanding decimal(18,2), description string"


@pytest.fixture
def jobs(spark, scratch):
    t = tables(
        spark,
        # Member 1 has a repeated line, and two different ones under one number.
        accountlines=[
            line(1, 1, 25), line(1, 1, 25), line(1, 2, 30, desc="a"), line(1, 2, -30, "Pay", 0, desc="b"),
            line(2, 1, 9), line(2, 2, None), line(None, 3, 7), line(3, 1, 50), line(3, 2, 60),
        ],
        accountlines_fees=[link(1, 1, 2011, 1), link(2, 1, 2011, 1), link(3, 1, 2011, 1), link(3, 2, 2011, 2)],
    )
    base = os.path.join(scratch, "base")
    for name in TABLE_SCHEMAS:
        t.get(name).write.parquet(f"{base}/{name}.parquet")
    return LedgerJobs(spark, base, os.path.join(scratch, "store"))


def rows(*frames):
    return [sorted(str(tuple(r)) for r in df.collect()) for df in frames]


def both(t):
    return rows(t.accountlines, t.accountlines_fees)


def pay(spark, jobs, number, amount, run_id):
    change = spark.createDataFrame([(3, number, D(amount))], f"{KEYS}, change decimal(18,2)")
    jobs.store.publish(run_id=run_id, append={"balance_changes": change, "accountlines": jobs.base.accountlines.limit(0)})


def test_any_delta_reads_as_if_applied_to_full_tables(spark, jobs):
    pay(spark, jobs, 1, "-20.00", "payment")
    t = jobs.current()
    marked = t.accountlines.filter("description = 'a'").select("borrowernumber", "accountno", row_mark().alias("row"))
    new = tables(spark, accountlines=[line(2, 1, 77), line(4, 1, 8)], accountlines_fees=[link(2, 1, 2012, 1)])
    delta = LedgerDelta(
        new_lines=new.accountlines,
        new_links=new.accountlines_fees,
        updates=spark.createDataFrame([(1, 1, D(3), None), (2, 1, D(4), "gone"), (3, 1, None, "new text"), (8, 8, D(1), "")], UPDATE),
        row_updates=marked.selectExpr("*", "cast(0 as decimal(18,2)) amountoutstanding", "'a, settled' description"),
        deleted_keys=spark.createDataFrame([(2, 1), (2, 1), (3, 2), (None, 3), (9, 9)], KEYS),
    )
    want = rows(*apply_delta(t.accountlines, t.accountlines_fees, delta))
    before = both(t)
    version = jobs.apply(delta)
    assert both(jobs.current()) == want != before
    assert both(jobs.store.tables(version - 1, base=jobs.base)) == before

    # Only the lines of updated keys and the new ones were written.
    assert jobs.store.added("accountlines").count() == 2 + 2 + 1 + 2

    jobs.rewrite_ledger()
    assert both(jobs.current()) == want
    assert not {"removed_lines", "removed_links", "balance_changes"} & set(jobs.store.layout())


def test_a_deleted_number_can_be_used_again(spark, jobs):
    pay(spark, jobs, 2, "-20.00", "before")
    jobs.delete_lines(spark.createDataFrame([(3, 2)], KEYS))
    assert jobs.current().accountlines.filter("borrowernumber = 3").count() == 1
    assert jobs.current().accountlines_fees.filter("borrowernumber = 3").count() == 1

    new = tables(spark, accountlines=[line(3, 2, 40)], accountlines_fees=[link(3, 2, 2011, 3)])
    jobs.apply(LedgerDelta(new_lines=new.accountlines, new_links=new.accountlines_fees))
    pay(spark, jobs, 2, "-5.00", "after")
    line_2 = jobs.current().accountlines.filter("borrowernumber = 3 AND accountno = 2").collect()
    assert [r.amountoutstanding for r in line_2] == [D("35.00")]
    assert jobs.current().accountlines_fees.filter("borrowernumber = 3").count() == 2
