"""End-to-end jobs publishing versions of the ledger store."""

from __future__ import annotations

import datetime as dt
import os

from duesledger.plans.delta import LedgerDelta, apply_delta
from duesledger.plans.jobs import LedgerJobs

from .builders import D, line, link, tables


def test_new_input_is_never_taken_for_a_repeat(spark, sf0001, scratch):
    jobs = LedgerJobs(spark, sf0001, os.path.join(scratch, "store"))
    before = jobs.base.accountlines.count()
    first = jobs.import_payments()
    added = jobs.current().accountlines.count() - before
    assert jobs.import_payments() == first + 1
    assert jobs.current().accountlines.count() == before + 2 * added


def _lines(t):
    return {(r.borrowernumber, r.accountno, r.accounttype): (r.amountoutstanding, r.description) for r in t.accountlines.collect()}


def test_a_key_updated_twice_stays_one_row(spark):
    t = tables(spark, accountlines=[line(1, 1, 25)])
    update = "borrowernumber long, accountno int, amountoutstanding decimal(18,2), description string"
    first, second = (LedgerDelta(updates=spark.createDataFrame([(1, 1, D(n), None)], update)) for n in (20, 5))
    ledger, _ = apply_delta(t.accountlines, t.accountlines_fees, first.combine(second))
    assert [r.amountoutstanding for r in ledger.collect()] == [5]
