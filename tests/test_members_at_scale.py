"""Figures per member and judged payments whose cost follows the rows concerned."""

from __future__ import annotations

import datetime as dt

from duesledger.operators import audits, models

from .builders import line, link, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_history_before_each_period_without_a_row_per_month(spark):
    t = tables(
        spark,
        accountlines=[
            line(1, 1, 10, out=5, date=dt.date(1912, 3, 5)),
            line(1, 2, 10, out=0, date=dt.date(2010, 6, 1)),
            line(1, 2, 10, out=0, date=dt.date(2010, 6, 1)),  # a repeated row counts once
            line(1, 3, -10, "Pay", 0, date=dt.date(2010, 7, 31)),
            line(1, 4, -7, "Pay", 0, date=dt.date(2011, 7, 1)),
        ],
    )
    asked = spark.createDataFrame(
        [(1, dt.date(2010, 7, 1)), (1, dt.date(2011, 7, 1)), (1, dt.date(2011, 8, 1)), (2, dt.date(2011, 7, 1))],
        "borrowernumber long, period date",
    )
    history = models.member_history(t, asked)
    assert "Generate" not in _plan(history)
    got = {(r.borrowernumber, str(r.period)): r for r in history.collect()}
    assert len(got) == 4
    figures = lambda r: (r.cum_fees, r.cum_open, r.cum_pays, r.cum_paid, r.old_fees, r.old_pays, r.last_pay)
    assert figures(got[1, "2010-07-01"]) == (2, 1, 0, None, 1, 0, None)
    assert figures(got[1, "2011-07-01"]) == (2, 1, 1, 10.0, 2, 0, dt.date(2010, 7, 1))
    assert figures(got[1, "2011-08-01"]) == (2, 1, 2, 17.0, 2, 1, dt.date(2011, 7, 1))
    assert figures(got[2, "2011-07-01"]) == (None,) * 7


def test_reconciliation_counts_within_each_key(spark):
    t = tables(
        spark,
        accountlines=[
            line(1, 1, 10), line(1, 1, 10), line(1, 1, 11), line(1, 2, 10, out=-1), line(2, 1, -5, "Pay", 0),
            line(3, 1, None), line(3, 1, None),
        ],
        accountlines_fees=[link(1, 1, 2011, 1), link(2, 7, 2011, 1), link(4, 1, 2011, 1), link(4, 1, 2011, 2)],
    )
    found = audits.ledger_reconciliation(t)
    # Rows are dealt out by key before any of them are counted.
    assert "RepartitionByExpression [borrowernumber" in _plan(found)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 4, 1, 1, 1, 0, 1, 1, False),
        (2, 1, 1, 0, 0, 1, 0, 0, False),
        (3, 2, 0, 0, 1, 0, 1, 0, False),
        (4, 0, 2, 0, 0, 2, 0, 0, False),
    ]
