"""Staged imports, receipts paging and numbering, saved reports, member lookup."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
from decimal import Decimal

import pytest

from duesledger.operators import imports, reports, views
from duesledger.plans.catalog import MONTHLY_REPORT, run_saved_report
from duesledger.sources.tables import load_tables

from .builders import line, link, member, tables

D = Decimal


def test_import_texts_order_and_matching(spark):
    staged = [
        ("10", dt.date(2010, 5, 2), "2010-05-01", "123", D("12.00")),
        ("10 ", dt.date(2010, 5, 1), "5/2010", "-1.5", D("12.00")),
        ("a10", dt.date(2010, 5, 3), None, "", D("12.00")),
        ("10", dt.date(2010, 5, 4), "x", None, D("3.00")),
        ("10", dt.date(2010, 5, 5), "x", "lito", D("-1.00")),
        ("10", dt.date(2010, 5, 5), "x", "7|3", None),
        ("10", None, "x", "lito", D("1.00")),
        ("99", dt.date(2010, 5, 5), "x", "lito", D("1.00")),
        (" 10", dt.date(2010, 5, 5), "x", "lito", D("1.00")),
    ]
    t = tables(
        spark,
        borrowers=[member(1, card="A10"), member(2, card="10")],
        accountlines=[line(2, 4, "1.00")],
        import_acountlines=staged,
    )
    rows = sorted(imports.import_payments(t).collect(), key=lambda r: (r.borrowernumber, r.accountno))
    got = [(r.borrowernumber, r.accountno, r.accounttype, r.amount, r.description) for r in rows]
    assert got == [
        (1, 1, "A", D("12.00"), "Couta hasta "),
        (1, 2, "Pay", D("-12.00"), "recibo numero "),
        (2, 5, "A", D("12.00"), "Couta hasta 5/2010"),
        (2, 6, "Pay", D("-12.00"), "recibo numero -1.5"),
        (2, 7, "A", D("12.00"), "Couta hasta 2010-05-01"),
        (2, 8, "Pay", D("-12.00"), "recibo numero 123"),
        (2, 9, "A", D("3.00"), "Couta hasta x"),
        (2, 10, "Pay", D("-3.00"), "recibo numero "),
        (2, 11, "A", D("-1.00"), "Couta hasta x"),
        (2, 12, "Pay", D("1.00"), "Cobrado por lito"),
    ]
    assert all(r.amountoutstanding == 0 and r.notify_id is None for r in rows)
    staged_rows = {(r.socio, r.status) for r in imports.stage_import_rows(t).collect()}
    assert ("99", "no_member") in staged_rows and (" 10", "no_member") in staged_rows
    assert ("10", "not_positive") in staged_rows and ("10", "no_amount") in staged_rows
    assert ("10", "no_date") in staged_rows


def test_stage_rows_numbering_is_a_permutation(spark, sf0001):
    t = load_tables(spark, sf0001)
    rows = imports.stage_import_rows(t).select("row_no").collect()
    assert sorted(r.row_no for r in rows) == list(range(1, t.import_acountlines.count() + 1))


def test_report_balance_order_and_nulls(spark):
    t = tables(
        spark,
        borrowers=[member(1, card="10"), member(2, card="9"), member(3, card="A1"), member(4, card="9", category="NI"),
                   member(5, card="1", category="ES")],
        borrower_attributes=[(1, "cobrador", "Lito"), (2, "cobrador", "lito"), (3, "cobrador", "LITO x"),
                             (4, "cobrador", "Lito"), (4, "cobrador", "Lito"), (5, "cobrador", "Lito")],
        accountlines=[line(1, 1, "1234.50"), line(4, 1, "1.00")],
    )
    rows = reports.report_balance(t, "lito%").collect()
    assert [(r.cardnumber, r.deuda) for r in rows] == [("A1", None), ("9", None), ("9", "2.00"), ("10", "1,234.50")]


def test_account_state_zero_fee(spark):
    t = tables(
        spark,
        borrowers=[member(1, category="HO"), member(2)],
        borrower_attributes=[(1, "cobrador", "Lito"), (2, "cobrador", "lito ")],
        accountlines=[line(1, 1, "50.00", kind="A"), line(2, 1, "62.50", kind="A")],
    )
    rows = {r.cardnumber: r for r in reports.report_account_state(t, "Lito").collect()}
    assert rows["1"].coutas is None and rows["1"].Deuda == "50.00"
    assert rows["2"].coutas == 3


def test_monthly_report_ignores_renamed_and_form_payments(spark):
    t = tables(
        spark,
        borrowers=[member(1)],
        borrower_attributes=[(1, "cobrador", "Carlos")],
        accountlines=[
            line(1, 1, "-10.00", kind="pay", date=dt.date(2011, 6, 3), desc="Cobrado por carlos "),
            line(1, 2, "-20.00", kind="Pay", date=dt.date(2011, 6, 3), desc="Cobrado por Lito"),
            line(1, 3, "-30.00", kind="Pay", date=dt.date(2011, 6, 3), desc="Cobrado Couta societaria 5-2011 (Carlos)"),
        ],
    )
    rows = run_saved_report(t, MONTHLY_REPORT, cobrador="carlos", anio=2011, mes=6).collect()
    assert [(r.Monto, r.Cobrador) for r in rows] == [(D("10.00"), "Carlos")]


def test_resolve_members_matches_brute_force(spark, sf001):
    t = load_tables(spark, sf001)
    people = t.borrowers.select("borrowernumber", "cardnumber", "surname").collect()
    qs = sorted({p.cardnumber for p in people if p.cardnumber}) [:200]
    qs += sorted({(p.surname or "")[1:5] for p in people})[:200] + ["", "%", "ñ", "zz", "e"]
    frame = spark.createDataFrame([(q,) for q in qs], "q string")
    got = {r.q: r.borrowernumber for r in views.resolve_members(t, frame).collect()}
    want = {}
    for q in set(qs):
        cards = sorted(p.borrowernumber for p in people if p.cardnumber == q)
        names = sorted(p.borrowernumber for p in people if p.surname is not None and q.lower() in p.surname.lower())
        if cards:
            want[q] = cards[0]
        elif names:
            want[q] = names[0]
    assert got == want


def test_identical_staged_rows_number_in_pairs(spark):
    row = ("10", dt.date(2010, 5, 2), "x", "lito", D("5.00"))
    t = tables(spark, borrowers=[member(2, card="10")], import_acountlines=[row, row, row])
    rows = sorted(imports.import_payments(t).collect(), key=lambda r: r.accountno)
    assert [r.accounttype for r in rows] == ["A", "Pay"] * 3
    assert [r.accountno for r in rows] == list(range(1, 7))


def test_import_shuffles_staged_rows_once(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plan = io.StringIO()
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        with contextlib.redirect_stdout(plan):
            imports.import_payments(load_tables(spark, sf0001)).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert len([columns for columns in shuffled if "cobrador#" in columns]) == 1


def test_import_and_reject_in_one_pass(spark):
    day, amount = dt.date(2010, 5, 2), D("5.00")
    staged = [
        ("10", day, "x", "lito", amount),
        ("10 ", dt.date(2009, 5, 2), "x", "lito", amount),
        ("99", day, "x", "lito", amount),
        ("99", None, "x", "lito", amount),
        ("10", None, "x", "lito", amount),
        ("10", day, "x", "lito", None),
        (" ", day, "x", "lito", amount),
        (None, None, None, None, None),
    ]
    # Two members share a card: each gets all of its rows.
    t = tables(spark, borrowers=[member(1, card="10"), member(2, card="10")], accountlines=[line(2, 4, "1.00")],
               import_acountlines=staged)
    lines, rejected = imports.import_and_reject(t)
    assert sorted(lines.collect()) == sorted(imports.import_payments(t).collect())
    numbers = sorted((r.borrowernumber, r.accountno, r.date.year) for r in lines.collect())
    assert numbers == [(1, 1, 2009), (1, 2, 2009), (1, 3, 2010), (1, 4, 2010), (2, 5, 2009), (2, 6, 2009), (2, 7, 2010), (2, 8, 2010)]
    assert sorted(map(str, rejected.collect())) == sorted(map(str, imports.rejected_rows(t).collect()))
    assert rejected.count() == 8
