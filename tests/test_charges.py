"""Fee generation, catch-up, debt migration, re-enrolment and advance fees."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from duesledger.operators import charges, views
from duesledger.plans.delta import apply_delta
from duesledger.sources.tables import load_tables

from .builders import line, link, member, tables

P = dict(year=1999, month=6, as_of=dt.date(2000, 6, 15))


def _attrs(*pairs):
    return [(b, "ult_pago", v) for b, v in pairs]


def test_eligibility_cases(spark):
    t = tables(
        spark,
        borrowers=[
            member(1),
            member(2),
            member(3),
            member(4),
            member(5),
            member(6, expiry=dt.date(2000, 6, 15)),
            member(7, enrolled=dt.date(1999, 6, 2)),
            member(8, category="HO"),
            member(9, category="ZZ"),
        ],
        borrower_attributes=_attrs(
            (1, "06-1999"), (2, "05-1999"), (3, "5-1999"), (4, "xx"), (5, "05-1999"),
            (6, "01-1999"), (7, "01-1999"), (8, "01-1999"), (9, "01-1999"),
        )
        + [(3, "ULT_PAGO", " 13-1998")],
        accountlines_fees=[link(5, 7, 1999, 6, "lito")],
    )
    got = sorted(r.borrowernumber for r in charges.eligible_for_period(t, **P).collect())
    assert got == [2, 3]
    legacy = sorted(r.borrowernumber for r in views.legacy_eligible(t, 1999, 6).collect())
    assert 7 in legacy


def test_generate_then_rerun_yields_nothing(spark, sf001):
    t = load_tables(spark, sf001)
    delta = charges.generate_period_fees_delta(t)
    ledger, links = apply_delta(t.accountlines, t.accountlines_fees, delta)
    first = charges.generate_period_fees(t)
    assert first.count() > 0
    assert first.select("borrowernumber").distinct().count() == first.count()
    again = charges.generate_period_fees(t.replace(accountlines=ledger, accountlines_fees=links))
    assert again.count() == 0


def test_catch_up_equals_month_by_month(spark, sf001):
    t = load_tables(spark, sf001)
    got = charges.catch_up_fees(t, (2011, 1), (2011, 6)).collect()
    want = []
    for m in range(1, 7):
        want += charges.generate_period_fees(t, 2011, m).drop("accountno").collect()
    strip = sorted((r.borrowernumber, r.date, r.amount, r.description, r.year, r.fees) for r in got)
    assert strip == sorted(tuple(r) for r in want)
    per = {}
    for r in sorted(got, key=lambda r: (r.borrowernumber, r.year, r.fees)):
        per.setdefault(r.borrowernumber, []).append(r.accountno)
    for nums in per.values():
        assert nums == list(range(nums[0], nums[0] + len(nums)))


def test_catch_up_sequential_publish(spark, sf0001):
    """Running generation month by month on the growing ledger gives the
    same rows, account numbers included."""
    t = load_tables(spark, sf0001)
    got = sorted(tuple(r) for r in charges.catch_up_fees(t, (2011, 3), (2011, 6)).collect())
    cur = t
    seq = []
    for m in range(3, 7):
        rows = charges.generate_period_fees(cur, 2011, m)
        seq += [tuple(r) for r in rows.collect()]
        delta = charges.generate_period_fees_delta(cur, 2011, m)
        ledger, links = apply_delta(cur.accountlines, cur.accountlines_fees, delta)
        cur = cur.replace(accountlines=ledger, accountlines_fees=links)
    assert got == sorted(seq)


@pytest.mark.parametrize(
    "paid,expected",
    [
        ("03-2011", [("Deuda Migrada 4-2011", 1), ("Deuda Migrada 5-2011", 2), ("Deuda Migrada 6-2011", 3)]),
        ("05-2011", [("Deuda Migrada 6-2011", 1)]),
        ("06-2011", []),
        ("07-2011", [("Couta Migrada 6-2011", 1), ("Pago Migrado 6-2011", 2)]),
        (
            "09-2011",
            [
                ("Couta Migrada 8-2011", 1),
                ("Pago Migrado 8-2011", 2),
                ("Couta Migrada 7-2011", 3),
                ("Pago Migrado 7-2011", 4),
                ("Couta Migrada 6-2011", 5),
                ("Pago Migrado 6-2011", 6),
            ],
        ),
        ("10-2009", []),
    ],
)
def test_migration_months(spark, paid, expected):
    t = tables(
        spark,
        borrowers=[member(1, category="AD")],
        borrower_attributes=_attrs((1, paid)),
        accountlines=[],
    )
    rows = sorted(charges.migrate_debt(t, dt.date(2011, 6, 15)).collect(), key=lambda r: r.accountno)
    assert [(r.description, r.accountno) for r in rows] == expected
    for r in rows:
        assert r.date == dt.date(2011, 6, 15)
        if r.accounttype == "Pay":
            assert r.amount == Decimal("-25.00") and r.amountoutstanding == 0
        elif r.description.startswith("Deuda"):
            assert r.amountoutstanding == Decimal("25.00")
        else:
            assert r.amountoutstanding == 0


def test_migration_nineteen_months_and_limit(spark):
    t = tables(
        spark,
        borrowers=[member(1, category="AD")],
        borrower_attributes=_attrs((1, "11-2009"), (1, "08-2061")),
    )
    months = {r.attribute: r.months for r in charges.debt_migration_months(t, dt.date(2011, 6, 15)).collect()}
    assert months == {"11-2009": 19, "08-2061": -602}
    with pytest.raises(ValueError):
        charges.migrate_debt(t, dt.date(2011, 6, 15))


def test_reenrol_writes_off_and_charges(spark):
    t = tables(
        spark,
        accountlines=[line(1, 1, "25.00", desc="Couta societaria 1-2011"), line(1, 2, "5.00", kind="A"),
                      line(1, 3, "5.00", kind="A", out="0.00"), line(2, 1, "9.00")],
        accountlines_fees=[link(1, 1, 2011, 1), link(1, 4, 2011, 2, "x")],
    )
    members = spark.createDataFrame([(1,), (1,)], "borrowernumber long")
    rows = charges.reenrol_members(t, members, dt.date(2012, 1, 20)).collect()
    wo = sorted((r.accountno, r.description, r.amountoutstanding) for r in rows if r.kind == "write_off")
    assert wo == [
        (1, "Couta societaria 1-2011 - Deuda dada de baja por reinscripcion", Decimal("0.00")),
        (2, "line 2 - Deuda dada de baja por reinscripcion", Decimal("0.00")),
    ]
    (fee,) = [r for r in rows if r.kind == "fee"]
    assert (fee.accountno, fee.date, fee.amount, fee.description) == (
        5, dt.date(2012, 1, 1), Decimal("40.50"), "Reinscripcion y Couta societaria 1-2012")


def test_advance_fee_next_period(spark):
    t = tables(
        spark,
        borrowers=[member(1), member(2), member(3)],
        borrower_attributes=_attrs((2, "03-2000"), (3, "13-2009")),
        accountlines=[line(1, 4, "25.00")],
        accountlines_fees=[link(1, 4, 1999, 12)],
    )
    members = spark.createDataFrame([(1,), (2,), (3,)], "borrowernumber long")
    rows = {r.borrowernumber: r for r in charges.advance_fee(t, members).collect()}
    assert sorted(rows) == [1, 2]
    assert (rows[1].year, rows[1].fees, rows[1].accountno, rows[1].description) == (2000, 1, 5, "Couta societaria 1-2000")
    assert (rows[2].year, rows[2].fees, rows[2].accountno, rows[2].amount) == (2000, 3, 1, Decimal("25.00"))


def test_allocate_and_create_charges(spark):
    t = tables(
        spark,
        accountlines=[line(1, 3, "1.00")],
        accountlines_fees=[link(1, 7, 2011, 1)],
    )
    batch = spark.createDataFrame([(10, 1, 2), (11, 1, 1), (12, 2, 5)], "row_id long, borrowernumber long, ord long")
    got = {r.row_id: r.accountno for r in charges.allocate_accountno(t, batch).collect()}
    assert got == {11: 8, 10: 9, 12: 1}
    req = spark.createDataFrame(
        [(1, 1, "x", Decimal("5.00"), 2011, 13, None, None), (2, 1, "y", None, 2011, 2, None, None),
         (3, 1, "z", Decimal("5.00"), 2011, 2, None, None)],
        "req_id long, borrowernumber long, description string, amount decimal(18,2), year int, month int, collector string, receipt_number int",
    )
    (row,) = charges.create_charges(t, req).collect()
    assert (row.req_id, row.accountno, row.date, row.collector, row.receipt_number) == (3, 8, dt.date(2011, 2, 1), "", 0)


def test_delete_period_keeps_payments(spark):
    t = tables(
        spark,
        accountlines=[line(1, 1, "25.00", out="10.00"), line(1, 2, "-15.00", kind="Pay", out="0"),
                      line(1, 3, "25.00", out="0.00"), line(1, 1, "25.00", out="10.00")],
        accountlines_fees=[link(1, 1, 2011, 6), link(1, 2, 2011, 6), link(1, 3, 2011, 6)],
    )
    rows = charges.delete_period_fees(t, "6_2011").collect()
    assert [(r.accountno, r.ledger_rows) for r in rows] == [(1, 2)]
    remaining = charges.delete_lines(t, spark.createDataFrame([(1, 1)], "borrowernumber long, accountno int"))
    assert sorted(r.accountno for r in remaining.collect()) == [2, 3]
    assert remaining.count() + 2 == t.accountlines.count()


def test_rename_collector(spark):
    t = tables(
        spark,
        borrower_attributes=[(1, "cobrador", "Lito "), (2, "COBRADOR", "lito"), (3, "cobrador", "Pepe"), (4, "dni", "lito")],
        authorised_values=[(1, "Cobrador", "lito", "Lito zona"), (2, "LOC", "lito", "x")],
    )
    renames = spark.createDataFrame([("LITO", "Carlos")], "old string, new string")
    got = sorted(tuple(r) for r in charges.rename_collector(t, renames).collect())
    assert got == [(1, "cobrador", "Carlos"), (2, "COBRADOR", "Carlos"), (3, "cobrador", "Pepe"), (4, "dni", "lito")]
    av = sorted(tuple(r) for r in charges.rename_authorised_values(t, renames).collect())
    assert av == [(1, "Cobrador", "Carlos", "Carlos"), (2, "LOC", "lito", "x")]


def test_repeated_attribute_rows_migrate_in_order(spark):
    t = tables(spark, borrowers=[member(1, category="AD")], borrower_attributes=_attrs((1, "04-2011"), (1, "04-2011")))
    rows = sorted(charges.migrate_debt(t, dt.date(2011, 6, 15)).collect(), key=lambda r: r.accountno)
    assert [r.fees for r in rows] == [5, 6, 5, 6]


def test_legacy_variants(spark):
    t = tables(
        spark,
        borrowers=[member(1, category="ES")],
        borrower_attributes=_attrs((1, "01-2011")),
        accountlines=[line(1, 1, "1234.50", desc="Couta societaria 1-2011"), line(1, 2, "10.00")],
        accountlines_fees=[link(1, 1, 2011, 1), link(1, 2, 2011, 2)],
    )
    (exact,) = charges.generate_period_fees(t, 2011, 6, dt.date(2011, 6, 15)).collect()
    (old,) = charges.generate_period_fees(t, 2011, 6, dt.date(2011, 6, 15), legacy=True).collect()
    assert (exact.amount, old.amount) == (Decimal("15.90"), Decimal("15.00"))
    members = spark.createDataFrame([(1,)], "borrowernumber long")
    (fee,) = [r for r in charges.reenrol_members(t, members, dt.date(2012, 1, 5), legacy=True).collect() if r.kind == "fee"]
    assert (fee.date, fee.description, fee.amount) == (None, "Reinscripcion y Couta societaria 0-2012", Decimal("40.00"))
    t2 = t.replace(borrower_attributes=spark.createDataFrame([(1, "cobrador", "lito")], "borrowernumber long, code string, attribute string"))
    (row,) = views.collector_worklist(t2, "lito").collect()
    (old_row,) = views.collector_worklist(t2, "lito", legacy=True).collect()
    assert (row.total, old_row.total) == (Decimal("1244.50"), Decimal("11.00"))
