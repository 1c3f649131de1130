"""Small hand-built tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from duesledger.sources.schemas import TABLE_SCHEMAS
from duesledger.sources.tables import Tables

D = Decimal
TS = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)

CATEGORIES = [
    ("AD", "Adulto", D("25.00"), "A"),
    ("NI", "Menor", D("10.50"), "C"),
    ("ES", "Estudiante", D("15.90"), "A"),
    ("HO", "Honorario", D("0.00"), "A"),
]
SETTINGS = [
    ("ReceiptNumber", "100"),
    ("DefaultFeeValue", "25"),
    ("ReenrolmentValue", "40.50"),
    ("ReceiptHeader", "Recibo"),
    ("ReceiptFooter", "Gracias"),
]


def member(n, card=None, surname="Perez", category="AD", enrolled=dt.date(1995, 1, 1), expiry=dt.date(2012, 1, 1),
           branch="CEN", first="Ana"):
    return (n, card if card is not None else str(n), surname, first, f"Calle {n}", None, "Ciudad", None, None,
            None, None, branch, category, enrolled, expiry)


def line(b, acc, amount, kind="fee", out=None, date=dt.date(2011, 1, 1), desc=None, ts=TS):
    amount = D(str(amount)) if amount is not None else None
    out = amount if out is None else D(str(out))
    return (b, acc, date, amount, desc or f"line {acc}", kind, out, 1, 0, ts)


def link(b, acc, year, month, collector="", receipt=0):
    return (b, acc, year, month, collector, receipt)


def tables(spark, **rows) -> Tables:
    """Tables from row lists; missing ones are empty (dimensions get defaults)."""
    rows.setdefault("categories", CATEGORIES)
    rows.setdefault("fee_settings", SETTINGS)
    rows.setdefault("branches", [("CEN", "Sede Central")])
    frames = {}
    for name, schema in TABLE_SCHEMAS.items():
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    return Tables.of(spark, **frames)
