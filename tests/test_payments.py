"""Payment posting: hand cases and equality with a sequential posting loop."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from duesledger.sources.tables import load_tables

from .builders import link, tables


def _fields(rows):
    return [(i + 1, form, field, value, coll) for i, (form, field, value, coll) in enumerate(rows)]


def _loop(fields, ledger, links):
    """Reference posting: fields in seq order, one at a time."""
    key_rows = defaultdict(set)
    for r in ledger:
        key_rows[(r.borrowernumber, r.accountno)].add(tuple(r))
    linked = {(r.borrowernumber, r.accountno) for r in links}
    balance = {}
    accepted = {}
    for f in sorted(fields, key=lambda r: r.seq):
        if not f.field.startswith("monto"):
            continue
        parts = f.field.split("_")
        if len(parts) < 3 or not re.fullmatch(r"[0-9]+", parts[1]) or not re.fullmatch(r"[0-9]+", parts[2]):
            continue
        b, a = int(parts[1]), int(parts[2])
        v = (f.value or "").strip()
        if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", v):
            continue
        amount = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if amount <= 0:
            continue
        rows = key_rows.get((b, a), set())
        if len(rows) != 1 or (b, a) not in linked:
            continue
        (row,) = rows
        if row[5] != "fee":
            continue
        before = balance.get((b, a), row[6])
        if before is None or before <= 0:
            continue
        balance[(b, a)] = before - amount
        accepted[f.seq] = (b, a, amount, before, before - amount)
    return accepted


def test_settle_credit_matches_walk(spark, sf001):
    from duesledger.operators.analytics import settle_credit_oldest_first

    t = load_tables(spark, sf001)
    ledger = {tuple(r) for r in t.accountlines.collect()}
    links = {(r.borrowernumber, r.accountno): (r.year, r.fees) for r in t.accountlines_fees.collect()}
    credit = defaultdict(Decimal)
    givers = defaultdict(set)
    opens = defaultdict(set)
    for r in ledger:
        b, a, kind, out = r[0], r[1], r[5], r[6]
        if kind != "fee" or out is None:
            continue
        if out < 0:
            credit[b] += -out
            givers[b].add((a, out))
        elif out > 0 and (b, a) in links:
            opens[b].add((links[(b, a)], a, out))
    want = {}
    for b, c in credit.items():
        left = c
        used = Decimal(0)
        for (_, a, out) in sorted(opens[b]):
            applied = min(out, left)
            if applied > 0:
                want[(b, a, applied, out - applied)] = want.get((b, a, applied, out - applied), 0) + 1
                left -= applied
                used += applied
        for a, out in sorted(givers[b]):
            share = min(-out, used)
            used -= share
            want[(b, a, -share, out + share)] = want.get((b, a, -share, out + share), 0) + 1
    got = {}
    for r in settle_credit_oldest_first(t).collect():
        k = (r.borrowernumber, r.accountno, r.applied, r.new_outstanding)
        got[k] = got.get(k, 0) + 1
    assert got == want
    sums = defaultdict(Decimal)
    for (b, _, applied, _), n in got.items():
        sums[b] += applied * n
    assert all(v == 0 for v in sums.values())
