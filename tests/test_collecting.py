"""Collection figures against plain loops over months and rows. Rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from duesledger.operators import collecting

from .builders import D, line, link, member, tables
from .compare import duck_rows, same_bag, spark_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "run, sql",
    [
        (collecting.run_collection_efficiency, collecting.COLLECTION_EFFICIENCY_SQL),
        (collecting.run_fees_covered_by_imports, collecting.FEES_COVERED_BY_IMPORTS_SQL),
    ],
)
def test_equals_sql(spark, data_dir, name, run, sql):
    folder = os.path.join(data_dir, name)
    same, difference = same_bag(spark_rows(run(spark, folder)), duck_rows(folder, sql))
    assert same, difference


def test_efficiency_equals_a_loop_over_months(spark):
    rng = random.Random(4)
    lines, links = [], []
    for b in range(1, 9):
        for n in range(12):
            month, kind = rng.randint(1, 6), "fee" if n < 4 else "Pay"
            date = rng.choice([None, dt.date(2010, 12, 5), *(dt.date(2011, m, 9) for m in range(1, 8))])
            amount = 25 if kind == "fee" else rng.choice([-5, -20, -40, 3])
            lines.append(line(b, n, amount, kind, rng.choice([0, 7, -5, 25]) if kind == "fee" else 0, date))
            links.append(link(b, n, 2011, month, rng.choice(["Ana", "ana  ", "Luz", None])))
    attributes = [(b, "cobrador", name) for b in range(1, 9) for name in (["Ana"], ["LUZ ", "Ana"], [""])[b % 3]]
    t = tables(spark, accountlines=lines, accountlines_fees=links, borrower_attributes=attributes)

    want = defaultdict(lambda: [0, 0])
    names = {b: {a.strip().lower() for c, _, a in attributes if c == b} - {""} for b in range(1, 9)}
    for month in range(1, 7):
        for b in range(1, 9):
            for period in range(1, month + 1):
                here = [(x, k) for x, k in zip(lines, links) if x[0] == b and k[3] == period]
                fees = [x for x, _ in here if x[5] == "fee"]
                pays = [(x, (k[4] or "").strip().lower()) for x, k in here if x[5] == "Pay" and x[2]]
                if fees:
                    known = sum(x[6] for x in fees) + sum(-x[3] for x, _ in pays if x[2] >= dt.date(2011, month, 1))
                    amount = max(min(known, sum(x[3] for x in fees)), 0)
                    for name in names[b]:
                        own = sum(-x[3] for x, n in pays if n == name and (x[2].year, x[2].month) == (2011, month))
                        want[name, month][0] += amount
                        want[name, month][1] += max(min(own, amount), 0)
    got = collecting.collection_efficiency(t, (2011, 1), (2011, 6)).collect()
    assert {(r.collector, r.month): [r.open, r.settled] for r in got} == {k: v for k, v in want.items() if v[0] > 0}
    assert all(r.share == float(r.settled) / float(r.open) for r in got)


def test_covered_fees_of_a_member_with_very_many_staged_rows(spark):
    months = ["2011-03-99", " 3/2011 ", "04/2011", "13/2011", "2011-00-01", None, "5-2011"]
    staged = [("c1 ", dt.date(2011, 1, 1), months[i % 7], "Ana", D("5.00")) for i in range(7000)]
    staged += [("C1", None, "9/2011", "", D("5.00")), ("C1", dt.date(2011, 1, 1), "9/2011", "", D("0.00")), ("", dt.date(2011, 1, 1), "9/2011", "", D("5.00"))]
    t = tables(
        spark,
        borrowers=[member(1, "C1"), member(2, "c1"), member(3, "")],
        accountlines=[line(b, n, 25) for b in (1, 2, 3) for n in range(1, 7)] + [line(1, 3, 25)],
        accountlines_fees=[link(b, n, 2011, n) for b in (1, 2, 3) for n in range(1, 7)],
        import_acountlines=staged,
    )
    got = sorted((r.borrowernumber, r.fees, r.staged_rows, r.paid_until) for r in collecting.fees_covered_by_imports(t).collect())
    last = dt.date(2011, 4, 1)
    assert got == [(b, n, 1000 if n == 4 else 3000, last) for b in (1, 2) for n in range(1, 5)]
