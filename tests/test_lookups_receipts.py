"""Brute-force checks of form decoding, line lookup, counter receipts and the
re-enrolment preview, and held-out accuracy of the lapse prediction."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from duesledger.operators import charges, models, views
from duesledger.sources.tables import load_tables


def _decode(field, value):
    parts = field.split("_")

    def num(i, limit):
        if len(parts) > i and re.fullmatch(r"[0-9]+", parts[i]) and int(parts[i]) <= limit:
            return int(parts[i])
        return None

    b, a = num(1, 2**63 - 1), num(2, 2**31 - 1)
    v = (value or "").strip(" ")
    amount = None
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", v):
        amount = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if amount >= Decimal("1e16"):
            amount = None
    return b, a, amount


def test_fee_line_lookup_brute_force(spark, sf001):
    t = load_tables(spark, sf001)
    ledger = t.accountlines.collect()
    links = {(r.borrowernumber, r.accountno): r for r in t.accountlines_fees.collect()}
    keys = sorted({(r.borrowernumber, r.accountno) for r in ledger})[::7] + [(1, 1), (10**12, 3)]
    frame = spark.createDataFrame(keys + keys[:5], "borrowernumber long, accountno int")
    want = defaultdict(int)
    wanted = set(keys)
    for r in ledger:
        k = (r.borrowernumber, r.accountno)
        if k in wanted and k in links:
            f = links[k]
            want[(*k, r.description, r.accounttype, r.amount, r.amountoutstanding, f.year, f.fees, f.receipt_number)] += 1
    got = defaultdict(int)
    for r in views.fee_line_lookup(t, frame).collect():
        got[tuple(r)] += 1
    assert got == want and len(want) > 100


def test_reenrol_preview_brute_force(spark, sf001):
    t = load_tables(spark, sf001)
    members = t.borrowers.select("borrowernumber")
    got = sorted(tuple(r) for r in charges.reenrol_preview(t, members).collect())
    known = {r.borrowernumber for r in members.collect()}
    want = sorted(
        (r.borrowernumber, r.accountno, r.amountoutstanding, r.description)
        for r in t.accountlines.collect()
        if r.borrowernumber in known and r.amountoutstanding is not None and r.amountoutstanding > 0
    )
    assert got == want


def test_lapse_prediction_held_out(spark, data_dir):
    """Trained on the snapshot a year back and applied six months back; the
    following six months (in the data) are the held-out outcome."""
    t = load_tables(spark, f"{data_dir}/sf0.1")
    scored = models.member_lapse_prediction(t, as_of=(2010, 12))
    pays = t.accountlines.filter((F.col("accounttype") == "Pay") & (F.col("date") >= "2011-01-01")
                                 & (F.col("date") < "2011-07-01")).select("borrowernumber").distinct()
    labelled = scored.join(pays.withColumn("paid", F.lit(1)), "borrowernumber", "left").withColumn(
        "label", F.col("paid").isNull().cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.6
