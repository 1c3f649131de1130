"""Approximate quantiles and distinct counts against exact values, and the
quality bar of the fee risk scores."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from duesledger.functions import exprs as X
from duesledger.operators import analytics, imports, models
from duesledger.sources.tables import load_tables


def _within_rank(values, got, q, tol=0.01):
    v = np.sort(np.asarray(values, dtype=float))
    lo = np.quantile(v, max(q - tol, 0.0), method="inverted_cdf")
    hi = np.quantile(v, min(q + tol, 1.0), method="inverted_cdf")
    return lo - 1e-9 <= float(got) <= hi + 1e-9


def test_import_amount_quantiles(spark, sf001):
    t = load_tables(spark, sf001)
    rows = t.import_acountlines.filter(F.col("monto") > 0).select(
        X.collector_group("cobrador").alias("c"), F.col("monto").cast("double").alias("m")).collect()
    by = defaultdict(list)
    for r in rows:
        by[r.c].append(r.m)
    for r in imports.import_amount_quantiles(t).collect():
        assert r.rows == len(by[r.collector])
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            assert _within_rank(by[r.collector], got, q)


def test_payment_lag_quantiles(spark, sf001):
    t = load_tables(spark, sf001)
    lags = (
        t.accountlines.filter(F.col("accounttype") == "Pay")
        .join(t.accountlines_fees, ["borrowernumber", "accountno"])
        .select("year", F.datediff("date", X.period_start("year", "fees")).alias("lag"))
        .collect()
    )
    by = defaultdict(list)
    for r in lags:
        by[r.year].append(r.lag)
    for r in analytics.payment_lag_quantiles(t).collect():
        assert r.payments == len(by[r.year])
        assert _within_rank(by[r.year], r.p50, 0.5) and _within_rank(by[r.year], r.p90, 0.9)


def test_approx_distinct_payers_within_five_percent(spark, sf001):
    t = load_tables(spark, sf001)
    exact = analytics.approx_distinct_payers(t, rsd=0.01).alias("a")
    ledger = t.accountlines.filter((F.col("accounttype") == "Pay") & F.col("date").isNotNull()).select(
        "borrowernumber", F.year("date").alias("year"), F.month("date").alias("month"))
    staged = imports.match_members(t, t.import_acountlines).filter(
        F.col("borrowernumber").isNotNull() & F.col("fechaPago").isNotNull()).select(
        "borrowernumber", F.year("fechaPago").alias("year"), F.month("fechaPago").alias("month"))
    truth = ledger.unionByName(staged).groupBy("year", "month").agg(F.countDistinct("borrowernumber").alias("n"))
    joined = exact.join(truth, ["year", "month"], "full").collect()
    assert joined and all(r.n is not None and r.payers is not None for r in joined)
    assert all(abs(r.payers - r.n) <= 0.05 * r.n for r in joined)


def test_fee_risk_quality(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.1")
    scores = models.fee_payment_risk(t)
    labels = models.fee_payment_risk_labels(t)
    joined = scores.join(labels, ["borrowernumber", "accountno"]).cache()
    assert joined.count() == labels.count() == scores.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    mean_score, share = joined.agg(F.avg("score"), F.avg("label")).first()
    assert auc >= 0.60
    assert abs(mean_score - share) <= 0.05
    assert joined.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_lapse_prediction_shape(spark, sf001):
    t = load_tables(spark, sf001)
    rows = models.member_lapse_prediction(t).collect()
    assert rows and all(0.0 <= r.lapse_probability <= 1.0 for r in rows)
    assert len({r.borrowernumber for r in rows}) == len(rows)


def test_fee_risk_saves_model_and_window(spark, sf0001, scratch):
    import os

    from pyspark.ml import PipelineModel

    t = load_tables(spark, sf0001)
    path = os.path.join(scratch, "risk")
    scores = models.fee_payment_risk(t, model_path=path)
    assert scores.count() > 0
    assert PipelineModel.load(os.path.join(path, "model")) is not None
    (row,) = spark.read.json(os.path.join(path, "training")).collect()
    assert (row.train_before, row.cutoff) == ("2010-12-01", "2011-03-01")
