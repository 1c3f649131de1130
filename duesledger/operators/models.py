"""Learned scores: risk that an open dues fee stays unpaid, and members
likely to stop paying.

Features come from member-month aggregates of the ledger. One window per
member runs over its months with ledger rows and the periods asked for, and
sums up what lies before each period, so every feature uses only rows dated
before the example's period. No step pairs a member's examples with the
member's rows, and months without rows cost nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..plans.delta import row_mark
from ..session import cut_lineage, scratch_dir
from ..sources.tables import Tables, load_tables
from .common import KEY, collector_attributes

# A longer or unknown time since the last payment counts as this many months.
LONGEST_GAP_MONTHS = 120

# Known at a snapshot from the dates of ledger rows alone. What is open today
# would tell of payments made after it.
LAPSE_FEATURES = [
    "month_of_year",
    "prior_fees",
    "prior_pays",
    "prior_paid",
    "months_since_pay",
    "membership_months",
    "expired",
    "has_collector",
    "recent_fees",
    "recent_pays",
]

RISK_FEATURES = LAPSE_FEATURES + [
    "amount_f",
    "zero_amount",
    "period_index",
    "prior_open",
    "prior_open_share",
    "recent_open",
    "recent_open_share",
    "collector_unpaid",
    "category_unpaid",
]


def _month_add(year: int, month: int, n: int) -> dt.date:
    idx = year * 12 + month - 1 + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def _dated_lines(t: Tables) -> DataFrame:
    """Distinct ledger rows, with the columns the models use and a row mark that
    stands for the others."""
    return t.accountlines.select(
        *KEY, row_mark().alias("row"), "date", "accounttype", "amount", "amountoutstanding"
    ).distinct()


def member_history(t: Tables, asked: DataFrame) -> DataFrame:
    """For each (borrowernumber, period) of ``asked``: fee lines, fee lines still
    open, payments and money paid in the months before the period (``cum_``) and
    more than a year before it (``old_``), and the last month with a payment."""
    month = X.month_index("date")
    totals = {
        "fees": F.count(F.when(F.col("accounttype") == "fee", 1)),
        "open": F.count(F.when((F.col("accounttype") == "fee") & (F.col("amountoutstanding") > 0), 1)),
        "pays": F.count(F.when(F.col("accounttype") == "Pay", 1)),
        "paid": F.sum(F.when(F.col("accounttype") == "Pay", -F.col("amount"))).cast("double"),
    }
    monthly = (
        _dated_lines(t)
        .filter(F.col("date").isNotNull() & F.col("borrowernumber").isNotNull())
        .groupBy("borrowernumber", month.alias("__month"))
        .agg(*[total.alias(name) for name, total in totals.items()], X.month_start(F.min("date")).alias("month"))
    )
    periods = asked.select("borrowernumber", "period").distinct().withColumn("__month", X.month_index("period"))
    by_month = Window.partitionBy("borrowernumber").orderBy("__month")
    before = by_month.rangeBetween(Window.unboundedPreceding, -1)
    year_before = by_month.rangeBetween(Window.unboundedPreceding, -13)
    return (
        monthly.unionByName(periods, allowMissingColumns=True)
        .select(
            "borrowernumber",
            "period",
            *[F.sum(name).over(before).alias(f"cum_{name}") for name in totals],
            *[F.sum(name).over(year_before).alias(f"old_{name}") for name in ("fees", "open", "pays")],
            F.max(F.when(F.col("pays") > 0, F.col("month"))).over(before).alias("last_pay"),
        )
        .filter(F.col("period").isNotNull())
    )


def _member_static(t: Tables) -> DataFrame:
    """Member-level columns: enrolment, expiry, category and collector ('' when
    there is none)."""
    coll = collector_attributes(t).groupBy("borrowernumber").agg(F.min(X.name_key("cobrador")).alias("collector"))
    return t.borrowers.join(coll, "borrowernumber", "left").select(
        "borrowernumber",
        "dateenrolled",
        "dateexpiry",
        F.coalesce("categorycode", F.lit("")).alias("category"),
        F.coalesce("collector", F.lit("")).alias("collector"),
    )


def _unpaid_before(fees: DataFrame, examples: DataFrame, group: str) -> DataFrame:
    """Per group and period of the examples, the unpaid share of the group's
    fees known before that period (null without any)."""
    counts = fees.select(group, F.col("known_month").alias("period"), "n", "unpaid")
    asked = examples.select(group, "period", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("unpaid")).distinct()
    earlier = Window.partitionBy(group).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.unionByName(asked)
        .groupBy(group, "period")
        .agg(F.sum("n").alias("n"), F.sum("unpaid").alias("unpaid"))
        .select(
            group,
            "period",
            F.try_divide(F.sum("unpaid").over(earlier), F.sum("n").over(earlier)).alias(f"{group}_unpaid"),
        )
    )


def _features(t: Tables, examples: DataFrame) -> DataFrame:
    """Examples (borrowernumber, period, amount, ...) with feature columns, using
    history through the month before ``period`` (all of it, and the last twelve
    months as the difference of two running totals)."""
    groups = ["collector", "category"]
    static = _member_static(t)
    fees = (
        fee_examples(t)
        .join(static, "borrowernumber", "left")
        .fillna("", groups)
        .groupBy(*groups, "known_month")
        .agg(F.count("label").alias("n"), F.sum("label").alias("unpaid"))
    )
    known = examples.join(static, "borrowernumber", "left").fillna("", groups)
    j = known.join(member_history(t, examples), ["borrowernumber", "period"], "left")
    for group in groups:
        j = j.join(_unpaid_before(fees, known, group), [group, "period"], "left")
    pidx = X.month_index("period")
    recent_fees = F.coalesce("cum_fees", F.lit(0)) - F.coalesce("old_fees", F.lit(0))
    recent_open = F.coalesce("cum_open", F.lit(0)) - F.coalesce("old_open", F.lit(0))
    return j.select(
        *examples.columns,
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("amount_f"),
        pidx.cast("double").alias("period_index"),
        F.month("period").cast("double").alias("month_of_year"),
        F.coalesce("cum_fees", F.lit(0)).cast("double").alias("prior_fees"),
        F.coalesce("cum_open", F.lit(0)).cast("double").alias("prior_open"),
        (F.coalesce("cum_open", F.lit(0)) / F.greatest(F.coalesce("cum_fees", F.lit(0)), F.lit(1)))
        .cast("double")
        .alias("prior_open_share"),
        F.coalesce("cum_pays", F.lit(0)).cast("double").alias("prior_pays"),
        F.coalesce("cum_paid", F.lit(0.0)).cast("double").alias("prior_paid"),
        F.least((pidx - X.month_index("last_pay")).cast("double"), F.lit(float(LONGEST_GAP_MONTHS))).alias("months_since_pay"),
        F.coalesce((pidx - X.month_index("dateenrolled")).cast("double"), F.lit(0.0)).alias("membership_months"),
        F.coalesce((F.col("dateexpiry") < F.col("period")).cast("double"), F.lit(1.0)).alias("expired"),
        (F.col("collector") != "").cast("double").alias("has_collector"),
        recent_fees.cast("double").alias("recent_fees"),
        recent_open.cast("double").alias("recent_open"),
        (recent_open / F.greatest(recent_fees, F.lit(1))).cast("double").alias("recent_open_share"),
        (F.coalesce("cum_pays", F.lit(0)) - F.coalesce("old_pays", F.lit(0))).cast("double").alias("recent_pays"),
        F.coalesce(F.col("collector_unpaid"), F.lit(0.5)).alias("collector_unpaid"),
        F.coalesce(F.col("category_unpaid"), F.lit(0.5)).alias("category_unpaid"),
        F.coalesce((F.col("amount") == 0).cast("double"), F.lit(0.0)).alias("zero_amount"),
    )


def _pipeline(label: str, features: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="__raw", handleInvalid="keep"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="__features",
                labelCol=label,
                probabilityCol="__prob",
                rawPredictionCol="__rawpred",
                predictionCol="__pred",
                maxIter=100,
                regParam=0.2,
            ),
        ]
    )


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("__p1", vector_to_array("__prob")[1])


def _recalibrate(scored: DataFrame, label: str, iterations: int = 6) -> float:
    """Logit shift making the mean score equal the observed share on
    ``scored`` (a recent window of training examples): Newton steps, one
    small aggregate each."""
    logit = F.log(F.col("__p1") / (1 - F.col("__p1")))
    base = scored.select(
        F.when(F.col("__p1") <= 1e-9, -20.0).when(F.col("__p1") >= 1 - 1e-9, 20.0).otherwise(logit).alias("z"),
        F.col(label).cast("double").alias("y"),
    ).cache()
    target = base.agg(F.avg("y")).first()[0]
    delta = 0.0
    if target is None:
        base.unpersist()
        return delta
    for _ in range(iterations):
        p = 1 / (1 + F.exp(-(F.col("z") + F.lit(delta))))
        mean, slope = base.agg(F.avg(p), F.avg(p * (1 - p))).first()
        if mean is None or not slope:
            break
        step = (mean - target) / slope
        delta -= step
        if abs(step) < 1e-4:
            break
    base.unpersist()
    return delta


def _apply_shift(df: DataFrame, delta: float, name: str) -> DataFrame:
    p = F.col("__p1")
    z = F.log(p / (1 - p))
    clipped = F.when(p <= 1e-9, -20.0).when(p >= 1 - 1e-9, 20.0).otherwise(z)
    return df.withColumn(name, 1 / (1 + F.exp(-(clipped + F.lit(delta)))))


def fee_examples(t: Tables) -> DataFrame:
    """Distinct 'fee' ledger rows with a link row: member, key, period,
    amount, label (outstanding above 0) and known_month, the later of the
    period and the month of the row's date."""
    rows = _dated_lines(t).filter(F.col("accounttype") == "fee")
    return rows.join(t.accountlines_fees.select(*KEY, "year", "fees"), KEY, "inner").select(
        *KEY,
        X.period_start("year", "fees").alias("period"),
        F.greatest(X.period_start("year", "fees"), X.month_start("date")).alias("known_month"),
        "amount",
        F.coalesce(F.col("amountoutstanding") > 0, F.lit(False)).cast("double").alias("label"),
    ).filter(F.col("period").isNotNull())


def fee_payment_risk(
    t: Tables, cutoff: tuple[int, int] = (2011, 3), model_path: str | None = None
) -> DataFrame:
    """Probability that each dues fee of periods C-3 .. C is still unpaid.

    Trained on fee lines of periods before C-3 (label: outstanding above
    0), then recalibrated on the last six training months so the mean
    score follows the recent unpaid share. With ``model_path`` the fitted
    pipeline, its training window and the scores are saved there.
    """
    c = dt.date(cutoff[0], cutoff[1], 1)
    start = _month_add(cutoff[0], cutoff[1], -3)
    recent = _month_add(cutoff[0], cutoff[1], -9)
    examples = fee_examples(t)
    feats = cut_lineage(_features(t, examples))  # fitted, recalibrated and scored from one copy
    train = feats.filter(F.col("period") < F.lit(start))
    model = _pipeline("label", RISK_FEATURES).fit(train)
    delta = _recalibrate(_score(model, train.filter(F.col("period") >= F.lit(recent))), "label")
    target = feats.filter((F.col("period") >= F.lit(start)) & (F.col("period") <= F.lit(c)))
    scored = _apply_shift(_score(model, target), delta, "score").groupBy(*KEY).agg(F.avg("score").alias("score"))
    if model_path:
        # A new folder per model: existing content under model_path is never replaced.
        model.write().save(f"{model_path}/model")
        t.spark.createDataFrame(
            [(str(start), str(c), float(delta))], "train_before string, cutoff string, logit_shift double"
        ).write.mode("errorifexists").json(f"{model_path}/training")
        scored.write.mode("errorifexists").parquet(f"{model_path}/scores")
        return t.spark.read.parquet(f"{model_path}/scores")
    return scored


def fee_payment_risk_labels(t: Tables, cutoff: tuple[int, int] = (2011, 3)) -> DataFrame:
    """Labels of the scored fee lines, for evaluating the scores."""
    c = dt.date(cutoff[0], cutoff[1], 1)
    start = _month_add(cutoff[0], cutoff[1], -3)
    return (
        fee_examples(t)
        .filter((F.col("period") >= F.lit(start)) & (F.col("period") <= F.lit(c)))
        .groupBy(*KEY)
        .agg(F.max("label").alias("label"))
    )


def member_lapse_prediction(
    t: Tables, as_of: tuple[int, int] = (2011, 6), horizon: int = 6
) -> DataFrame:
    """Members likely to make no payment at all in the next ``horizon``
    months. Population: members who paid in the 12 months up to the
    snapshot month. Trained on the snapshot ``horizon`` months earlier
    (label: no payment in the following ``horizon`` months) and applied at
    ``as_of``."""
    now = dt.date(as_of[0], as_of[1], 1)
    past = _month_add(as_of[0], as_of[1], -horizon)
    pays = t.accountlines.filter((F.col("accounttype") == "Pay") & F.col("date").isNotNull()).select(
        "borrowernumber", X.month_start("date").alias("m")
    )

    def snapshot(month: dt.date) -> DataFrame:
        lo = _month_add(month.year, month.month, -11)
        active = pays.filter((F.col("m") >= F.lit(lo)) & (F.col("m") <= F.lit(month))).select("borrowernumber").distinct()
        after = _month_add(month.year, month.month, 1)
        return active.select(
            "borrowernumber", F.lit(after).alias("period"), F.lit(0).cast("decimal(18,2)").alias("amount")
        )

    # Both snapshots get their features in one go; fitting reads them several times.
    feats = cut_lineage(_features(t, snapshot(past).unionByName(snapshot(now))))
    after_past, after_now = (_month_add(m.year, m.month, 1) for m in (past, now))
    future_lo = _month_add(past.year, past.month, 1)
    future_hi = _month_add(past.year, past.month, horizon)
    paid_after = pays.filter((F.col("m") >= F.lit(future_lo)) & (F.col("m") <= F.lit(future_hi))).select(
        "borrowernumber"
    ).distinct().withColumn("__paid", F.lit(1))
    train = (
        feats.filter(F.col("period") == F.lit(after_past))
        .join(paid_after, "borrowernumber", "left")
        .withColumn("label", F.col("__paid").isNull().cast("double"))
    )
    model = _pipeline("label", LAPSE_FEATURES).fit(train)
    scored = _score(model, feats.filter(F.col("period") == F.lit(after_now)))
    return scored.select(
        "borrowernumber",
        F.col("__p1").alias("lapse_probability"),
        (F.col("__p1") >= 0.5).alias("predicted_lapse"),
        F.lit(now).alias("snapshot_month"),
    )


def run_fee_payment_risk(spark: SparkSession, path: str) -> DataFrame:
    return fee_payment_risk(load_tables(spark, path), model_path=scratch_dir(spark, "fee-risk"))


def run_member_lapse_prediction(spark: SparkSession, path: str) -> DataFrame:
    return member_lapse_prediction(load_tables(spark, path))
