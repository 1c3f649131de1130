"""Dues analytics: forecasts, rankings, balances over time, arrears, rates,
quantiles and distinct counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..plans.delta import LedgerDelta, row_mark
from ..sources.schemas import LEDGER_COLUMNS, MONEY, TOTAL
from ..sources.tables import Tables, load_tables
from .charges import ELIGIBLE_FOR_PERIOD_SQL, eligible_for_period
from .common import KEY, collector_attributes, fee_lines, open_fees
from .imports import match_members
from .numbering import sum_before
from .views import DEFAULT_AS_OF, DEFAULT_COLLECTOR, DEFAULT_MONTH, DEFAULT_YEAR

# Salt buckets for per-group top-k: a hot group is ranked in this many
# independent slices first, so no task sees more than its slice.
TOPK_SALT = 32


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), with
    their 1-based rank. Two rounds: top-k per (group, salt) slice, then top-k
    per group over at most TOPK_SALT * k candidates."""
    salted = df.withColumn("__salt", F.abs(F.xxhash64(*df.columns)) % TOPK_SALT)
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    cands = salted.withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (
        cands.withColumn(rank_name, F.row_number().over(w2).cast("int"))
        .filter(F.col(rank_name) <= k)
        .drop("__salt", "__r")
    )


def revenue_forecast_period(
    t: Tables, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """What generating (year, month) would charge, per branch and category."""
    return (
        eligible_for_period(t, year, month, as_of)
        .join(t.borrowers.select("borrowernumber", "branchcode", "categorycode"), "borrowernumber", "inner")
        .groupBy("branchcode", "categorycode")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("enrolmentfee").cast(TOTAL).alias("expected"))
    )


def top_debtors(t: Tables, k: int = 10) -> DataFrame:
    """Per collector value, the k members owing most on open dues fees."""
    owed = open_fees(t).groupBy("borrowernumber").agg(F.sum("amountoutstanding").cast(TOTAL).alias("owed"))
    pairs = collector_attributes(t).filter(F.col("cobrador").isNotNull()).distinct()
    ranked = top_k_per_group(
        pairs.join(owed.filter(F.col("owed") > 0), "borrowernumber", "inner"),
        ["cobrador"],
        [F.col("owed").desc(), F.col("borrowernumber").asc()],
        k,
    )
    return ranked.select("cobrador", "rank", "borrowernumber", "owed")


def top_collectors_by_month(t: Tables, k: int = 5) -> DataFrame:
    """Each month's k collectors taking in most through form-posted payments."""
    links = t.accountlines_fees.filter(
        F.col("collector").isNotNull() & (F.col("collector") != "")
    ).select(*KEY, "collector")
    pays = t.accountlines.filter(F.col("accounttype") == "Pay").select(*KEY, "date", "amount")
    per = (
        pays.join(links, KEY, "inner")
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "collector")
        .agg(F.sum(-F.col("amount")).cast(TOTAL).alias("collected"), F.count(F.lit(1)).alias("payments"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("collected").desc(), F.col("collector").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("year", "month", "rank", "collector", "collected", "payments")
    )


def member_monthly_balance(t: Tables, last: tuple[int, int] = (2011, 6)) -> DataFrame:
    """Month-end balance of every member from their first ledger month to
    ``last``: charges and payments of the month and the running balance.

    Lines are first summed per (member, month); the month spine and the
    running sum work on those sums, one row per member-month.
    """
    last_month = dt.date(last[0], last[1], 1)
    dated = t.accountlines.filter(F.col("date").isNotNull())
    monthly = dated.groupBy("borrowernumber", X.month_start("date").alias("month")).agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("__c"),
        F.sum(F.when(F.col("amount") < 0, -F.col("amount"))).alias("__p"),
        F.sum("amount").alias("__net"),
    )
    firsts = monthly.groupBy("borrowernumber").agg(F.min("month").alias("__first"))
    spine = firsts.select(
        "borrowernumber",
        F.explode(
            F.when(
                F.col("__first") <= F.lit(last_month),
                F.sequence(F.col("__first"), F.lit(last_month), F.expr("interval 1 month")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("month"),
    )
    # Lines dated before the spine cannot exist (the spine starts at the
    # first month), so the running sum over the spine is the balance.
    w = Window.partitionBy("borrowernumber").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(TOTAL)
    return (
        spine.join(monthly, ["borrowernumber", "month"], "left")
        .select(
            "borrowernumber",
            "month",
            F.coalesce(F.col("__c").cast(TOTAL), zero).alias("charged"),
            F.coalesce(F.col("__p").cast(TOTAL), zero).alias("paid"),
            F.sum(F.coalesce(F.col("__net"), zero)).over(w).cast(TOTAL).alias("balance"),
        )
    )


def settle_credit_oldest_first(t: Tables) -> DataFrame:
    """Move the credit of over-paid fees onto the member's open fees, oldest
    period first; returns the changed fees with applied amount and new
    outstanding (per member the applied amounts sum to 0)."""
    return _settled(t).drop("row")


def settle_credit_delta(t: Tables) -> LedgerDelta:
    """The new outstanding of each fee that gave up or took credit."""
    changed = _settled(t).filter(F.col("applied") != 0)
    return LedgerDelta(
        row_updates=changed.select(
            *KEY, "row", F.col("new_outstanding").alias("amountoutstanding"), F.lit(None).cast("string").alias("description")
        )
    )


def _settled(t: Tables) -> DataFrame:
    """As :func:`settle_credit_oldest_first`, with the mark of each ledger row."""
    fee_rows = t.accountlines.filter(F.col("accounttype") == "fee").select(*LEDGER_COLUMNS).distinct().withColumn(
        "row", row_mark()
    )
    credits = fee_rows.filter(F.col("amountoutstanding") < 0).select(*KEY, "row", "amountoutstanding")
    credit = credits.groupBy("borrowernumber").agg((-F.sum("amountoutstanding")).alias("__credit"))
    opens = (
        fee_rows.filter(F.col("amountoutstanding") > 0)
        .join(t.accountlines_fees.select(*KEY, "year", "fees"), KEY, "inner")
        .select(*KEY, "row", "year", "fees", "amountoutstanding")
        .join(credit, "borrowernumber", "inner")
    )
    # Per-member walks as running sums in parts (a year, a range of numbers), so a
    # member with very many fees is split across tasks.
    open_order = [F.col(c).asc() for c in ("fees", "accountno", "amountoutstanding", "row")]
    give_order = [F.col("accountno").asc(), F.col("amountoutstanding").desc(), F.col("row").asc()]
    walked = sum_before(opens, ["borrowernumber"], "year", open_order, F.col("amountoutstanding"), "__before_sum")
    applied = F.least(
        F.col("amountoutstanding"), F.greatest(F.col("__credit") - F.col("__before_sum"), F.lit(0))
    )
    taken = walked.withColumn("applied", applied.cast(MONEY)).filter(F.col("applied") > 0)
    used = taken.groupBy("borrowernumber").agg(F.sum("applied").alias("__used"))
    givers = credits.join(used, "borrowernumber", "left").withColumn(
        "__used", F.coalesce(F.col("__used"), F.lit(0))
    ).withColumn("__credit_row", -F.col("amountoutstanding"))
    givers = givers.withColumn("__part", F.floor(F.col("accountno") / 10_000))
    given = sum_before(givers, ["borrowernumber"], "__part", give_order, F.col("__credit_row"), "__given_before")
    share = F.least(-F.col("amountoutstanding"), F.greatest(F.col("__used") - F.col("__given_before"), F.lit(0)))
    gave = given.withColumn("__share", share.cast(MONEY))
    return taken.select(
        *KEY,
        "row",
        "applied",
        (F.col("amountoutstanding") - F.col("applied")).cast(MONEY).alias("new_outstanding"),
    ).unionByName(
        gave.select(
            *KEY,
            "row",
            (-F.col("__share")).cast(MONEY).alias("applied"),
            (F.col("amountoutstanding") + F.col("__share")).cast(MONEY).alias("new_outstanding"),
        )
    )


def payment_lag_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days from a fee period's
    start to its form-posted payment, per link year."""
    pays = t.accountlines.filter(F.col("accounttype") == "Pay").select(*KEY, "date")
    lags = pays.join(t.accountlines_fees.select(*KEY, "year", "fees"), KEY, "inner").select(
        "year", F.datediff(F.col("date"), X.period_start("year", "fees")).alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return lags.groupBy("year").agg(F.count(F.lit(1)).alias("payments"), q.alias("q")).select(
        "year", "payments", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def approx_distinct_payers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paying members per month over ledger payments
    and matched staged imports (HyperLogLog++ sketch, mergeable per month)."""
    ledger = t.accountlines.filter(
        (F.col("accounttype") == "Pay") & F.col("date").isNotNull()
    ).select("borrowernumber", F.year("date").alias("year"), F.month("date").alias("month"))
    staged = (
        match_members(t, t.import_acountlines.select("socio", "fechaPago"))
        .filter(F.col("borrowernumber").isNotNull() & F.col("fechaPago").isNotNull())
        .select("borrowernumber", F.year("fechaPago").alias("year"), F.month("fechaPago").alias("month"))
    )
    return (
        ledger.unionByName(staged)
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("borrowernumber", rsd).cast("double").alias("payers"))
    )


def expiring_members_with_debt(t: Tables, as_of: dt.date = DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """Members expiring within ``days`` after as_of who still owe money."""
    until = as_of + dt.timedelta(days=days)
    owed = t.accountlines.groupBy("borrowernumber").agg(F.sum("amountoutstanding").cast(TOTAL).alias("owed"))
    coll = collector_attributes(t).groupBy("borrowernumber").agg(F.min("cobrador").alias("cobrador"))
    return (
        t.borrowers.filter((F.col("dateexpiry") > F.lit(as_of)) & (F.col("dateexpiry") <= F.lit(until)))
        .select("borrowernumber", "cardnumber", "dateexpiry")
        .join(owed.filter(F.col("owed") > 0), "borrowernumber", "inner")
        .join(coll, "borrowernumber", "left")
        .select("borrowernumber", "cardnumber", "dateexpiry", "owed", "cobrador")
    )


def branch_dues_summary(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Members, active members, members owing and money owed per branch and category."""
    owed = t.accountlines.groupBy("borrowernumber").agg(F.sum("amountoutstanding").alias("__owed"))
    cats = t.categories.select("categorycode", F.col("description").alias("category"))
    per = (
        t.borrowers.select("borrowernumber", "branchcode", "categorycode", "dateexpiry")
        .join(owed, "borrowernumber", "left")
        .groupBy("branchcode", "categorycode")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count(F.when(F.col("dateexpiry") > F.lit(as_of), 1)).alias("active"),
            F.count(F.when(F.col("__owed") > 0, 1)).alias("owing"),
            F.coalesce(F.sum("__owed"), F.lit(0)).cast(TOTAL).alias("owed"),
        )
    )
    return (
        per.join(t.branches, "branchcode", "left")
        .join(cats, "categorycode", "left")
        .select("branchcode", "categorycode", "branchname", "category", "members", "active", "owing", "owed")
    )


def worklists_all_collectors(t: Tables) -> DataFrame:
    """Per (collector value, member with open fees): count, total, oldest period."""
    per_member = open_fees(t).groupBy("borrowernumber").agg(
        F.count(F.lit(1)).alias("open_fees"),
        F.sum("amountoutstanding").cast(TOTAL).alias("total"),
        F.min(X.period_start("year", "fees")).alias("oldest"),
    )
    pairs = collector_attributes(t).filter(F.col("cobrador").isNotNull()).distinct()
    return pairs.join(per_member, "borrowernumber", "inner").select(
        "cobrador", "borrowernumber", "open_fees", "total", "oldest"
    )


def collector_summary(t: Tables) -> DataFrame:
    """Per normalised collector name: members, members owing, open fees,
    amount outstanding and whether the name is on the official list."""
    official = (
        t.authorised_values.filter(F.col("category") == "Cobrador")
        .select(X.name_key("authorised_value").alias("name"))
        .filter(F.col("name").isNotNull())
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    attrs = (
        collector_attributes(t)
        .select("borrowernumber", X.name_key("cobrador").alias("name"))
        .filter(F.col("name").isNotNull())
        .distinct()
    )
    per_member = open_fees(t).groupBy("borrowernumber").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("amountoutstanding").alias("__s")
    )
    per_name = (
        attrs.join(per_member, "borrowernumber", "left")
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count(F.when(F.col("__n") > 0, 1)).alias("owing"),
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("open_fees"),
            F.coalesce(F.sum("__s"), F.lit(0)).cast(TOTAL).alias("outstanding"),
        )
    )
    names = official.select("name").unionByName(per_name.select("name")).distinct()
    return (
        names.join(per_name, "name", "left")
        .join(official, "name", "left")
        .select(
            "name",
            F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members"),
            F.coalesce(F.col("owing"), F.lit(0)).cast("long").alias("owing"),
            F.coalesce(F.col("open_fees"), F.lit(0)).cast("long").alias("open_fees"),
            F.coalesce(F.col("outstanding"), F.lit(0).cast(TOTAL)).alias("outstanding"),
            F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        )
    )


def arrears_by_member(t: Tables) -> DataFrame:
    """Per member with open fees: months owed, oldest and newest, amount."""
    period = X.period_start("year", "fees")
    per = open_fees(t).groupBy("borrowernumber").agg(
        F.count_distinct("year", "fees").alias("months"),
        F.min(period).alias("oldest"),
        F.max(period).alias("newest"),
        F.sum("amountoutstanding").cast(TOTAL).alias("amount"),
    )
    return per.join(t.borrowers.select("borrowernumber", "categorycode"), "borrowernumber", "left").select(
        "borrowernumber", "months", "oldest", "newest", "amount", "categorycode"
    )


def arrears_aging(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open dues by age bucket of the fee's period, per normalised collector."""
    current = as_of.year * 12 + as_of.month
    age = F.lit(current) - (F.col("year") * 12 + F.col("fees"))
    bucket = (
        F.when(age < 0, "future")
        .when(age <= 2, "0-2")
        .when(age <= 5, "3-5")
        .when(age <= 11, "6-11")
        .otherwise("12+")
    )
    coll = collector_attributes(t).groupBy("borrowernumber").agg(F.min(X.name_key("cobrador")).alias("collector"))
    return (
        open_fees(t)
        .join(coll, "borrowernumber", "left")
        .select(F.coalesce(F.col("collector"), F.lit("")).alias("collector"), bucket.alias("bucket"), "amountoutstanding")
        .groupBy("collector", "bucket")
        .agg(F.count(F.lit(1)).alias("fees"), F.sum("amountoutstanding").cast(TOTAL).alias("amount"))
    )


def period_collection_rate(t: Tables) -> DataFrame:
    """Per dues period: fee lines, charged, outstanding and share collected."""
    per = fee_lines(t).groupBy("year", "fees").agg(
        F.count(F.lit(1)).alias("fee_lines"),
        F.sum("amount").cast(TOTAL).alias("charged"),
        F.sum("amountoutstanding").cast(TOTAL).alias("outstanding"),
    )
    share = F.when(
        F.col("charged") != 0,
        (F.col("charged") - F.col("outstanding")).cast("double") / F.col("charged").cast("double"),
    )
    return per.select("year", "fees", "fee_lines", "charged", "outstanding", share.alias("collected_share"))


def missing_fee_periods(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Months in which a member of a paying category got no link row at all,
    from the month after enrolment to the earlier of as_of and expiry."""
    current = dt.date(as_of.year, as_of.month, 1)
    paying = t.categories.filter(F.col("enrolmentfee") > 0).select("categorycode")
    members = t.borrowers.filter(F.col("dateenrolled").isNotNull()).join(paying, "categorycode", "inner")
    start = F.add_months(X.month_start("dateenrolled"), 1)
    end = F.least(F.lit(current), F.coalesce(X.month_start("dateexpiry"), F.lit(current)))
    months = members.select(
        "borrowernumber",
        F.explode(
            F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("m"),
    ).select("borrowernumber", F.year("m").alias("year"), F.month("m").alias("month"))
    linked = t.accountlines_fees.select(
        "borrowernumber", "year", F.col("fees").alias("month")
    )
    return months.join(linked, ["borrowernumber", "year", "month"], "left_anti")


def duplicate_fee_periods(t: Tables) -> DataFrame:
    """Members charged more than one dues fee (distinct accountno) for a period."""
    fee_keys = t.accountlines.filter(F.col("accounttype") == "fee").select(*KEY).distinct()
    key_amount = t.accountlines.join(fee_keys, KEY, "left_semi").groupBy(*KEY).agg(
        F.max("amount").alias("__amount")
    )
    links = t.accountlines_fees.select(*KEY, "year", "fees").join(key_amount, KEY, "inner")
    return (
        links.groupBy("borrowernumber", "year", "fees")
        .agg(
            F.count_distinct("accountno").alias("fees_count"),
            F.sort_array(F.collect_set("accountno")).alias("accountnos"),
            F.sum("__amount").cast(TOTAL).alias("amount"),
        )
        .filter(F.col("fees_count") >= 2)
    )


def legacy_worklist_totals(t: Tables, collector: str = DEFAULT_COLLECTOR) -> DataFrame:
    """Work-list totals as the old screens added display texts ('1,234.50'
    counted as 1), next to the exact totals."""
    from .common import collector_members

    per_member = open_fees(t).groupBy("borrowernumber").agg(
        F.sum("amountoutstanding").cast(TOTAL).alias("total"),
        F.sum(X.display_number("amountoutstanding")).cast(TOTAL).alias("legacy_total"),
    )
    rows = collector_members(t, collector).join(per_member, "borrowernumber", "inner").join(
        t.borrowers.select("borrowernumber"), "borrowernumber", "inner"
    )
    return rows.select(
        "borrowernumber", "total", "legacy_total", (F.col("legacy_total") != F.col("total")).alias("differs")
    )


def ledger_as_of(t: Tables, moment: dt.datetime = dt.datetime(2010, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Member balances counting only lines entered by ``moment``."""
    zero = F.lit(0).cast(TOTAL)
    return (
        t.accountlines.filter(F.col("timestamp") <= F.lit(moment))
        .groupBy("borrowernumber")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))).cast(TOTAL), zero).alias("charged"),
            F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))).cast(TOTAL), zero).alias("paid"),
            F.coalesce(F.sum("amount").cast(TOTAL), zero).alias("balance"),
        )
    )


def late_entries(t: Tables, days: int = 30) -> DataFrame:
    """Lines entered more than ``days`` after their date, per entry month and type."""
    entered = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))  # the day in UTC
    delay = F.datediff(entered, F.col("date"))
    return (
        t.accountlines.filter(F.col("date").isNotNull() & (delay > days))
        .groupBy(
            F.year(entered).alias("entry_year"),
            F.month(entered).alias("entry_month"),
            "accounttype",
        )
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max(delay).cast("int").alias("max_delay_days"),
            F.sum("amount").cast(TOTAL).alias("amount"),
        )
    )


def written_off_debt(t: Tables) -> DataFrame:
    """Debt written off at re-enrolment per month of the line and type."""
    suffix = X.WRITE_OFF_SUFFIX
    occurrences = (F.length("description") - F.length(F.replace(F.col("description"), F.lit(suffix), F.lit("")))) / len(suffix)
    return (
        t.accountlines.filter(F.col("description").contains(suffix) & (F.col("amountoutstanding") == 0))
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "accounttype")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("amount").cast(TOTAL).alias("amount"),
            F.count(F.when(occurrences >= 2, 1)).alias("repeated_marks"),
        )
    )


def run_revenue_forecast_period(spark: SparkSession, path: str) -> DataFrame:
    return revenue_forecast_period(load_tables(spark, path))


def run_top_debtors(spark: SparkSession, path: str) -> DataFrame:
    return top_debtors(load_tables(spark, path))


def run_top_collectors_by_month(spark: SparkSession, path: str) -> DataFrame:
    return top_collectors_by_month(load_tables(spark, path))


def run_member_monthly_balance(spark: SparkSession, path: str) -> DataFrame:
    return member_monthly_balance(load_tables(spark, path))


def run_settle_credit_oldest_first(spark: SparkSession, path: str) -> DataFrame:
    return settle_credit_oldest_first(load_tables(spark, path))


def run_payment_lag_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return payment_lag_quantiles(load_tables(spark, path))


def run_approx_distinct_payers(spark: SparkSession, path: str) -> DataFrame:
    return approx_distinct_payers(load_tables(spark, path))


def run_expiring_members_with_debt(spark: SparkSession, path: str) -> DataFrame:
    return expiring_members_with_debt(load_tables(spark, path))


def run_branch_dues_summary(spark: SparkSession, path: str) -> DataFrame:
    return branch_dues_summary(load_tables(spark, path))


def run_worklists_all_collectors(spark: SparkSession, path: str) -> DataFrame:
    return worklists_all_collectors(load_tables(spark, path))


def run_collector_summary(spark: SparkSession, path: str) -> DataFrame:
    return collector_summary(load_tables(spark, path))


def run_arrears_by_member(spark: SparkSession, path: str) -> DataFrame:
    return arrears_by_member(load_tables(spark, path))


def run_arrears_aging(spark: SparkSession, path: str) -> DataFrame:
    return arrears_aging(load_tables(spark, path))


def run_period_collection_rate(spark: SparkSession, path: str) -> DataFrame:
    return period_collection_rate(load_tables(spark, path))


def run_missing_fee_periods(spark: SparkSession, path: str) -> DataFrame:
    return missing_fee_periods(load_tables(spark, path))


def run_duplicate_fee_periods(spark: SparkSession, path: str) -> DataFrame:
    return duplicate_fee_periods(load_tables(spark, path))


def run_legacy_worklist_totals(spark: SparkSession, path: str) -> DataFrame:
    return legacy_worklist_totals(load_tables(spark, path))


def run_ledger_as_of(spark: SparkSession, path: str) -> DataFrame:
    return ledger_as_of(load_tables(spark, path))


def run_late_entries(spark: SparkSession, path: str) -> DataFrame:
    return late_entries(load_tables(spark, path))


def run_written_off_debt(spark: SparkSession, path: str) -> DataFrame:
    return written_off_debt(load_tables(spark, path))


# Independent SQL (DuckDB dialect) for the analytics above, default arguments.

_OPEN = (
    "accountlines a JOIN accountlines_fees f ON a.borrowernumber = f.borrowernumber "
    "AND a.accountno = f.accountno AND a.accounttype = 'fee' AND a.amountoutstanding > 0"
)

REVENUE_FORECAST_PERIOD_SQL_TEMPLATE = """
WITH e AS ({eligible})
SELECT b.branchcode, b.categorycode, COUNT(*) AS members, SUM(e.enrolmentfee) AS expected
FROM e JOIN borrowers b ON b.borrowernumber = e.borrowernumber
GROUP BY b.branchcode, b.categorycode
"""

REVENUE_FORECAST_PERIOD_SQL = REVENUE_FORECAST_PERIOD_SQL_TEMPLATE.format(eligible=ELIGIBLE_FOR_PERIOD_SQL)

TOP_COLLECTORS_BY_MONTH_SQL = """
WITH per AS (
  SELECT year(a.date) AS year, month(a.date) AS month, f.collector, SUM(-a.amount) AS collected, COUNT(*) AS payments
  FROM accountlines a JOIN accountlines_fees f ON a.borrowernumber = f.borrowernumber AND a.accountno = f.accountno
  WHERE a.accounttype = 'Pay' AND f.collector IS NOT NULL AND f.collector <> ''
  GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY collected DESC, collector ASC) AS INTEGER) AS rank FROM per)
SELECT year, month, rank, collector, collected, payments FROM r WHERE rank <= 5
"""

TOP_DEBTORS_SQL = f"""
WITH owed AS (SELECT a.borrowernumber, SUM(a.amountoutstanding) AS owed FROM {_OPEN} GROUP BY a.borrowernumber),
pairs AS (SELECT DISTINCT borrowernumber, attribute AS cobrador FROM borrower_attributes
          WHERE lower(code) = 'cobrador' AND attribute IS NOT NULL),
r AS (SELECT p.cobrador, o.borrowernumber, o.owed,
             CAST(row_number() OVER (PARTITION BY p.cobrador ORDER BY o.owed DESC, o.borrowernumber ASC) AS INTEGER) AS rank
      FROM pairs p JOIN owed o ON o.borrowernumber = p.borrowernumber WHERE o.owed > 0)
SELECT cobrador, rank, borrowernumber, owed FROM r WHERE rank <= 10
"""

PERIOD_COLLECTION_RATE_SQL = """
SELECT f.year, f.fees, COUNT(*) AS fee_lines, SUM(a.amount) AS charged, SUM(a.amountoutstanding) AS outstanding,
       CASE WHEN SUM(a.amount) <> 0 THEN CAST(SUM(a.amount) - SUM(a.amountoutstanding) AS DOUBLE) / CAST(SUM(a.amount) AS DOUBLE) END AS collected_share
FROM accountlines a JOIN accountlines_fees f ON a.borrowernumber = f.borrowernumber AND a.accountno = f.accountno
WHERE a.accounttype = 'fee' GROUP BY f.year, f.fees
"""

ARREARS_BY_MEMBER_SQL = f"""
SELECT a.borrowernumber, COUNT(DISTINCT (f.year, f.fees)) AS months, min(make_date(f.year, f.fees, 1)) AS oldest,
       max(make_date(f.year, f.fees, 1)) AS newest, SUM(a.amountoutstanding) AS amount, any_value(b.categorycode) AS categorycode
FROM {_OPEN} LEFT JOIN borrowers b ON b.borrowernumber = a.borrowernumber
GROUP BY a.borrowernumber
"""

ARREARS_AGING_SQL = f"""
WITH coll AS (SELECT borrowernumber, min(lower(rtrim(attribute))) AS c FROM borrower_attributes
              WHERE lower(code) = 'cobrador' GROUP BY borrowernumber),
o AS (SELECT a.borrowernumber, a.amountoutstanding, (2011 * 12 + 6) - (f.year * 12 + f.fees) AS age FROM {_OPEN})
SELECT COALESCE(coll.c, '') AS collector,
       CASE WHEN age < 0 THEN 'future' WHEN age <= 2 THEN '0-2' WHEN age <= 5 THEN '3-5' WHEN age <= 11 THEN '6-11' ELSE '12+' END AS bucket,
       COUNT(*) AS fees, SUM(o.amountoutstanding) AS amount
FROM o LEFT JOIN coll ON coll.borrowernumber = o.borrowernumber GROUP BY ALL
"""

WORKLISTS_ALL_COLLECTORS_SQL = f"""
WITH per AS (SELECT a.borrowernumber, COUNT(*) AS open_fees, SUM(a.amountoutstanding) AS total,
                    min(make_date(f.year, f.fees, 1)) AS oldest FROM {_OPEN} GROUP BY a.borrowernumber),
pairs AS (SELECT DISTINCT borrowernumber, attribute AS cobrador FROM borrower_attributes
          WHERE lower(code) = 'cobrador' AND attribute IS NOT NULL)
SELECT p.cobrador, p.borrowernumber, per.open_fees, per.total, per.oldest
FROM pairs p JOIN per ON per.borrowernumber = p.borrowernumber
"""

EXPIRING_MEMBERS_WITH_DEBT_SQL = """
WITH owed AS (SELECT borrowernumber, SUM(amountoutstanding) AS owed FROM accountlines GROUP BY borrowernumber),
coll AS (SELECT borrowernumber, min(attribute) AS cobrador FROM borrower_attributes
         WHERE lower(code) = 'cobrador' GROUP BY borrowernumber)
SELECT b.borrowernumber, b.cardnumber, b.dateexpiry, o.owed, coll.cobrador
FROM borrowers b JOIN owed o ON o.borrowernumber = b.borrowernumber AND o.owed > 0
LEFT JOIN coll ON coll.borrowernumber = b.borrowernumber
WHERE b.dateexpiry > DATE '2011-06-15' AND b.dateexpiry <= DATE '2011-08-14'
"""

BRANCH_DUES_SUMMARY_SQL = """
WITH owed AS (SELECT borrowernumber, SUM(amountoutstanding) AS owed FROM accountlines GROUP BY borrowernumber)
SELECT b.branchcode, b.categorycode, any_value(br.branchname) AS branchname, any_value(c.description) AS category,
       COUNT(*) AS members, COUNT(*) FILTER (WHERE b.dateexpiry > DATE '2011-06-15') AS active,
       COUNT(*) FILTER (WHERE o.owed > 0) AS owing, COALESCE(SUM(o.owed), 0) AS owed
FROM borrowers b LEFT JOIN owed o ON o.borrowernumber = b.borrowernumber
LEFT JOIN branches br ON br.branchcode = b.branchcode LEFT JOIN categories c ON c.categorycode = b.categorycode
GROUP BY b.branchcode, b.categorycode
"""

LATE_ENTRIES_SQL = """
SELECT year(CAST(timestamp AS DATE)) AS entry_year, month(CAST(timestamp AS DATE)) AS entry_month, accounttype,
       COUNT(*) AS late_rows, CAST(max(CAST(timestamp AS DATE) - date) AS INTEGER) AS max_delay_days, SUM(amount) AS amount
FROM accountlines WHERE date IS NOT NULL AND CAST(timestamp AS DATE) - date > 30
GROUP BY ALL
"""

WRITTEN_OFF_DEBT_SQL = """
SELECT year(date) AS year, month(date) AS month, accounttype, COUNT(*) AS lines, SUM(amount) AS amount,
       COUNT(*) FILTER (WHERE (length(description) - length(replace(description, ' - Deuda dada de baja por reinscripcion', '')))
                              / length(' - Deuda dada de baja por reinscripcion') >= 2) AS repeated_marks
FROM accountlines
WHERE strpos(description, ' - Deuda dada de baja por reinscripcion') > 0 AND amountoutstanding = 0
GROUP BY ALL
"""

LEDGER_AS_OF_SQL = """
SELECT borrowernumber, COUNT(*) AS lines,
       COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS charged,
       COALESCE(-SUM(amount) FILTER (WHERE amount < 0), 0) AS paid,
       COALESCE(SUM(amount), 0) AS balance
FROM accountlines WHERE timestamp <= TIMESTAMPTZ '2010-12-31 23:59:59+00'
GROUP BY borrowernumber
"""

MISSING_FEE_PERIODS_SQL = """
WITH m AS (
  SELECT b.borrowernumber,
         unnest(generate_series(CAST(date_trunc('month', b.dateenrolled) + INTERVAL 1 MONTH AS DATE),
                                CAST(least(DATE '2011-06-01', COALESCE(CAST(date_trunc('month', b.dateexpiry) AS DATE), DATE '2011-06-01')) AS DATE),
                                INTERVAL 1 MONTH)) AS d
  FROM borrowers b JOIN categories c ON c.categorycode = b.categorycode
  WHERE c.enrolmentfee > 0 AND b.dateenrolled IS NOT NULL)
SELECT m.borrowernumber, year(m.d) AS year, month(m.d) AS month FROM m
WHERE NOT EXISTS (SELECT 1 FROM accountlines_fees f WHERE f.borrowernumber = m.borrowernumber
                  AND f.year = year(m.d) AND f.fees = month(m.d))
"""

MEMBER_MONTHLY_BALANCE_SQL = """
WITH monthly AS (
  SELECT borrowernumber, CAST(date_trunc('month', date) AS DATE) AS month,
         SUM(amount) FILTER (WHERE amount > 0) AS c, -SUM(amount) FILTER (WHERE amount < 0) AS p, SUM(amount) AS net
  FROM accountlines WHERE date IS NOT NULL GROUP BY ALL),
spine AS (
  SELECT borrowernumber, CAST(unnest(generate_series(min(month), DATE '2011-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM monthly GROUP BY borrowernumber)
SELECT s.borrowernumber, s.month, COALESCE(m.c, 0) AS charged, COALESCE(m.p, 0) AS paid,
       SUM(COALESCE(m.net, 0)) OVER (PARTITION BY s.borrowernumber ORDER BY s.month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM spine s LEFT JOIN monthly m ON m.borrowernumber = s.borrowernumber AND m.month = s.month
"""

COLLECTOR_SUMMARY_SQL = f"""
WITH official AS (SELECT DISTINCT lower(rtrim(authorised_value)) AS name FROM authorised_values
                  WHERE category = 'Cobrador' AND authorised_value IS NOT NULL),
attrs AS (SELECT DISTINCT borrowernumber, lower(rtrim(attribute)) AS name FROM borrower_attributes
          WHERE lower(code) = 'cobrador' AND attribute IS NOT NULL),
per AS (SELECT a.borrowernumber, COUNT(*) AS n, SUM(a.amountoutstanding) AS s FROM {_OPEN} GROUP BY a.borrowernumber),
names AS (SELECT name FROM official UNION SELECT name FROM attrs)
SELECT names.name, COUNT(attrs.borrowernumber) AS members, COUNT(per.n) AS owing,
       COALESCE(SUM(per.n), 0) AS open_fees, COALESCE(SUM(per.s), 0) AS outstanding,
       names.name IN (SELECT name FROM official) AS listed
FROM names LEFT JOIN attrs ON attrs.name = names.name LEFT JOIN per ON per.borrowernumber = attrs.borrowernumber
GROUP BY names.name
"""

DUPLICATE_FEE_PERIODS_SQL = """
WITH fk AS (SELECT DISTINCT borrowernumber, accountno FROM accountlines WHERE accounttype = 'fee'),
ka AS (SELECT a.borrowernumber, a.accountno, max(a.amount) AS amt FROM accountlines a
       JOIN fk ON fk.borrowernumber = a.borrowernumber AND fk.accountno = a.accountno GROUP BY ALL)
SELECT f.borrowernumber, f.year, f.fees, COUNT(DISTINCT f.accountno) AS fees_count,
       list_sort(list(DISTINCT f.accountno)) AS accountnos, SUM(ka.amt) AS amount
FROM accountlines_fees f JOIN ka ON ka.borrowernumber = f.borrowernumber AND ka.accountno = f.accountno
GROUP BY ALL HAVING COUNT(DISTINCT f.accountno) >= 2
"""

LEGACY_WORKLIST_TOTALS_SQL = f"""
WITH per AS (SELECT a.borrowernumber, SUM(a.amountoutstanding) AS total,
                    SUM(TRY_CAST(regexp_extract(format('{{:,.2f}}', a.amountoutstanding), '^-?[0-9]+(\\.[0-9]+)?', 0)
                                 AS DECIMAL(18,2))) AS legacy_total
             FROM {_OPEN} GROUP BY a.borrowernumber)
SELECT per.borrowernumber, per.total, per.legacy_total, per.legacy_total <> per.total AS differs
FROM borrower_attributes ba JOIN per ON per.borrowernumber = ba.borrowernumber
JOIN borrowers b ON b.borrowernumber = ba.borrowernumber
WHERE lower(ba.code) = 'cobrador' AND lower(rtrim(ba.attribute)) = 'ventanilla'
"""


def collector_route_sheet(t: Tables) -> DataFrame:
    """Per normalised collector and city: members to visit (with open dues
    fees), their open fees and the amount to collect, for planning a round.
    Members without a collector fall under ''."""
    per_member = open_fees(t).groupBy("borrowernumber").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("amountoutstanding").alias("__s")
    )
    coll = (
        collector_attributes(t)
        .filter(F.col("cobrador").isNotNull())
        .select("borrowernumber", X.name_key("cobrador").alias("collector"))
        .distinct()
    )
    return (
        per_member.join(t.borrowers.select("borrowernumber", "city"), "borrowernumber", "inner")
        .join(coll, "borrowernumber", "left")
        .withColumn("collector", F.coalesce(F.col("collector"), F.lit("")))
        .groupBy("collector", "city")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.sum("__n").cast("long").alias("open_fees"),
            F.sum("__s").cast(TOTAL).alias("total"),
        )
    )


def member_payment_history(t: Tables) -> DataFrame:
    """Per member and month of the line date: dues charged, paid to a collector
    through the collection forms, paid otherwise (imports, migrations, desk
    receipts) and the collectors of the form payments. A form payment has a link
    with a collector and the text that posting gives it."""
    ledger = t.accountlines.filter(F.col("date").isNotNull())
    links = t.accountlines_fees.select(*KEY, F.col("collector").alias("__coll"))
    rows = ledger.join(links, KEY, "left")
    is_pay = F.col("accounttype") == "Pay"
    linked = F.coalesce((F.col("__coll") != "") & F.col("description").startswith(X.PAID_TEXT), F.lit(False))
    zero = F.lit(0).cast(TOTAL)
    return rows.groupBy("borrowernumber", X.month_start("date").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("accounttype") == "fee", F.col("amount"))).cast(TOTAL), zero).alias("charged"),
        F.coalesce(F.sum(F.when(is_pay & linked, -F.col("amount"))).cast(TOTAL), zero).alias("paid_form"),
        F.coalesce(F.sum(F.when(is_pay & ~linked, -F.col("amount"))).cast(TOTAL), zero).alias("paid_other"),
        F.sort_array(
            F.collect_set(F.when(is_pay & linked, F.col("__coll")))
        ).alias("collectors"),
    )


def run_collector_route_sheet(spark: SparkSession, path: str) -> DataFrame:
    return collector_route_sheet(load_tables(spark, path))


def run_member_payment_history(spark: SparkSession, path: str) -> DataFrame:
    return member_payment_history(load_tables(spark, path))


COLLECTOR_ROUTE_SHEET_SQL = f"""
WITH per AS (SELECT a.borrowernumber, COUNT(*) AS n, SUM(a.amountoutstanding) AS s FROM {_OPEN} GROUP BY a.borrowernumber),
coll AS (SELECT DISTINCT borrowernumber, lower(rtrim(attribute)) AS collector FROM borrower_attributes
         WHERE lower(code) = 'cobrador' AND attribute IS NOT NULL)
SELECT COALESCE(coll.collector, '') AS collector, b.city, COUNT(*) AS members, SUM(per.n) AS open_fees, SUM(per.s) AS total
FROM per JOIN borrowers b ON b.borrowernumber = per.borrowernumber
LEFT JOIN coll ON coll.borrowernumber = per.borrowernumber
GROUP BY ALL
"""

MEMBER_PAYMENT_HISTORY_SQL = """
WITH r AS (
  SELECT a.*, f.collector AS coll, coalesce(f.collector <> '' AND starts_with(a.description, 'Cobrado '), false) AS linked
  FROM accountlines a LEFT JOIN accountlines_fees f ON f.borrowernumber = a.borrowernumber AND f.accountno = a.accountno
  WHERE a.date IS NOT NULL)
SELECT borrowernumber, CAST(date_trunc('month', date) AS DATE) AS month,
       COALESCE(SUM(amount) FILTER (WHERE accounttype = 'fee'), 0) AS charged,
       COALESCE(-SUM(amount) FILTER (WHERE accounttype = 'Pay' AND linked), 0) AS paid_form,
       COALESCE(-SUM(amount) FILTER (WHERE accounttype = 'Pay' AND NOT linked), 0) AS paid_other,
       list_sort(COALESCE(list(DISTINCT coll) FILTER (WHERE accounttype = 'Pay' AND linked), [])) AS collectors
FROM r GROUP BY ALL
"""

SETTLE_CREDIT_OLDEST_FIRST_SQL = """
WITH r AS (SELECT DISTINCT * FROM accountlines WHERE accounttype = 'fee'),
cr AS (SELECT borrowernumber, -SUM(amountoutstanding) AS credit FROM r WHERE amountoutstanding < 0 GROUP BY borrowernumber),
op AS (SELECT r.borrowernumber, r.accountno, f.year, f.fees, r.amountoutstanding FROM r
       JOIN accountlines_fees f ON f.borrowernumber = r.borrowernumber AND f.accountno = r.accountno
       WHERE r.amountoutstanding > 0),
walk AS (SELECT op.*, cr.credit,
                COALESCE(SUM(op.amountoutstanding) OVER (PARTITION BY op.borrowernumber ORDER BY op.year, op.fees,
                         op.accountno, op.amountoutstanding ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
         FROM op JOIN cr ON cr.borrowernumber = op.borrowernumber),
taken AS (SELECT borrowernumber, accountno, amountoutstanding,
                 least(amountoutstanding, greatest(credit - before, 0)) AS applied FROM walk),
used AS (SELECT borrowernumber, SUM(applied) AS u FROM taken WHERE applied > 0 GROUP BY borrowernumber),
give AS (SELECT g.borrowernumber, g.accountno, g.amountoutstanding, COALESCE(used.u, 0) AS u,
                COALESCE(SUM(-g.amountoutstanding) OVER (PARTITION BY g.borrowernumber ORDER BY g.accountno,
                         g.amountoutstanding DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gb
         FROM r g LEFT JOIN used ON used.borrowernumber = g.borrowernumber WHERE g.amountoutstanding < 0)
SELECT borrowernumber, accountno, applied, amountoutstanding - applied AS new_outstanding FROM taken WHERE applied > 0
UNION ALL
SELECT borrowernumber, accountno, -least(-amountoutstanding, greatest(u - gb, 0)),
       amountoutstanding + least(-amountoutstanding, greatest(u - gb, 0))
FROM give
"""
