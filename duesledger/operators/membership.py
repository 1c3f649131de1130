"""The course of a membership: who keeps paying, who came back after expiry,
and each member's last paid period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..sources.schemas import LEDGER_COLUMNS, MONEY, TOTAL
from ..sources.tables import Tables, load_tables
from .common import KEY, last_paid_attributes
from .views import DEFAULT_AS_OF

# What follows 'Couta hasta ' in an old-type line: a date, or month/year.
OLD_DATE_PATTERN = rf"^{X.IMPORT_CHARGE_TEXT}([0-9]{{4}})-([0-9]{{2}})-[0-9]{{2}}$"
OLD_MONTH_PATTERN = rf"^{X.IMPORT_CHARGE_TEXT}([0-9]{{1,2}})/([0-9]{{4}})$"


def _payments(t: Tables) -> DataFrame:
    return t.accountlines.filter((F.col("accounttype") == "Pay") & (F.col("amount") < 0))


def reinscription_candidates(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Members whose membership expired with dues open and who paid again
    later: candidates for the re-enrolment charge."""
    expired = t.borrowers.filter(F.col("dateexpiry") <= F.lit(as_of)).select(
        "borrowernumber", "cardnumber", "dateexpiry"
    ).distinct()
    none = F.lit(None).cast(MONEY)
    fees = (
        t.accountlines.filter((F.col("accounttype") == "fee") & (F.col("amountoutstanding") > 0))
        .join(t.accountlines_fees.select(*KEY), KEY, "left_semi")
        .select(*LEDGER_COLUMNS)
        .distinct()
        .select("borrowernumber", "date", F.col("amountoutstanding").alias("owed"), none.alias("paid"))
    )
    paid = (
        _payments(t)
        .filter(F.col("date") <= F.lit(as_of))
        .select(*LEDGER_COLUMNS)
        .distinct()
        .select("borrowernumber", "date", none.alias("owed"), (-F.col("amount")).cast(MONEY).alias("paid"))
    )
    in_time = F.when(F.col("owed").isNotNull(), F.col("date") <= F.col("dateexpiry")).otherwise(
        F.col("date") > F.col("dateexpiry")
    )
    return (
        fees.unionByName(paid)
        .join(expired, "borrowernumber", "inner")
        .filter(in_time)
        .groupBy("borrowernumber", "cardnumber", "dateexpiry")
        .agg(
            F.count("owed").alias("open_fees"),
            F.sum("owed").cast(TOTAL).alias("owed"),
            F.min(F.when(F.col("paid").isNotNull(), F.col("date"))).alias("first_payment"),
            F.sum("paid").cast(TOTAL).alias("paid"),
        )
        .filter((F.col("open_fees") > 0) & F.col("first_payment").isNotNull())
    )


def _whole_years(start: str, day) -> F.Column:
    """Whole years from ``start`` to ``day``; a leap day's anniversary is 28
    February in other years."""
    years = F.year(day) - F.year(start)
    return years - F.when(F.add_months(F.col(start), 12 * years) > day, 1).otherwise(0)


def member_retention(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per enrolment year and n, the share of members who paid in their n-th
    membership year, over those whose n-th year is complete."""
    members = (
        t.borrowers.filter(F.col("dateenrolled").isNotNull())
        .select("borrowernumber", "dateenrolled", F.year("dateenrolled").alias("cohort"))
        .distinct()
        .withColumn("complete", _whole_years("dateenrolled", F.lit(as_of)))
        .filter(F.col("complete") >= 1)
    )
    # Counted per number of complete years first, so few rows are multiplied.
    sizes = (
        members.groupBy("cohort", "complete")
        .count()
        .select("cohort", "count", F.explode(F.sequence(F.lit(1), F.col("complete"))).alias("n"))
        .groupBy("cohort", "n")
        .agg(F.sum("count").alias("members"))
    )
    paying = (
        _payments(t)
        .select("borrowernumber", "date")
        .distinct()
        .join(members, "borrowernumber", "inner")
        .filter(F.col("date") >= F.col("dateenrolled"))
        .withColumn("n", _whole_years("dateenrolled", F.col("date")) + 1)
        .filter(F.col("n") <= F.col("complete"))
        .select("cohort", "n", "borrowernumber")
        .distinct()
        .groupBy("cohort", "n")
        .agg(F.count(F.lit(1)).alias("paying"))
    )
    count = F.coalesce("paying", F.lit(0).cast("long"))
    return sizes.join(paying, ["cohort", "n"], "left").select(
        "cohort", "n", "members", count.alias("paying"), (count / F.col("members")).alias("share")
    )


def refresh_last_paid(t: Tables) -> DataFrame:
    """Each member's last paid month by the stored attribute and the ledger:
    settled dues fees and settled old-type charges, written-off lines left out."""
    paid = t.accountlines.filter(
        (F.col("amountoutstanding") <= 0) & ~F.coalesce(F.col("description").contains(X.WRITE_OFF_SUFFIX), F.lit(False))
    )
    fees = (
        paid.filter((F.col("accounttype") == "fee") & (F.col("amount") > 0))
        .select(*KEY)
        .join(t.accountlines_fees.select(*KEY, "year", "fees"), KEY, "inner")
        .select("borrowernumber", X.period_start("year", "fees").alias("month"))
    )

    def found(pattern: str, year: int, month: int) -> F.Column:
        year, month = (F.regexp_extract("description", pattern, n).try_cast("int") for n in (year, month))
        return X.period_start(year, month)

    old = paid.filter(F.col("accounttype") == "A").select(
        "borrowernumber", F.coalesce(found(OLD_DATE_PATTERN, 1, 2), found(OLD_MONTH_PATTERN, 2, 1)).alias("month")
    )
    stored = last_paid_attributes(t).select("borrowernumber", F.col("paid_month").alias("month"))
    months = fees.unionByName(old).withColumn("stored", F.lit(False)).unionByName(stored.withColumn("stored", F.lit(True)))
    return (
        months.filter(F.year("month") >= 1000)
        .groupBy("borrowernumber")
        .agg(
            F.max(F.when(F.col("stored"), F.col("month"))).alias("previous"),
            F.date_format(F.max("month"), "MM-yyyy").alias("ult_pago"),
        )
    )


def with_last_paid(t: Tables, refreshed: DataFrame) -> DataFrame:
    """The attribute bag with one 'ult_pago' row per refreshed member; all
    other rows stay."""
    attributes = t.borrower_attributes
    is_last_paid = F.coalesce(X.code_is("code", X.LAST_PAID_CODE), F.lit(False))
    kept = attributes.filter(is_last_paid).join(refreshed, "borrowernumber", "left_anti")
    new = refreshed.select("borrowernumber", F.lit(X.LAST_PAID_CODE).alias("code"), F.col("ult_pago").alias("attribute"))
    return attributes.filter(~is_last_paid).unionByName(kept).unionByName(new)


def run_reinscription_candidates(spark: SparkSession, path: str) -> DataFrame:
    return reinscription_candidates(load_tables(spark, path))


def run_member_retention(spark: SparkSession, path: str) -> DataFrame:
    return member_retention(load_tables(spark, path))


def run_refresh_last_paid(spark: SparkSession, path: str) -> DataFrame:
    return refresh_last_paid(load_tables(spark, path))


# Independent SQL (DuckDB dialect) with the default arguments.

REINSCRIPTION_CANDIDATES_SQL = """
WITH l AS (SELECT DISTINCT * FROM accountlines), b AS (SELECT DISTINCT borrowernumber, cardnumber, dateexpiry FROM borrowers),
f AS (SELECT b.borrowernumber, COUNT(*) AS open_fees, SUM(l.amountoutstanding) AS owed
      FROM b JOIN l ON l.borrowernumber = b.borrowernumber AND l.date <= b.dateexpiry
      WHERE l.accounttype = 'fee' AND l.amountoutstanding > 0
        AND EXISTS (SELECT 1 FROM accountlines_fees k WHERE k.borrowernumber = l.borrowernumber AND k.accountno = l.accountno)
      GROUP BY b.borrowernumber),
p AS (SELECT b.borrowernumber, MIN(l.date) AS first_payment, -SUM(l.amount) AS paid
      FROM b JOIN l ON l.borrowernumber = b.borrowernumber AND l.date > b.dateexpiry AND l.date <= DATE '2011-06-15'
      WHERE l.accounttype = 'Pay' AND l.amount < 0 GROUP BY b.borrowernumber)
SELECT b.borrowernumber, b.cardnumber, b.dateexpiry, f.open_fees, f.owed, p.first_payment, p.paid
FROM b JOIN f USING (borrowernumber) JOIN p USING (borrowernumber) WHERE b.dateexpiry <= DATE '2011-06-15'
"""

MEMBER_RETENTION_SQL = """
WITH y AS (
  SELECT DISTINCT b.borrowernumber, CAST(year(b.dateenrolled) AS INTEGER) AS cohort, CAST(s.n AS INTEGER) AS n,
         b.dateenrolled + to_months(CAST(12 * (s.n - 1) AS INTEGER)) AS lo,
         b.dateenrolled + to_months(CAST(12 * s.n AS INTEGER)) AS hi
  FROM borrowers b, generate_series(1, 150) AS s(n)
  WHERE b.dateenrolled + to_months(CAST(12 * s.n AS INTEGER)) <= DATE '2011-06-15'),
p AS (SELECT DISTINCT y.borrowernumber, y.cohort, y.n FROM y JOIN accountlines a
      ON a.borrowernumber = y.borrowernumber AND a.date >= y.lo AND a.date < y.hi
      WHERE a.accounttype = 'Pay' AND a.amount < 0)
SELECT y.cohort, y.n, COUNT(*) AS members, COUNT(p.n) AS paying, COUNT(p.n) / COUNT(*) AS share
FROM y LEFT JOIN p ON p.borrowernumber = y.borrowernumber AND p.cohort = y.cohort AND p.n = y.n GROUP BY y.cohort, y.n
"""

REFRESH_LAST_PAID_SQL = r"""
WITH l AS (SELECT * FROM accountlines WHERE amountoutstanding <= 0
           AND COALESCE(description, '') NOT LIKE '% - Deuda dada de baja por reinscripcion%'),
texts AS (
  SELECT borrowernumber, true AS stored, trim(attribute) AS x FROM borrower_attributes WHERE lower(code) = 'ult_pago'
  UNION ALL
  SELECT l.borrowernumber, false, f.fees || '-' || f.year FROM l JOIN accountlines_fees f USING (borrowernumber, accountno)
  WHERE l.accounttype = 'fee' AND l.amount > 0
  UNION ALL
  SELECT borrowernumber, false, CASE WHEN regexp_full_match(description, 'Couta hasta [0-9]{1,2}/[0-9]{4}')
      THEN replace(substr(description, 13), '/', '-')
    WHEN regexp_full_match(description, 'Couta hasta [0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN substr(description, 18, 2) || '-' || substr(description, 13, 4) END
  FROM l WHERE accounttype = 'A'),
months AS (
  SELECT borrowernumber, stored, make_date(TRY_CAST(split_part(x, '-', 2) AS INTEGER), TRY_CAST(split_part(x, '-', 1) AS INTEGER), 1) AS m
  FROM texts WHERE regexp_full_match(x, '(0?[1-9]|1[0-2])-[1-9][0-9]{3}'))
SELECT borrowernumber, MAX(m) FILTER (WHERE stored) AS previous, strftime(MAX(m), '%m-%Y') AS ult_pago
FROM months GROUP BY borrowernumber
"""
