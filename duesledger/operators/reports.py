"""Saved reports: balance per member of a collector, monthly collections and
account state, for one collector or for every collector at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..sources.schemas import TOTAL
from ..sources.tables import Tables, load_tables
from .common import collector_attributes, collector_members
from .views import DEFAULT_COLLECTOR, DEFAULT_MONTH, DEFAULT_YEAR


def report_balance(t: Tables, pattern: str = DEFAULT_COLLECTOR) -> DataFrame:
    """Balance of each child or adult member whose collector matches the
    LIKE pattern (case-insensitive), in numeric card order.

    The member's balance over all lines is aggregated once per member and
    multiplied by the number of matching attribute rows, which equals
    summing the joined rows.
    """
    matching = (
        collector_attributes(t)
        .filter(F.col("cobrador").ilike(pattern))
        .groupBy("borrowernumber")
        .agg(F.count(F.lit(1)).alias("__times"))
    )
    balance = t.accountlines.groupBy("borrowernumber").agg(F.sum("amountoutstanding").alias("__owed"))
    rows = (
        t.borrowers.filter(F.col("categorycode").isin("NI", "AD"))
        .join(matching, "borrowernumber", "inner")
        .join(balance, "borrowernumber", "left")
    )
    return rows.orderBy(
        X.leading_number("cardnumber").asc(),
        F.col("cardnumber").asc_nulls_first(),
        F.col("borrowernumber").asc(),
    ).select(
        "cardnumber",
        X.full_name("firstname", "surname").alias("nombre"),
        X.money_text((F.col("__owed") * F.col("__times")).cast(TOTAL)).alias("deuda"),
    )


def _collected_lines(t: Tables) -> DataFrame:
    """'Cobrado por <collector>' payment lines joined with the member's
    matching collector attribute rows (members with an existing category)."""
    pays = t.accountlines.filter(F.lower(F.col("accounttype")) == "pay").select(
        "borrowernumber", "date", "amount", X.name_key("description").alias("__desc")
    )
    members = t.borrowers.join(t.categories.select("categorycode"), "categorycode", "inner").select(
        "borrowernumber", "cardnumber", "surname", "firstname"
    )
    attrs = collector_attributes(t).withColumn(
        "__want", X.name_key(F.concat(F.lit(X.COLLECTED_BY_TEXT), F.col("cobrador")))
    )
    return (
        pays.join(attrs, "borrowernumber", "inner")
        .filter(F.col("__desc") == F.col("__want"))
        .join(members, "borrowernumber", "inner")
    )


def report_monthly_collections(
    t: Tables,
    collector: str = DEFAULT_COLLECTOR,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Payments a collector collected in a month, one row per line."""
    import datetime as dt

    first = dt.date(year, month, 1)
    nxt = dt.date(year + month // 12, month % 12 + 1, 1)
    lines = _collected_lines(t).filter(
        (X.name_key("cobrador") == X.name_key(F.lit(collector)))
        & (F.col("date") >= F.lit(first))
        & (F.col("date") < F.lit(nxt))
    )
    return lines.select(
        F.col("cardnumber").alias("Carnet"),
        X.full_name("surname", "firstname").alias("Nombre"),
        (-F.col("amount")).alias("Monto"),
        F.col("cobrador").alias("Cobrador"),
    )


def monthly_collections_all(t: Tables) -> DataFrame:
    """Money collected per collector (as stored) and month over all history."""
    return (
        _collected_lines(t)
        .groupBy("cobrador", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum(-F.col("amount")).cast(TOTAL).alias("amount"),
        )
    )


def _old_debt(t: Tables) -> DataFrame:
    return (
        t.accountlines.filter(F.col("accounttype") == "A")
        .groupBy("borrowernumber")
        .agg(F.sum("amountoutstanding").alias("__debt"))
    )


def report_account_state(t: Tables, collector: str = DEFAULT_COLLECTOR) -> DataFrame:
    """Per member of a collector: old-type debt and how many monthly fees it is."""
    matching = (
        collector_members(t, collector)
        .groupBy("borrowernumber")
        .agg(F.count(F.lit(1)).alias("__times"), F.min("cobrador").alias("cobrador"))
    )
    rows = (
        t.borrowers.join(t.categories.select("categorycode", "enrolmentfee"), "categorycode", "inner")
        .join(matching, "borrowernumber", "inner")
        .join(_old_debt(t), "borrowernumber", "inner")
    )
    debt = (F.col("__debt") * F.col("__times")).cast(TOTAL)
    return rows.select(
        "cardnumber",
        X.full_name("surname", "firstname").alias("Nombre"),
        "cobrador",
        X.money_text(debt).alias("Deuda"),
        _fees_owed(debt).alias("coutas"),
    )


def _fees_owed(debt: F.Column) -> F.Column:
    fee = F.col("enrolmentfee")
    return F.when(fee != 0, F.round(F.try_divide(debt, fee), 0)).cast("long")


def account_state_all_collectors(t: Tables) -> DataFrame:
    """Account state for every collector value (as stored) at once."""
    per_value = collector_attributes(t).filter(F.col("cobrador").isNotNull()).groupBy(
        "cobrador", "borrowernumber"
    ).agg(F.count(F.lit(1)).alias("__times"))
    rows = (
        per_value.join(_old_debt(t), "borrowernumber", "inner")
        .join(t.borrowers.select("borrowernumber", "cardnumber", "categorycode"), "borrowernumber", "inner")
        .join(t.categories.select("categorycode", "enrolmentfee"), "categorycode", "inner")
    )
    debt = (F.col("__debt") * F.col("__times")).cast(TOTAL)
    return rows.select(
        "cobrador",
        "borrowernumber",
        "cardnumber",
        debt.alias("deuda"),
        _fees_owed(debt).alias("coutas"),
    )


def balance_all_collectors(t: Tables) -> DataFrame:
    """Balance of every child or adult member under each collector value."""
    per_value = collector_attributes(t).filter(F.col("cobrador").isNotNull()).groupBy(
        "cobrador", "borrowernumber"
    ).agg(F.count(F.lit(1)).alias("__times"))
    balance = t.accountlines.groupBy("borrowernumber").agg(F.sum("amountoutstanding").alias("__owed"))
    return (
        per_value.join(
            t.borrowers.filter(F.col("categorycode").isin("NI", "AD")).select("borrowernumber", "cardnumber"),
            "borrowernumber",
            "inner",
        )
        .join(balance, "borrowernumber", "left")
        .select(
            "cobrador",
            "borrowernumber",
            "cardnumber",
            (F.col("__owed") * F.col("__times")).cast(TOTAL).alias("deuda"),
        )
    )


def run_report_balance(spark: SparkSession, path: str) -> DataFrame:
    return report_balance(load_tables(spark, path))


def run_report_monthly_collections(spark: SparkSession, path: str) -> DataFrame:
    return report_monthly_collections(load_tables(spark, path))


def run_report_account_state(spark: SparkSession, path: str) -> DataFrame:
    return report_account_state(load_tables(spark, path))


def run_monthly_collections_all(spark: SparkSession, path: str) -> DataFrame:
    return monthly_collections_all(load_tables(spark, path))


def run_account_state_all_collectors(spark: SparkSession, path: str) -> DataFrame:
    return account_state_all_collectors(load_tables(spark, path))


def run_balance_all_collectors(spark: SparkSession, path: str) -> DataFrame:
    return balance_all_collectors(load_tables(spark, path))


# Independent SQL (DuckDB dialect) for the reports above, default arguments.

_COLLECTED = """
SELECT a.borrowernumber, a.date, a.amount, ba.attribute AS cobrador, b.cardnumber, b.surname, b.firstname
FROM accountlines a
JOIN borrower_attributes ba ON ba.borrowernumber = a.borrowernumber AND lower(ba.code) = 'cobrador'
JOIN borrowers b ON b.borrowernumber = a.borrowernumber
JOIN categories c ON c.categorycode = b.categorycode
WHERE lower(a.accounttype) = 'pay' AND lower(rtrim(a.description)) = lower(rtrim('Cobrado por ' || ba.attribute))
"""

REPORT_MONTHLY_COLLECTIONS_SQL = f"""
SELECT cardnumber AS Carnet, concat_ws(' ', surname, firstname) AS Nombre, -amount AS Monto, cobrador AS Cobrador
FROM ({_COLLECTED}) x
WHERE lower(rtrim(cobrador)) = 'ventanilla' AND date >= DATE '2011-06-01' AND date < DATE '2011-07-01'
"""

MONTHLY_COLLECTIONS_ALL_SQL = f"""
SELECT cobrador, year(date) AS year, month(date) AS month, COUNT(*) AS payments, SUM(-amount) AS amount
FROM ({_COLLECTED}) x GROUP BY ALL
"""

BALANCE_ALL_COLLECTORS_SQL = """
WITH pv AS (SELECT attribute AS cobrador, borrowernumber, COUNT(*) AS times FROM borrower_attributes
            WHERE lower(code) = 'cobrador' AND attribute IS NOT NULL GROUP BY ALL),
bal AS (SELECT borrowernumber, SUM(amountoutstanding) AS owed FROM accountlines GROUP BY borrowernumber)
SELECT pv.cobrador, b.borrowernumber, b.cardnumber, bal.owed * pv.times AS deuda
FROM pv JOIN borrowers b ON b.borrowernumber = pv.borrowernumber AND b.categorycode IN ('NI', 'AD')
LEFT JOIN bal ON bal.borrowernumber = b.borrowernumber
"""

ACCOUNT_STATE_ALL_COLLECTORS_SQL = """
WITH pv AS (SELECT attribute AS cobrador, borrowernumber, COUNT(*) AS times FROM borrower_attributes
            WHERE lower(code) = 'cobrador' AND attribute IS NOT NULL GROUP BY ALL),
debt AS (SELECT borrowernumber, SUM(amountoutstanding) AS d FROM accountlines WHERE accounttype = 'A' GROUP BY borrowernumber)
SELECT pv.cobrador, b.borrowernumber, b.cardnumber, debt.d * pv.times AS deuda,
       CAST(CASE WHEN c.enrolmentfee <> 0 THEN round(debt.d * pv.times / c.enrolmentfee) END AS BIGINT) AS coutas
FROM pv JOIN debt ON debt.borrowernumber = pv.borrowernumber
JOIN borrowers b ON b.borrowernumber = pv.borrowernumber
JOIN categories c ON c.categorycode = b.categorycode
"""

REPORT_BALANCE_SQL = """
WITH m AS (SELECT borrowernumber, COUNT(*) AS times FROM borrower_attributes
           WHERE lower(code) = 'cobrador' AND lower(attribute) LIKE lower('Ventanilla') GROUP BY borrowernumber),
bal AS (SELECT borrowernumber, SUM(amountoutstanding) AS owed FROM accountlines GROUP BY borrowernumber)
SELECT b.cardnumber, concat_ws(' ', b.firstname, b.surname) AS nombre,
       format('{:,.2f}', bal.owed * m.times) AS deuda
FROM borrowers b JOIN m ON m.borrowernumber = b.borrowernumber
LEFT JOIN bal ON bal.borrowernumber = b.borrowernumber
WHERE b.categorycode IN ('NI', 'AD')
ORDER BY COALESCE(TRY_CAST(NULLIF(regexp_extract(b.cardnumber, '^([-+]?[0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE), 0),
         b.cardnumber NULLS FIRST, b.borrowernumber
"""

REPORT_ACCOUNT_STATE_SQL = """
WITH m AS (SELECT borrowernumber, COUNT(*) AS times, min(attribute) AS cobrador FROM borrower_attributes
           WHERE lower(code) = 'cobrador' AND lower(rtrim(attribute)) = 'ventanilla' GROUP BY borrowernumber),
debt AS (SELECT borrowernumber, SUM(amountoutstanding) AS d FROM accountlines WHERE accounttype = 'A' GROUP BY borrowernumber)
SELECT b.cardnumber, concat_ws(' ', b.surname, b.firstname) AS Nombre, m.cobrador,
       format('{:,.2f}', debt.d * m.times) AS Deuda,
       CAST(CASE WHEN c.enrolmentfee <> 0 THEN round(debt.d * m.times / c.enrolmentfee) END AS BIGINT) AS coutas
FROM borrowers b JOIN m ON m.borrowernumber = b.borrowernumber
JOIN categories c ON c.categorycode = b.categorycode
JOIN debt ON debt.borrowernumber = b.borrowernumber
"""
