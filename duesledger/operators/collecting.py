"""How well dues are collected: each collector's share of the open dues per month,
and open fees that staged payments already cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..sources.schemas import TOTAL
from ..sources.tables import Tables, load_tables
from .common import KEY, collector_attributes, open_fees
from .imports import card_members

#: The link table keeps so many characters of a collector's name.
STORED_NAME = 10


def _month_number(year, month) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return (X.col(year) * 12 + X.col(month) - 1).cast("int")


def _first_day(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def _stored_name(c) -> Column:
    return X.name_key(F.substring(X.col(c), 1, STORED_NAME))


def collection_efficiency(t: Tables, first: tuple[int, int] = (2005, 1), last: tuple[int, int] = (2011, 6)) -> DataFrame:
    """Per collector and month from ``first`` to ``last``: the dues open when the
    month began, what the collector's payments settled of them, and the share.

    What was open then follows from today's balance and the payments since, and
    changes only after months with payments. So each member and period gives a
    starting amount and a change per such month, and running sums per collector
    give every month's total without a row per fee and month. A fee counts from
    its period on, for every collector that the member names.
    """
    start, end = (y * 12 + m - 1 for y, m in (first, last))
    dues = ["borrowernumber", "due"]
    rows = (
        t.accountlines.filter(F.col("accounttype").isin("fee", "Pay"))
        .distinct()
        .join(t.accountlines_fees.select(*KEY, "year", "fees", "collector"), KEY)
        .withColumn("due", _month_number("year", "fees"))
    )
    fees = (
        rows.filter("accounttype = 'fee'")
        .groupBy(*dues)
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).alias("charged"),
            F.coalesce(F.sum("amountoutstanding"), F.lit(0)).alias("left_open"),
        )
        .filter(F.col("due") <= end)
        .withColumn("since", F.greatest("due", F.lit(start)))
    )
    paid_by = (
        rows.filter((F.col("accounttype") == "Pay") & F.col("date").isNotNull())
        .groupBy(*dues, _month_number(F.year("date"), F.month("date")).alias("month"), _stored_name("collector").alias("name"))
        .agg(F.coalesce(F.sum(-F.col("amount")), F.lit(0)).alias("paid"))
    )

    def open_amount(later_payments) -> Column:
        known = F.col("left_open") + later_payments
        return F.greatest(F.least(known, F.col("charged")), F.lit(0)).cast(TOTAL)

    # A member and period have at most one row per month here.
    from_here_on = Window.partitionBy(*dues).orderBy(F.desc("month"))
    months = (
        paid_by.groupBy(*dues, "month")
        .agg(F.sum("paid").alias("paid"))
        .join(fees, dues)
        .filter(F.col("month") >= F.col("since"))
        .withColumn("later", F.sum("paid").over(from_here_on))
        .withColumn("open", open_amount(F.col("later")))
    )
    before_any = months.groupBy(*dues).agg(F.sum("paid").alias("later"))
    starts = fees.join(before_any, dues, "left").select(
        "borrowernumber", F.col("since").alias("month"), open_amount(F.coalesce("later", F.lit(0))).alias("change")
    )
    changes = months.select(
        "borrowernumber", (F.col("month") + 1).alias("month"), (open_amount(F.col("later") - F.col("paid")) - F.col("open")).alias("change")
    )
    names = (
        collector_attributes(t).select("borrowernumber", _stored_name("cobrador").alias("name")).filter("name != ''").distinct()
    )
    changed = starts.unionByName(changes).filter(F.col("month") <= end).join(names, "borrowernumber").groupBy("name", "month").agg(
        F.sum("change").alias("change")
    )
    settled = (
        paid_by.join(months.select(*dues, "month", "open"), [*dues, "month"])
        .join(names, ["borrowernumber", "name"])
        .filter(F.col("month") <= end)
        .groupBy("name", "month")
        .agg(F.sum(F.greatest(F.least("paid", "open"), F.lit(0))).alias("settled"))
    )
    calendar = changed.select("name").distinct().withColumn("month", F.explode(F.sequence(F.lit(start), F.lit(end))))
    so_far = Window.partitionBy("name").orderBy("month")
    total, share = (F.coalesce(c, F.lit(0)).cast(TOTAL) for c in ("open", "settled"))
    return (
        calendar.join(changed, ["name", "month"], "left")
        .withColumn("open", F.sum("change").over(so_far))
        .join(settled, ["name", "month"], "left")
        .filter("open > 0")
        .select(
            F.col("name").alias("collector"),
            F.floor(F.col("month") / 12).cast("int").alias("year"),
            (F.col("month") % 12 + 1).cast("int").alias("month"),
            total.alias("open"),
            share.alias("settled"),
            (share.cast("double") / total.cast("double")).alias("share"),
        )
    )


def paid_up_to(text) -> Column:
    """Month number of a staged 'YYYY-MM-DD', 'M/YYYY' or 'MM/YYYY', else null."""
    trimmed = F.trim(X.col(text))
    day, month = r"^([0-9]{4})-(0[1-9]|1[0-2])-[0-9]{2}$", r"^(0?[1-9]|1[0-2])/([0-9]{4})$"

    def part(pattern: str, group: int) -> Column:
        return F.regexp_extract(trimmed, pattern, group).cast("int")

    return F.when(trimmed.rlike(day), _month_number(part(day, 1), part(day, 2))).when(
        trimmed.rlike(month), _month_number(part(month, 2), part(month, 1))
    )


def fees_covered_by_imports(t: Tables) -> DataFrame:
    """Open dues fees for months that staged payments already pay for: the fee,
    how many staged rows of the member reach its month, and the last month that
    one pays for.

    Staged rows are counted per member and month, and running counts from the last
    month backwards tell for every period how many rows reach it, so no fee meets
    single staged rows however many there are.
    """
    staged = (
        t.import_acountlines.filter(F.col("fechaPago").isNotNull() & (F.col("monto") > 0))
        .select(X.card_key("socio").alias("__card"), paid_up_to("fechaCobro").alias("month"))
        .filter("month IS NOT NULL")
        .groupBy("__card", "month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(card_members(t), "__card")
        .select("borrowernumber", "month", "rows")
    )
    fees = open_fees(t.replace(accountlines=t.accountlines.filter("accounttype = 'fee' AND amountoutstanding > 0").distinct()))
    fees = fees.withColumn("month", _month_number("year", "fees"))
    periods = fees.select("borrowernumber", "month").distinct()
    marks = (
        staged.unionByName(periods.withColumn("rows", F.lit(0).cast("long")))
        .groupBy("borrowernumber", "month")
        .agg(F.sum("rows").alias("rows"))
    )
    backwards = Window.partitionBy("borrowernumber").orderBy(F.desc("month"))
    reached = marks.select(
        "borrowernumber",
        "month",
        F.sum("rows").over(backwards).alias("staged_rows"),
        F.max(F.when(F.col("rows") > 0, F.col("month"))).over(backwards).alias("until"),
    ).filter("staged_rows > 0")
    return fees.join(reached, ["borrowernumber", "month"]).select(
        *KEY, "year", "fees", "amountoutstanding", "staged_rows", _first_day(F.col("until")).alias("paid_until")
    )


def run_collection_efficiency(spark: SparkSession, path: str) -> DataFrame:
    return collection_efficiency(load_tables(spark, path))


def run_fees_covered_by_imports(spark: SparkSession, path: str) -> DataFrame:
    return fees_covered_by_imports(load_tables(spark, path))


# Independent SQL (DuckDB dialect): every fee meets every month, and every staged
# row of its member.

COLLECTION_EFFICIENCY_SQL = """
WITH r AS (
  SELECT a.*, f.year * 12 + f.fees - 1 AS due, lower(rtrim(left(f.collector, 10), ' ')) AS name,
         year(a.date) * 12 + month(a.date) - 1 AS paid_in
  FROM (SELECT DISTINCT * FROM accountlines WHERE accounttype IN ('fee', 'Pay')) a
  JOIN accountlines_fees f ON f.borrowernumber = a.borrowernumber AND f.accountno = a.accountno),
fee AS (SELECT borrowernumber, due, coalesce(sum(amount), 0) AS charged, coalesce(sum(amountoutstanding), 0) AS left_open
        FROM r WHERE accounttype = 'fee' GROUP BY ALL),
pay AS (SELECT borrowernumber, due, paid_in, name, coalesce(sum(-amount), 0) AS paid FROM r
        WHERE accounttype = 'Pay' AND date IS NOT NULL GROUP BY ALL),
m AS (SELECT unnest(range(2005 * 12, 2011 * 12 + 6)) AS t),
o AS (SELECT fee.borrowernumber, fee.due, m.t,
             greatest(least(any_value(fee.left_open) + coalesce(sum(pay.paid), 0), any_value(fee.charged)), 0) AS open
      FROM fee JOIN m ON m.t >= fee.due
      LEFT JOIN pay ON pay.borrowernumber = fee.borrowernumber AND pay.due = fee.due AND pay.paid_in >= m.t GROUP BY ALL),
names AS (SELECT DISTINCT borrowernumber, lower(rtrim(left(attribute, 10), ' ')) AS name FROM borrower_attributes
          WHERE lower(code) = 'cobrador' AND lower(rtrim(left(attribute, 10), ' ')) <> '')
SELECT names.name AS collector, o.t // 12 AS year, o.t % 12 + 1 AS month, sum(o.open) AS open,
       sum(greatest(least(coalesce(pay.paid, 0), o.open), 0)) AS settled,
       CAST(sum(greatest(least(coalesce(pay.paid, 0), o.open), 0)) AS DOUBLE) / CAST(sum(o.open) AS DOUBLE) AS share
FROM o JOIN names ON names.borrowernumber = o.borrowernumber
LEFT JOIN pay ON pay.borrowernumber = o.borrowernumber AND pay.due = o.due AND pay.paid_in = o.t AND pay.name = names.name
GROUP BY names.name, o.t HAVING sum(o.open) > 0
"""

FEES_COVERED_BY_IMPORTS_SQL = r"""
WITH s AS (
  SELECT lower(rtrim(socio, ' ')) AS card,
         regexp_extract(trim(fechaCobro, ' '), '^([0-9]{4})-(0[1-9]|1[0-2])-[0-9]{2}$', ['y', 'm']) AS d,
         regexp_extract(trim(fechaCobro, ' '), '^(0?[1-9]|1[0-2])/([0-9]{4})$', ['m', 'y']) AS n
  FROM import_acountlines WHERE fechaPago IS NOT NULL AND monto > 0),
paid AS (SELECT b.borrowernumber, make_date(CAST(coalesce(nullif(d.y, ''), n.y) AS INTEGER), CAST(coalesce(nullif(d.m, ''), n.m) AS INTEGER), 1) AS until
         FROM s JOIN borrowers b ON lower(rtrim(b.cardnumber, ' ')) = s.card WHERE s.card <> '' AND (d.y <> '' OR n.y <> ''))
SELECT a.borrowernumber, a.accountno, f.year, f.fees, a.amountoutstanding, count(*) AS staged_rows, max(paid.until) AS paid_until
FROM (SELECT *, row_number() OVER () AS line FROM (SELECT DISTINCT * FROM accountlines WHERE accounttype = 'fee' AND amountoutstanding > 0)) a
JOIN accountlines_fees f ON f.borrowernumber = a.borrowernumber AND f.accountno = a.accountno
JOIN paid ON paid.borrowernumber = a.borrowernumber AND paid.until >= make_date(f.year, f.fees, 1)
GROUP BY a.line, a.borrowernumber, a.accountno, f.year, f.fees, a.amountoutstanding
"""
