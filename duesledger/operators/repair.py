"""Repair of the ledger: one row per key, and every dues fee with its period.

Only keys that differing rows share need ordering, so they are split off first;
the other rows pass through one grouping and one join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.schemas import LEDGER_COLUMNS, LINK_COLUMNS
from ..sources.tables import Tables, load_tables
from .common import KEY, max_accountno
from .numbering import number_within

#: A month and a year in a fee's text, such as '6-2011' or '06-2011'.
PERIOD_IN_TEXT = r"(?<![0-9])(0?[1-9]|1[0-2])-([0-9]{4})(?![0-9])"


@dataclass
class RepairedLedger:
    """The tables after the repair, and what was taken out of them.

    lines:    ledger columns, old_accountno, and year and fees of the line's link
    links:    link columns
    repeated: ledger rows that were stored more than once, with extra copies
    removed:  link rows without a ledger line of their own, with the reason
    """

    lines: DataFrame
    links: DataFrame
    repeated: DataFrame
    removed: DataFrame


def _keeping_order() -> list[Column]:
    """Of rows that share a key, the first in this order keeps the number."""
    kind = F.when(F.col("accounttype") == "fee", 0).when(F.col("accounttype") == "Pay", 1).otherwise(2)
    others = [c for c in LEDGER_COLUMNS if c not in (*KEY, "timestamp")]
    return [kind.asc(), F.asc_nulls_first("timestamp"), *[F.asc_nulls_first(c) for c in others]]


def _null_safe(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def repair_ledger(t: Tables) -> RepairedLedger:
    """Bring the ledger and the link table to one row per (borrowernumber,
    accountno), and give every fee a link.

    Identical ledger rows become one. Of differing rows with one number a fee
    keeps it before a payment and that before other types, then the earliest
    entry; the others are numbered on after the member's largest number in both
    tables. A link stays with the row that keeps its number. A fee without a link
    gets the period in its text, else that of its date. Repairing the result
    changes nothing.
    """
    counted = t.accountlines.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    shared = counted.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select(*KEY)
    shared = cut_lineage(shared)
    alone = counted.join(shared, _null_safe(counted, shared, KEY), "left_anti").withColumn("old_accountno", F.col("accountno"))
    clashing = counted.join(shared, _null_safe(counted, shared, KEY), "left_semi")
    placed = number_within(clashing, KEY, _keeping_order(), "place")
    keeping = placed.filter("place = 1").withColumn("old_accountno", F.col("accountno"))
    moving = number_within(
        placed.filter("place > 1"), ["borrowernumber"], [F.asc_nulls_first("accountno"), F.asc("place")], "later"
    )
    top = max_accountno(t, moving.select("borrowernumber"))
    moved = (
        moving.join(top, "borrowernumber", "left")
        .withColumn("old_accountno", F.col("accountno"))
        .withColumn("accountno", (F.coalesce("max_accountno", F.lit(0)) + F.col("later")).cast("int"))
    )
    columns = [*LEDGER_COLUMNS, "old_accountno", "copies"]
    lines = alone.select(*columns).unionByName(keeping.select(*columns)).unionByName(moved.select(*columns))

    # One link per key; the link table promises no more, but a copy must not double a line.
    given = t.accountlines_fees.groupBy(*KEY).agg(
        F.min(F.struct("year", "fees", "collector", "receipt_number")).alias("link"), F.count(F.lit(1)).alias("links")
    )
    text = F.when(F.col("accounttype") == "fee", F.coalesce("description", F.lit("")))
    month, year = (F.regexp_extract(text, PERIOD_IN_TEXT, i).try_cast("int") for i in (1, 2))
    from_text = F.when(month.isNotNull(), F.struct(year.alias("year"), month.alias("fees")))
    from_date = F.when(
        text.isNotNull() & F.col("date").isNotNull(), F.struct(F.year("date").alias("year"), F.month("date").alias("fees"))
    )
    period = F.coalesce(from_text, from_date)
    new = F.when(
        period.isNotNull(),
        F.struct(period["year"].alias("year"), period["fees"].alias("fees"), F.lit("").alias("collector"), F.lit(0).alias("receipt_number")),
    )
    linked = cut_lineage(
        lines.join(given, KEY, "left").withColumn("link", F.coalesce("link", new)).drop("links")
    )
    links = linked.filter("link IS NOT NULL").select(*KEY, "link.*").select(*LINK_COLUMNS)
    orphans = t.accountlines_fees.join(linked.select(*KEY), KEY, "left_anti").withColumn("reason", F.lit("no ledger line"))
    extra = given.filter("links > 1").select(*KEY, "link.*").withColumn("reason", F.lit("repeated link"))
    return RepairedLedger(
        lines=linked.select(*LEDGER_COLUMNS, "old_accountno", "link.year", "link.fees"),
        links=links,
        repeated=linked.filter("copies > 1").select(
            *[F.col("old_accountno").alias(c) if c == "accountno" else c for c in LEDGER_COLUMNS],
            (F.col("copies") - 1).alias("merged"),
            F.lit("repeated line").alias("reason"),
        ),
        removed=orphans.unionByName(extra.select(*orphans.columns)),
    )


def run_repair_ledger(spark: SparkSession, path: str) -> DataFrame:
    return repair_ledger(load_tables(spark, path)).lines.select(
        "borrowernumber", "accountno", "old_accountno", "date", "amount", "description", "accounttype",
        "amountoutstanding", "year", "fees",
    )


# Independent SQL (DuckDB dialect). Its patterns have no look-behind, so digits
# around a period are matched and left out.
REPAIR_LEDGER_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM accountlines),
p AS (SELECT *, row_number() OVER (PARTITION BY borrowernumber, accountno ORDER BY
        CASE WHEN accounttype = 'fee' THEN 0 WHEN accounttype = 'Pay' THEN 1 ELSE 2 END, "timestamp" NULLS FIRST,
        date NULLS FIRST, amount NULLS FIRST, description NULLS FIRST, accounttype NULLS FIRST,
        amountoutstanding NULLS FIRST, notify_id NULLS FIRST, notify_level NULLS FIRST) AS place FROM l),
top AS (SELECT borrowernumber, max(accountno) AS mx FROM (
          SELECT borrowernumber, accountno FROM accountlines
          UNION ALL SELECT borrowernumber, accountno FROM accountlines_fees) GROUP BY borrowernumber),
n AS (SELECT p.*, top.mx + row_number() OVER (PARTITION BY p.borrowernumber, p.place > 1 ORDER BY p.accountno, p.place) AS moved
      FROM p JOIN top ON top.borrowernumber = p.borrowernumber),
k AS (SELECT *, CASE WHEN place = 1 THEN accountno ELSE moved END AS number,
             regexp_extract(coalesce(description, ''), '(?:^|[^0-9])(0?[1-9]|1[0-2])-([0-9]{4})(?:$|[^0-9])', ['m', 'y']) AS found
      FROM n)
SELECT k.borrowernumber, CAST(number AS INTEGER) AS accountno, k.accountno AS old_accountno, date, amount, description,
       accounttype, amountoutstanding,
       CASE WHEN f.year IS NOT NULL THEN f.year WHEN accounttype = 'fee' THEN coalesce(TRY_CAST(found.y AS INTEGER), year(date)) END AS year,
       CASE WHEN f.year IS NOT NULL THEN f.fees WHEN accounttype = 'fee' THEN coalesce(TRY_CAST(found.m AS INTEGER), month(date)) END AS fees
FROM k LEFT JOIN accountlines_fees f ON f.borrowernumber = k.borrowernumber AND f.accountno = k.number
"""
