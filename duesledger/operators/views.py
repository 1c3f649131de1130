"""Read-only views of the dues ledger: collectors, open fees, next periods,
work lists, member profiles, statements and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..sources.schemas import MONEY, TOTAL
from ..sources.tables import Tables, load_tables
from .common import (
    KEY,
    collector_attributes,
    collector_members,
    open_fees,
)

DEFAULT_COLLECTOR = "Ventanilla"
DEFAULT_YEAR = 2011
DEFAULT_MONTH = 6
DEFAULT_AS_OF = dt.date(2011, 6, 15)


def collectors(t: Tables) -> DataFrame:
    """Distinct collector names as stored ('Lito' and 'lito ' are two names)."""
    return (
        collector_attributes(t)
        .filter(F.col("cobrador").isNotNull())
        .select("cobrador")
        .distinct()
    )


def open_periods(t: Tables, limit: int = 12) -> DataFrame:
    """The most recent periods with an open dues fee, newest first (top-k)."""
    return (
        open_fees(t)
        .select("year", "fees")
        .distinct()
        .orderBy(F.col("year").desc(), F.col("fees").desc())
        .limit(limit)
    )


def category_fees(t: Tables) -> DataFrame:
    """Every category with its dues settings, when it has any."""
    return t.categories.join(t.categories_fees, "categorycode", "left").select(
        "categorycode", "description", "fee_amount", "fees_by_year"
    )


def member_collector(t: Tables) -> DataFrame:
    """One row per collector attribute row: member and collector as stored."""
    return collector_attributes(t)


def open_debts(t: Tables) -> DataFrame:
    """Every ledger line with an amount outstanding, of any type."""
    return t.accountlines.filter(F.col("amountoutstanding") > 0).select(
        "borrowernumber", "accountno", F.col("amountoutstanding").alias("amount"), "description"
    )


def open_fee_lists(t: Tables, legacy: bool = False, members: DataFrame | None = None) -> DataFrame:
    """Per member: open fees as a sorted nested list and their exact total
    (``legacy=True``: the total the old screens printed, adding display
    texts, so '1,234.50' counts as 1). With ``members``, only their fees are
    grouped."""
    line = F.struct(
        F.col("accountno"),
        F.col("amountoutstanding").alias("amount"),
        F.col("description"),
    )
    amount = X.display_number("amountoutstanding") if legacy else F.col("amountoutstanding")
    fees = open_fees(t)
    if members is not None:
        fees = fees.join(members.select("borrowernumber"), "borrowernumber", "left_semi")
    return fees.groupBy("borrowernumber").agg(
        F.sort_array(F.collect_list(line)).alias("lines"),
        F.sum(amount).cast(TOTAL).alias("total"),
    )


def next_fee_period(t: Tables) -> DataFrame:
    """Next dues period of every member.

    With linked history: one month after the latest linked (year, month).
    Without: the integer parts before and after the first '-' of the smallest
    'ult_pago' text, not advanced (the stored value is the period to charge).
    """
    history = (
        t.accountlines_fees.filter(F.col("fees").between(1, 12))
        .groupBy("borrowernumber")
        .agg(F.max(X.period_start("year", "fees")).alias("last_fee"))
    )
    paid = (
        t.borrower_attributes.filter(X.code_is("code", X.LAST_PAID_CODE))
        .groupBy("borrowernumber")
        .agg(F.min("attribute").alias("ult_pago"))
    )
    parts = F.split(F.col("ult_pago"), "-", 2)
    nxt = F.add_months(F.col("last_fee"), 1)
    return (
        t.borrowers.select("borrowernumber")
        .join(history, "borrowernumber", "left")
        .join(paid, "borrowernumber", "left")
        .select(
            "borrowernumber",
            "last_fee",
            F.when(F.col("last_fee").isNotNull(), F.year(nxt))
            .otherwise(F.get(parts, 1).try_cast("int"))
            .alias("new_year"),
            F.when(F.col("last_fee").isNotNull(), F.month(nxt))
            .otherwise(F.get(parts, 0).try_cast("int"))
            .alias("new_period"),
        )
    )


def member_open_fees(t: Tables, legacy: bool = False) -> DataFrame:
    """Per member with open fees: nested lines, total, next period text
    'M/YYYY' and the member's smallest collector name. ``legacy`` gives the
    totals of the old screens, as in :func:`open_fee_lists`."""
    nxt = next_fee_period(t).select(
        "borrowernumber",
        F.concat(
            F.col("new_period").cast("string"), F.lit("/"), F.col("new_year").cast("string")
        ).alias("next_fee"),
    )
    coll = collector_attributes(t).groupBy("borrowernumber").agg(F.min("cobrador").alias("cobrador"))
    return (
        open_fee_lists(t, legacy)
        .join(nxt, "borrowernumber", "left")
        .join(coll, "borrowernumber", "left")
        .select("borrowernumber", "lines", "total", "next_fee", "cobrador")
    )


def collector_worklist(t: Tables, collector: str = DEFAULT_COLLECTOR, legacy: bool = False) -> DataFrame:
    """Members of one collector with open fees: one row per matching
    attribute row, fees listed (sorted) and totalled.

    Fees of other collectors' members are left out before any list is built.
    """
    members = collector_members(t, collector).select("borrowernumber")
    people = t.borrowers.select("borrowernumber", "firstname", "surname", "cardnumber")
    return (
        members.join(open_fee_lists(t, legacy, members), "borrowernumber", "inner")
        .join(people, "borrowernumber", "inner")
        .select("borrowernumber", "firstname", "surname", "cardnumber", "lines", "total")
    )


def payment_preview(t: Tables) -> DataFrame:
    """Total typed per (form, member) on the payment form before posting."""
    f = t.payment_fields
    parts = F.split(F.col("field"), "_")
    member = X.digits_as(F.get(parts, 1), "bigint")
    fields = f.filter(
        F.col("field").startswith("monto_") & (F.size(parts) >= 3) & member.isNotNull()
    ).select(
        "form_id",
        member.alias("borrowernumber"),
        F.coalesce(X.plain_decimal("value"), F.lit(0).cast(MONEY)).alias("amount"),
    )
    return fields.groupBy("form_id", "borrowernumber").agg(
        F.sum("amount").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("fields")
    )


def member_profile(t: Tables) -> DataFrame:
    """Identity, contact, category, branch name and child flag of every member."""
    cats = t.categories.select(
        "categorycode", F.col("description").alias("category"), "category_type"
    )
    return (
        t.borrowers.join(cats, "categorycode", "left")
        .join(t.branches, "branchcode", "left")
        .select(
            "borrowernumber",
            "cardnumber",
            "firstname",
            "surname",
            "address",
            "address2",
            "city",
            "zipcode",
            "country",
            "phone",
            "email",
            "categorycode",
            "category",
            "branchname",
            (F.col("category_type") == "C").alias("is_child"),
        )
    )


def account_statement(t: Tables) -> DataFrame:
    """Every ledger line as a statement line with credit and debit flags."""
    return t.accountlines.select(
        "borrowernumber",
        "accountno",
        "date",
        "description",
        "amount",
        "amountoutstanding",
        (F.col("amount") < 0).alias("is_credit"),
        (F.col("amount") > 0).alias("is_debit"),
        (F.col("amountoutstanding") < 0).alias("outstanding_credit"),
    )


def statement_totals(t: Tables) -> DataFrame:
    """Total debt of every member over all ledger lines (0 with no lines)."""
    per_member = t.accountlines.groupBy("borrowernumber").agg(
        F.sum("amountoutstanding").alias("due"), F.count(F.lit(1)).alias("n")
    )
    total = F.coalesce(F.col("due"), F.lit(0)).cast(TOTAL)
    return (
        t.borrowers.select("borrowernumber")
        .join(per_member, "borrowernumber", "left")
        .select(
            "borrowernumber",
            total.alias("total_due"),
            (total < 0).alias("in_credit"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("lines"),
        )
    )


def fee_line_lookup(t: Tables, keys: DataFrame) -> DataFrame:
    """Ledger lines of the requested keys with their period and receipt data."""
    wanted = keys.select(*KEY).distinct()
    return (
        t.accountlines.join(wanted, KEY, "inner")
        .join(t.accountlines_fees.select(*KEY, "year", "fees", "receipt_number"), KEY, "inner")
        .select(
            "borrowernumber",
            "accountno",
            "description",
            "accounttype",
            "amount",
            "amountoutstanding",
            "year",
            "fees",
            "receipt_number",
        )
    )


def period_fee_keys(t: Tables, payload: str = "6_2011") -> DataFrame:
    """Keys of the open dues fees of period 'M_Y' with their outstanding."""
    month, year = parse_period_payload(payload)
    return (
        open_fees(t)
        .filter((F.col("year") == year) & (F.col("fees") == month))
        .groupBy(*KEY)
        .agg(F.sum("amountoutstanding").cast(TOTAL).alias("outstanding"))
    )


def parse_period_payload(payload: str) -> tuple[int, int]:
    """'M_Y' -> (M, Y): the integer parts of a period-deletion payload."""
    parts = payload.split("_")
    month = _leading_int(parts[0]) if parts else 0
    year = _leading_int(parts[1]) if len(parts) > 1 else 0
    return month, year


def _leading_int(text: str) -> int:
    digits = ""
    for ch in text.strip():
        if ch.isdigit() or (ch in "+-" and not digits):
            digits += ch
        else:
            break
    try:
        return int(digits)
    except ValueError:
        return 0


def resolve_members(t: Tables, queries: DataFrame, gram: int = 3) -> DataFrame:
    """Resolve free-text queries to one member: exact card number first,
    else the lowest borrowernumber whose lower-cased surname contains the
    lower-cased query ('%' and '_' are plain characters).

    Surnames are first reduced to distinct ones with their lowest member. A
    query of up to ``gram`` characters is looked up among all parts of that
    length, each kept once with its lowest member; a longer one meets the
    surnames that hold its first ``gram`` characters and is then compared in
    full. No step pairs every query with every surname.
    """
    qs = queries.select(F.col("q").cast("string").alias("q")).filter(F.col("q").isNotNull()).distinct()
    people = t.borrowers.select("borrowernumber", "firstname", "surname", "cardnumber")

    by_card = qs.join(people, qs.q == people.cardnumber, "inner").select(
        "q", "borrowernumber", F.lit(0).alias("prio")
    )

    names = (
        people.filter(F.col("surname").isNotNull())
        .groupBy(F.lower("surname").alias("lname"))
        .agg(F.min("borrowernumber").alias("borrowernumber"))
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length("lname"), F.lit(1)))
    parts = F.flatten(
        F.transform(starts, lambda i: F.array(*[F.substring(F.col("lname"), i, F.lit(n)) for n in range(gram + 1)]))
    )
    held = names.select("borrowernumber", "lname", F.explode(F.array_distinct(parts)).alias("part"))
    q_low = qs.select("q", F.lower("q").alias("lq"))

    by_short = (
        held.groupBy(F.col("part").alias("lq"))
        .agg(F.min("borrowernumber").alias("borrowernumber"))
        .join(q_low.filter(F.length("lq") <= gram), "lq", "inner")
        .select("q", "borrowernumber", F.lit(1).alias("prio"))
    )
    by_long = (
        q_low.filter(F.length("lq") > gram)
        .withColumn("part", F.substring("lq", 1, gram))
        .join(held.filter(F.length("part") == gram), "part", "inner")
        .filter(F.col("lname").contains(F.col("lq")))
        .select("q", "borrowernumber", F.lit(1).alias("prio"))
    )
    best = (
        by_card.unionByName(by_long)
        .unionByName(by_short)
        .groupBy("q")
        .agg(F.min(F.struct("prio", "borrowernumber")).alias("best"))
        .select("q", F.col("best.borrowernumber").alias("borrowernumber"))
    )
    return best.join(people, "borrowernumber", "inner").select(
        "q", "borrowernumber", "firstname", "surname", "cardnumber"
    )


def legacy_worklist(t: Tables, collector: str = DEFAULT_COLLECTOR) -> DataFrame:
    """Old-style list of one collector's open old-type ('A') charges."""
    charges = t.accountlines.filter(
        (F.col("accounttype") == "A") & (F.col("amountoutstanding") > 0)
    ).select("borrowernumber", "accountno", "description", "amountoutstanding")
    return (
        charges.join(collector_members(t, collector), "borrowernumber", "inner")
        .join(t.borrowers, "borrowernumber", "inner")
        .join(t.categories.select("categorycode", "enrolmentfee"), "categorycode", "inner")
        .select(
            "borrowernumber",
            "accountno",
            "description",
            "surname",
            "firstname",
            "cardnumber",
            X.money_text("amountoutstanding").alias("amount"),
            "cobrador",
            X.money_text("enrolmentfee").alias("montocuota"),
            "address",
            "city",
        )
    )


def legacy_eligible(t: Tables, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Old-style eligibility: no 'A' line dated in the month, enrolled by the
    month (by enrolment month), category with a fee above 0."""
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month // 12), month % 12 + 1, 1)
    charged = t.accountlines.filter(
        (F.col("accounttype") == "A") & (F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(nxt))
    ).select("borrowernumber")
    paying = t.categories.filter(F.col("enrolmentfee") > 0).select("categorycode", "enrolmentfee")
    return (
        t.borrowers.filter(X.month_start("dateenrolled") <= F.lit(first))
        .join(paying, "categorycode", "inner")
        .join(charged, "borrowernumber", "left_anti")
        .select("borrowernumber", "enrolmentfee")
    )


# Runners: read the tables under ``path`` and run with the default arguments.


def run_collectors(spark: SparkSession, path: str) -> DataFrame:
    return collectors(load_tables(spark, path))


def run_open_periods(spark: SparkSession, path: str) -> DataFrame:
    return open_periods(load_tables(spark, path))


def run_category_fees(spark: SparkSession, path: str) -> DataFrame:
    return category_fees(load_tables(spark, path))


def run_member_collector(spark: SparkSession, path: str) -> DataFrame:
    return member_collector(load_tables(spark, path))


def run_open_debts(spark: SparkSession, path: str) -> DataFrame:
    return open_debts(load_tables(spark, path))


def run_next_fee_period(spark: SparkSession, path: str) -> DataFrame:
    return next_fee_period(load_tables(spark, path))


def run_member_open_fees(spark: SparkSession, path: str) -> DataFrame:
    return member_open_fees(load_tables(spark, path))


def run_collector_worklist(
    spark: SparkSession, path: str, collector: str = DEFAULT_COLLECTOR
) -> DataFrame:
    return collector_worklist(load_tables(spark, path), collector)


def run_payment_preview(spark: SparkSession, path: str) -> DataFrame:
    return payment_preview(load_tables(spark, path))


def run_member_profile(spark: SparkSession, path: str) -> DataFrame:
    return member_profile(load_tables(spark, path))


def run_account_statement(spark: SparkSession, path: str) -> DataFrame:
    return account_statement(load_tables(spark, path))


def run_statement_totals(spark: SparkSession, path: str) -> DataFrame:
    return statement_totals(load_tables(spark, path))


def run_period_fee_keys(spark: SparkSession, path: str, payload: str = "6_2011") -> DataFrame:
    return period_fee_keys(load_tables(spark, path), payload)


def run_legacy_worklist(
    spark: SparkSession, path: str, collector: str = DEFAULT_COLLECTOR
) -> DataFrame:
    return legacy_worklist(load_tables(spark, path), collector)


def run_legacy_eligible(spark: SparkSession, path: str) -> DataFrame:
    return legacy_eligible(load_tables(spark, path))


# Independent SQL (DuckDB dialect) stating what the views above return,
# with their default arguments, over the tables registered under their names.

OPEN_FEE_JOIN = (
    "accountlines a JOIN accountlines_fees f "
    "ON a.borrowernumber = f.borrowernumber AND a.accountno = f.accountno "
    "AND a.accounttype = 'fee' AND a.amountoutstanding > 0"
)

COLLECTORS_SQL = """
SELECT DISTINCT attribute AS cobrador FROM borrower_attributes
WHERE lower(code) = 'cobrador' AND attribute IS NOT NULL
"""

OPEN_PERIODS_SQL = f"""
SELECT DISTINCT f.year, f.fees FROM {OPEN_FEE_JOIN}
ORDER BY f.year DESC, f.fees DESC LIMIT 12
"""

CATEGORY_FEES_SQL = """
SELECT c.categorycode, c.description, cf.fee_amount, cf.fees_by_year
FROM categories c LEFT JOIN categories_fees cf ON c.categorycode = cf.categorycode
"""

MEMBER_COLLECTOR_SQL = """
SELECT borrowernumber, attribute AS cobrador FROM borrower_attributes WHERE lower(code) = 'cobrador'
"""

OPEN_DEBTS_SQL = """
SELECT borrowernumber, accountno, amountoutstanding AS amount, description
FROM accountlines WHERE amountoutstanding > 0
"""

ACCOUNT_STATEMENT_SQL = """
SELECT borrowernumber, accountno, date, description, amount, amountoutstanding,
       amount < 0 AS is_credit, amount > 0 AS is_debit, amountoutstanding < 0 AS outstanding_credit
FROM accountlines
"""

STATEMENT_TOTALS_SQL = """
SELECT b.borrowernumber, COALESCE(s.due, 0) AS total_due, COALESCE(s.due, 0) < 0 AS in_credit,
       COALESCE(s.n, 0) AS lines
FROM borrowers b LEFT JOIN (
  SELECT borrowernumber, SUM(amountoutstanding) AS due, COUNT(*) AS n FROM accountlines GROUP BY borrowernumber
) s ON b.borrowernumber = s.borrowernumber
"""

MEMBER_PROFILE_SQL = """
SELECT b.borrowernumber, b.cardnumber, b.firstname, b.surname, b.address, b.address2, b.city,
       b.zipcode, b.country, b.phone, b.email, b.categorycode, c.description AS category,
       br.branchname, c.category_type = 'C' AS is_child
FROM borrowers b LEFT JOIN categories c ON b.categorycode = c.categorycode
LEFT JOIN branches br ON b.branchcode = br.branchcode
"""

PERIOD_FEE_KEYS_SQL = f"""
SELECT a.borrowernumber, a.accountno, SUM(a.amountoutstanding) AS outstanding
FROM {OPEN_FEE_JOIN} WHERE f.year = 2011 AND f.fees = 6
GROUP BY a.borrowernumber, a.accountno
"""

LEGACY_ELIGIBLE_SQL = """
SELECT b.borrowernumber, c.enrolmentfee
FROM borrowers b JOIN categories c ON b.categorycode = c.categorycode
WHERE c.enrolmentfee > 0 AND date_trunc('month', b.dateenrolled) <= DATE '2011-06-01'
  AND NOT EXISTS (SELECT 1 FROM accountlines a WHERE a.borrowernumber = b.borrowernumber
                  AND a.accounttype = 'A' AND a.date >= DATE '2011-06-01' AND a.date < DATE '2011-07-01')
"""

LEGACY_WORKLIST_SQL = """
SELECT a.borrowernumber, a.accountno, a.description, b.surname, b.firstname, b.cardnumber,
       format('{:,.2f}', a.amountoutstanding) AS amount, ba.attribute AS cobrador,
       format('{:,.2f}', c.enrolmentfee) AS montocuota, b.address, b.city
FROM accountlines a
JOIN borrower_attributes ba ON ba.borrowernumber = a.borrowernumber AND lower(ba.code) = 'cobrador'
     AND lower(rtrim(ba.attribute)) = 'ventanilla'
JOIN borrowers b ON b.borrowernumber = a.borrowernumber
JOIN categories c ON c.categorycode = b.categorycode
WHERE a.accounttype = 'A' AND a.amountoutstanding > 0
"""

NEXT_FEE_PERIOD_SQL = """
WITH h AS (SELECT borrowernumber, max(make_date(year, fees, 1)) AS last_fee
           FROM accountlines_fees WHERE fees BETWEEN 1 AND 12 GROUP BY borrowernumber),
     p AS (SELECT borrowernumber, min(attribute) AS t FROM borrower_attributes
           WHERE lower(code) = 'ult_pago' GROUP BY borrowernumber)
SELECT b.borrowernumber, h.last_fee,
       CASE WHEN h.last_fee IS NOT NULL THEN year(h.last_fee + INTERVAL 1 MONTH)
            ELSE TRY_CAST(CASE WHEN strpos(p.t, '-') > 0 THEN substr(p.t, strpos(p.t, '-') + 1) END AS INTEGER) END AS new_year,
       CASE WHEN h.last_fee IS NOT NULL THEN month(h.last_fee + INTERVAL 1 MONTH)
            ELSE TRY_CAST(CASE WHEN strpos(p.t, '-') > 0 THEN substr(p.t, 1, strpos(p.t, '-') - 1) ELSE p.t END AS INTEGER) END AS new_period
FROM borrowers b LEFT JOIN h ON b.borrowernumber = h.borrowernumber
LEFT JOIN p ON b.borrowernumber = p.borrowernumber
"""

_LINES = (
    "list(struct_pack(accountno := a.accountno, amount := a.amountoutstanding, description := a.description) "
    "ORDER BY a.accountno NULLS FIRST, a.amountoutstanding NULLS FIRST, a.description NULLS FIRST)"
)

COLLECTOR_WORKLIST_SQL = f"""
WITH per AS (SELECT a.borrowernumber, {_LINES} AS lines, SUM(a.amountoutstanding) AS total
             FROM {OPEN_FEE_JOIN} GROUP BY a.borrowernumber)
SELECT b.borrowernumber, b.firstname, b.surname, b.cardnumber, per.lines, per.total
FROM borrower_attributes ba JOIN per ON per.borrowernumber = ba.borrowernumber
JOIN borrowers b ON b.borrowernumber = ba.borrowernumber
WHERE lower(ba.code) = 'cobrador' AND lower(rtrim(ba.attribute)) = 'ventanilla'
"""

MEMBER_OPEN_FEES_SQL = f"""
WITH per AS (SELECT a.borrowernumber, {_LINES} AS lines, SUM(a.amountoutstanding) AS total
             FROM {OPEN_FEE_JOIN} GROUP BY a.borrowernumber),
nf AS ({NEXT_FEE_PERIOD_SQL}),
coll AS (SELECT borrowernumber, min(attribute) AS cobrador FROM borrower_attributes
         WHERE lower(code) = 'cobrador' GROUP BY borrowernumber)
SELECT per.borrowernumber, per.lines, per.total,
       CAST(nf.new_period AS VARCHAR) || '/' || CAST(nf.new_year AS VARCHAR) AS next_fee, coll.cobrador
FROM per LEFT JOIN nf ON nf.borrowernumber = per.borrowernumber
LEFT JOIN coll ON coll.borrowernumber = per.borrowernumber
"""

PAYMENT_PREVIEW_SQL = """
SELECT form_id, CAST(split_part(field, '_', 2) AS BIGINT) AS borrowernumber,
       SUM(CASE WHEN regexp_matches(trim(value), '^[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(trim(value) AS DECIMAL(18,2))
                ELSE 0 END) AS total,
       COUNT(*) AS fields
FROM payment_fields
WHERE starts_with(field, 'monto_') AND len(string_split(field, '_')) >= 3
  AND regexp_matches(split_part(field, '_', 2), '^[0-9]+$') AND TRY_CAST(split_part(field, '_', 2) AS BIGINT) IS NOT NULL
GROUP BY ALL
"""
