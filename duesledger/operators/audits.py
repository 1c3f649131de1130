"""Data-quality audits of the ledger, the attribute bag and the staging table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..plans.delta import row_mark
from ..sources.schemas import LEDGER_COLUMNS
from ..sources.tables import Tables, load_tables
from .common import KEY, collector_attributes, last_paid_attributes
from .numbering import shuffle_partitions
from .views import DEFAULT_AS_OF

# Declared limits of the period link table.
COLLECTOR_WIDTH = 10
ACCOUNTNO_MAX = 32767


def ledger_key_violations(t: Tables) -> DataFrame:
    """Every violation of the declared keys and limits of both ledger tables,
    one row per (table, key, rule) with the number of rows involved.

    Both tables are read once and counted together per key. A key with a null
    matches no other row, so its links are orphans and its fees lack a link."""
    flag = lambda condition: F.when(condition, 1).otherwise(0)
    none = F.lit(0)
    ledger = t.accountlines.select(
        *KEY,
        F.lit(1).alias("ledger"),
        flag(F.col("accounttype") == "fee").alias("fee"),
        *[none.alias(name) for name in ("link", "long", "month")],
    )
    links = t.accountlines_fees.select(
        *KEY,
        none.alias("ledger"),
        none.alias("fee"),
        F.lit(1).alias("link"),
        flag(F.length("collector") > COLLECTOR_WIDTH).alias("long"),
        flag(~F.col("fees").between(1, 12)).alias("month"),
    )
    keys = ledger.unionByName(links).groupBy(*KEY).agg(
        *[F.sum(name).alias(name) for name in ("ledger", "fee", "link", "long", "month")]
    )
    null_key = F.col("borrowernumber").isNull() | F.col("accountno").isNull()
    out_of_range = ~F.col("accountno").between(1, ACCOUNTNO_MAX)

    def rule(table: str, name: str, rows: str, condition: F.Column) -> F.Column:
        return F.struct(
            F.lit(table).alias("table"), F.lit(name).alias("rule"), F.when(condition, F.col(rows)).alias("rows")
        )

    rules = [
        r
        for table, rows in (("accountlines", "ledger"), ("accountlines_fees", "link"))
        for r in (
            rule(table, "duplicate_key", rows, ~null_key & (F.col(rows) > 1)),
            rule(table, "null_key", rows, null_key),
            rule(table, "accountno_range", rows, out_of_range),
        )
    ] + [
        rule("accountlines_fees", "collector_too_long", "long", F.lit(True)),
        rule("accountlines_fees", "bad_month", "month", F.lit(True)),
        rule("accountlines_fees", "orphan_link", "link", null_key | (F.col("ledger") == 0)),
        rule("accountlines", "missing_link", "fee", null_key | (F.col("link") == 0)),
    ]
    broken = F.filter(F.array(*rules), lambda r: r["rows"] > 0)
    return keys.select(*KEY, F.explode(broken).alias("r")).select("r.table", *KEY, "r.rule", "r.rows")


def ledger_reconciliation(t: Tables) -> DataFrame:
    """Per member: ledger vs link-table figures and whether they agree.

    Both tables are read once and dealt out by key before anything is counted, so
    that a task only holds its share of the keys, whatever the size of the files.
    Identical ledger rows have the same key and row mark."""
    none = F.lit(0)
    flag = lambda condition: F.when(condition, 1).otherwise(0)
    ledger = t.accountlines.select(
        *KEY,
        row_mark().alias("row"),
        flag(F.col("accounttype") == "fee").alias("fee"),
        flag(F.col("amountoutstanding") < 0).alias("negative_outstanding"),
        none.alias("link_rows"),
    )
    links = t.accountlines_fees.select(
        *KEY,
        F.lit(None).cast("long").alias("row"),
        none.alias("fee"),
        none.alias("negative_outstanding"),
        F.lit(1).alias("link_rows"),
    )
    rows = ledger.unionByName(links)
    counts = ["ledger_rows", "link_rows", "repeated_rows", "negative_outstanding"]
    keys = rows.repartition(shuffle_partitions(rows), *KEY).groupBy(*KEY).agg(
        F.count("row").alias("ledger_rows"),
        F.sum("link_rows").alias("link_rows"),
        (F.count("row") - F.count_distinct("row")).alias("repeated_rows"),
        F.sum("negative_outstanding").alias("negative_outstanding"),
        F.max("fee").alias("fee"),
    )
    # A key with a null matches no row of the other table.
    whole = F.col("borrowernumber").isNotNull() & F.col("accountno").isNotNull()
    linked = whole & (F.col("link_rows") > 0)
    per_member = keys.select(
        "borrowernumber",
        *counts,
        F.when(linked, F.col("fee")).otherwise(0).alias("linked_fees"),
        F.when(linked, 0).otherwise(F.col("fee")).alias("unlinked_fees"),
        F.when(whole & (F.col("ledger_rows") > 0), 0).otherwise(F.col("link_rows")).alias("orphan_links"),
    )
    figures = [
        "ledger_rows", "link_rows", "linked_fees", "unlinked_fees", "orphan_links", "repeated_rows", "negative_outstanding"
    ]
    out = per_member.groupBy("borrowernumber").agg(*[F.sum(c).alias(c) for c in figures])
    ok = (F.col("unlinked_fees") == 0) & (F.col("orphan_links") == 0) & (F.col("repeated_rows") == 0)
    return out.withColumn("ok", ok)


def collector_name_audit(t: Tables) -> DataFrame:
    """Collector names in use that are not exactly on the official list,
    with the likely reason: case or blanks, a cut name, or unknown.

    The cut-name test ('an official name starts with it') joins on the
    official names' prefixes, a set bounded by the name lengths.
    """
    official = t.authorised_values.filter(F.col("category") == "Cobrador").select(
        F.col("authorised_value").alias("official")
    ).filter(F.col("official").isNotNull())
    used = (
        collector_attributes(t)
        .select(F.lit("attribute").alias("source"), F.col("cobrador").alias("name"))
        .unionByName(
            t.accountlines_fees.filter(F.col("collector") != "").select(
                F.lit("link").alias("source"), F.col("collector").alias("name")
            )
        )
        .unionByName(
            t.import_acountlines.filter(
                (F.col("cobrador") != "") & ~X.is_receipt_number("cobrador")
            ).select(F.lit("import").alias("source"), F.col("cobrador").alias("name"))
        )
        .filter(F.col("name").isNotNull())
    )
    per = used.groupBy("source", "name").agg(F.count(F.lit(1)).alias("uses"))
    exact = official.select(F.col("official").alias("name")).distinct()
    odd = per.join(exact, "name", "left_anti")
    folded = official.select(X.name_key("official").alias("__key")).distinct().withColumn("__fold", F.lit(True))
    prefixes = official.select(
        F.explode(
            F.transform(F.sequence(F.lit(1), F.length("official")), lambda i: F.substring(F.col("official"), 1, i))
        ).alias("__prefix")
    ).distinct().withColumn("__cut", F.lit(True))
    return (
        odd.withColumn("__key", X.name_key("name"))
        .join(folded, "__key", "left")
        .join(prefixes, F.col("name") == F.col("__prefix"), "left")
        .select(
            "source",
            "name",
            "uses",
            F.when(F.col("__fold").isNotNull(), "case_or_blanks")
            .when(F.col("__cut").isNotNull(), "prefix")
            .otherwise("unknown")
            .alias("match"),
        )
    )


def ult_pago_audit(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """State of every member's last-paid attribute: missing, unreadable,
    conflict, future or valid, with the parsed month."""
    current = dt.date(as_of.year, as_of.month, 1)
    per = last_paid_attributes(t).groupBy("borrowernumber").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_distinct("paid_month").alias("__months"),
        F.max("paid_month").alias("__month"),
    )
    state = (
        F.when(F.coalesce(F.col("values"), F.lit(0)) == 0, "missing")
        .when(F.col("__months") == 0, "unreadable")
        .when(F.col("__months") > 1, "conflict")
        .when(F.col("__month") > F.lit(current), "future")
        .otherwise("valid")
    )
    return (
        t.borrowers.select("borrowernumber")
        .join(per, "borrowernumber", "left")
        .select(
            "borrowernumber",
            F.coalesce(F.col("values"), F.lit(0)).cast("long").alias("values"),
            state.alias("state"),
        )
        .join(per.select("borrowernumber", "__month"), "borrowernumber", "left")
        .select(
            "borrowernumber",
            "values",
            "state",
            F.when(F.col("state").isin("valid", "future"), F.col("__month")).alias("period"),
        )
    )


def overpaid_fees(t: Tables) -> DataFrame:
    """Dues fees with negative outstanding (credit), once per distinct row."""
    rows = t.accountlines.filter(
        (F.col("accounttype") == "fee") & (F.col("amountoutstanding") < 0)
    ).select(*LEDGER_COLUMNS).distinct()
    return (
        rows.join(t.accountlines_fees.select(*KEY, "year", "fees"), KEY, "left")
        .join(t.borrowers.select("borrowernumber", "cardnumber"), "borrowernumber", "left")
        .select(
            *KEY,
            "cardnumber",
            "year",
            "fees",
            "amount",
            (-F.col("amountoutstanding")).alias("credit"),
        )
    )


def last_paid_vs_ledger(t: Tables) -> DataFrame:
    """Stored last-paid month against the latest settled dues period."""
    stored = last_paid_attributes(t).groupBy("borrowernumber").agg(F.max("paid_month").alias("stored"))
    settled = (
        t.accountlines.filter((F.col("accounttype") == "fee") & (F.col("amountoutstanding") == 0))
        .select(*KEY)
        .join(t.accountlines_fees.select(*KEY, "year", "fees"), KEY, "inner")
        .groupBy("borrowernumber")
        .agg(F.max(X.period_start("year", "fees")).alias("settled"))
    )
    gap = (X.month_index("stored") - X.month_index("settled")).cast("int")
    return (
        stored.join(settled, "borrowernumber", "full")
        .filter(F.col("stored").isNotNull() | F.col("settled").isNotNull())
        .select("borrowernumber", "stored", "settled", gap.alias("gap"), (gap == 0).alias("agree"))
    )


def receipt_number_audit(t: Tables) -> DataFrame:
    """Receipt numbers used by several payment links, and links without one."""
    pay_keys = t.accountlines.filter(F.col("accounttype") == "Pay").select(*KEY).distinct()
    links = t.accountlines_fees.join(pay_keys, KEY, "left_semi")
    reused = (
        links.filter(F.col("receipt_number") > 0)
        .groupBy("receipt_number")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.sort_array(F.collect_set("collector")).alias("collectors"),
        )
        .filter(F.col("links") >= 2)
    )
    missing = links.filter(
        F.col("receipt_number").isNull() | (F.col("receipt_number") == 0)
    ).agg(F.count(F.lit(1)).alias("links")).select(
        F.lit(None).cast("int").alias("receipt_number"),
        "links",
        F.array().cast("array<string>").alias("collectors"),
    )
    return reused.unionByName(missing)


def fee_amount_mismatch(t: Tables) -> DataFrame:
    """Dues fee lines whose amount differs from the category's monthly fee."""
    rows = t.accountlines.filter(F.col("accounttype") == "fee").select(*LEDGER_COLUMNS).distinct()
    return (
        rows.join(t.borrowers.select("borrowernumber", "categorycode"), "borrowernumber", "inner")
        .join(t.categories.select("categorycode", "enrolmentfee"), "categorycode", "inner")
        .filter(~F.col("amount").eqNullSafe(F.col("enrolmentfee")) | F.col("amount").isNull() | F.col("enrolmentfee").isNull())
        .select(*KEY, "date", "amount", "enrolmentfee", "categorycode", "description")
    )


def run_ledger_key_violations(spark: SparkSession, path: str) -> DataFrame:
    return ledger_key_violations(load_tables(spark, path))


def run_ledger_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return ledger_reconciliation(load_tables(spark, path))


def run_collector_name_audit(spark: SparkSession, path: str) -> DataFrame:
    return collector_name_audit(load_tables(spark, path))


def run_ult_pago_audit(spark: SparkSession, path: str) -> DataFrame:
    return ult_pago_audit(load_tables(spark, path))


def run_overpaid_fees(spark: SparkSession, path: str) -> DataFrame:
    return overpaid_fees(load_tables(spark, path))


def run_last_paid_vs_ledger(spark: SparkSession, path: str) -> DataFrame:
    return last_paid_vs_ledger(load_tables(spark, path))


def run_receipt_number_audit(spark: SparkSession, path: str) -> DataFrame:
    return receipt_number_audit(load_tables(spark, path))


def run_fee_amount_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return fee_amount_mismatch(load_tables(spark, path))


# Independent SQL (DuckDB dialect) for the audits above, default arguments.

OVERPAID_FEES_SQL = """
SELECT r.borrowernumber, r.accountno, b.cardnumber, f.year, f.fees, r.amount, -r.amountoutstanding AS credit
FROM (SELECT DISTINCT * FROM accountlines WHERE accounttype = 'fee' AND amountoutstanding < 0) r
LEFT JOIN accountlines_fees f ON f.borrowernumber = r.borrowernumber AND f.accountno = r.accountno
LEFT JOIN borrowers b ON b.borrowernumber = r.borrowernumber
"""

FEE_AMOUNT_MISMATCH_SQL = """
SELECT r.borrowernumber, r.accountno, r.date, r.amount, c.enrolmentfee, b.categorycode, r.description
FROM (SELECT DISTINCT * FROM accountlines WHERE accounttype = 'fee') r
JOIN borrowers b ON b.borrowernumber = r.borrowernumber
JOIN categories c ON c.categorycode = b.categorycode
WHERE r.amount IS DISTINCT FROM c.enrolmentfee OR r.amount IS NULL OR c.enrolmentfee IS NULL
"""

LEDGER_RECONCILIATION_SQL = """
WITH members AS (SELECT borrowernumber FROM accountlines UNION SELECT borrowernumber FROM accountlines_fees),
led AS (SELECT borrowernumber, COUNT(*) AS n, COUNT(*) FILTER (WHERE amountoutstanding < 0) AS neg
        FROM accountlines GROUP BY borrowernumber),
dis AS (SELECT borrowernumber, COUNT(*) AS d FROM (SELECT DISTINCT * FROM accountlines) GROUP BY borrowernumber),
fk AS (SELECT DISTINCT a.borrowernumber, a.accountno,
              EXISTS (SELECT 1 FROM accountlines_fees f WHERE f.borrowernumber = a.borrowernumber AND f.accountno = a.accountno) AS linked
       FROM accountlines a WHERE a.accounttype = 'fee'),
fees AS (SELECT borrowernumber, COUNT(*) FILTER (WHERE linked) AS linked_fees,
                COUNT(*) FILTER (WHERE NOT linked) AS unlinked_fees FROM fk GROUP BY borrowernumber),
lk AS (SELECT f.borrowernumber, COUNT(*) AS link_rows,
              COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accountlines a WHERE a.borrowernumber = f.borrowernumber
                                                 AND a.accountno = f.accountno)) AS orphan_links
       FROM accountlines_fees f GROUP BY f.borrowernumber)
SELECT m.borrowernumber, COALESCE(led.n, 0) AS ledger_rows, COALESCE(lk.link_rows, 0) AS link_rows,
       COALESCE(fees.linked_fees, 0) AS linked_fees, COALESCE(fees.unlinked_fees, 0) AS unlinked_fees,
       COALESCE(lk.orphan_links, 0) AS orphan_links, COALESCE(led.n - dis.d, 0) AS repeated_rows,
       COALESCE(led.neg, 0) AS negative_outstanding,
       COALESCE(fees.unlinked_fees, 0) = 0 AND COALESCE(lk.orphan_links, 0) = 0 AND COALESCE(led.n - dis.d, 0) = 0 AS ok
FROM members m LEFT JOIN led ON led.borrowernumber IS NOT DISTINCT FROM m.borrowernumber
LEFT JOIN dis ON dis.borrowernumber IS NOT DISTINCT FROM m.borrowernumber
LEFT JOIN fees ON fees.borrowernumber IS NOT DISTINCT FROM m.borrowernumber
LEFT JOIN lk ON lk.borrowernumber IS NOT DISTINCT FROM m.borrowernumber
"""

_PAID_MONTHS = """
SELECT borrowernumber,
       CASE WHEN regexp_matches(trim(attribute), '^[0-9]{1,2}-[0-9]{4}$')
                 AND TRY_CAST(split_part(trim(attribute), '-', 1) AS INTEGER) BETWEEN 1 AND 12
            THEN make_date(TRY_CAST(split_part(trim(attribute), '-', 2) AS INTEGER),
                           TRY_CAST(split_part(trim(attribute), '-', 1) AS INTEGER), 1) END AS m
FROM borrower_attributes WHERE lower(code) = 'ult_pago'
"""

ULT_PAGO_AUDIT_SQL = f"""
WITH per AS (SELECT borrowernumber, COUNT(*) AS n, COUNT(DISTINCT m) AS k, max(m) AS mx
             FROM ({_PAID_MONTHS}) GROUP BY borrowernumber),
s AS (SELECT b.borrowernumber, COALESCE(per.n, 0) AS values,
             CASE WHEN COALESCE(per.n, 0) = 0 THEN 'missing' WHEN per.k = 0 THEN 'unreadable'
                  WHEN per.k > 1 THEN 'conflict' WHEN per.mx > DATE '2011-06-01' THEN 'future' ELSE 'valid' END AS state,
             per.mx
      FROM borrowers b LEFT JOIN per ON per.borrowernumber = b.borrowernumber)
SELECT borrowernumber, values, state, CASE WHEN state IN ('valid', 'future') THEN mx END AS period FROM s
"""

LAST_PAID_VS_LEDGER_SQL = f"""
WITH st AS (SELECT borrowernumber, max(m) AS stored FROM ({_PAID_MONTHS}) GROUP BY borrowernumber),
se AS (SELECT a.borrowernumber, max(make_date(f.year, f.fees, 1)) AS settled
       FROM accountlines a JOIN accountlines_fees f ON a.borrowernumber = f.borrowernumber AND a.accountno = f.accountno
       WHERE a.accounttype = 'fee' AND a.amountoutstanding = 0 GROUP BY a.borrowernumber),
j AS (SELECT COALESCE(st.borrowernumber, se.borrowernumber) AS borrowernumber, st.stored, se.settled
      FROM st FULL JOIN se ON st.borrowernumber = se.borrowernumber)
SELECT borrowernumber, stored, settled,
       CAST((year(stored) * 12 + month(stored)) - (year(settled) * 12 + month(settled)) AS INTEGER) AS gap,
       (year(stored) * 12 + month(stored)) - (year(settled) * 12 + month(settled)) = 0 AS agree
FROM j WHERE stored IS NOT NULL OR settled IS NOT NULL
"""

COLLECTOR_NAME_AUDIT_SQL = """
WITH official AS (SELECT authorised_value AS v FROM authorised_values WHERE category = 'Cobrador' AND authorised_value IS NOT NULL),
used AS (
  SELECT 'attribute' AS source, attribute AS name FROM borrower_attributes WHERE lower(code) = 'cobrador'
  UNION ALL SELECT 'link', collector FROM accountlines_fees WHERE collector <> ''
  UNION ALL SELECT 'import', cobrador FROM import_acountlines WHERE cobrador <> '' AND NOT regexp_matches(cobrador, '^-?[0-9.|]*$')),
per AS (SELECT source, name, COUNT(*) AS uses FROM used WHERE name IS NOT NULL GROUP BY ALL)
SELECT source, name, uses,
       CASE WHEN EXISTS (SELECT 1 FROM official o WHERE lower(rtrim(o.v)) = lower(rtrim(per.name))) THEN 'case_or_blanks'
            WHEN EXISTS (SELECT 1 FROM official o WHERE starts_with(o.v, per.name)) THEN 'prefix'
            ELSE 'unknown' END AS match
FROM per WHERE name NOT IN (SELECT v FROM official)
"""

RECEIPT_NUMBER_AUDIT_SQL = """
WITH pl AS (SELECT f.* FROM accountlines_fees f WHERE EXISTS (
              SELECT 1 FROM accountlines a WHERE a.borrowernumber = f.borrowernumber AND a.accountno = f.accountno
              AND a.accounttype = 'Pay'))
SELECT receipt_number, COUNT(*) AS links, list_sort(list(DISTINCT collector) FILTER (WHERE collector IS NOT NULL)) AS collectors
FROM pl WHERE receipt_number > 0 GROUP BY receipt_number HAVING COUNT(*) >= 2
UNION ALL
SELECT CAST(NULL AS INTEGER), COUNT(*), CAST([] AS VARCHAR[]) FROM pl WHERE receipt_number IS NULL OR receipt_number = 0
"""

LEDGER_KEY_VIOLATIONS_SQL = """
SELECT 'accountlines' AS "table", borrowernumber, accountno, 'duplicate_key' AS rule, COUNT(*) AS rows
FROM accountlines WHERE borrowernumber IS NOT NULL AND accountno IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL SELECT 'accountlines_fees', borrowernumber, accountno, 'duplicate_key', COUNT(*)
FROM accountlines_fees WHERE borrowernumber IS NOT NULL AND accountno IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL SELECT 'accountlines', borrowernumber, accountno, 'null_key', COUNT(*)
FROM accountlines WHERE borrowernumber IS NULL OR accountno IS NULL GROUP BY ALL
UNION ALL SELECT 'accountlines_fees', borrowernumber, accountno, 'null_key', COUNT(*)
FROM accountlines_fees WHERE borrowernumber IS NULL OR accountno IS NULL GROUP BY ALL
UNION ALL SELECT 'accountlines', borrowernumber, accountno, 'accountno_range', COUNT(*)
FROM accountlines WHERE accountno NOT BETWEEN 1 AND 32767 GROUP BY ALL
UNION ALL SELECT 'accountlines_fees', borrowernumber, accountno, 'accountno_range', COUNT(*)
FROM accountlines_fees WHERE accountno NOT BETWEEN 1 AND 32767 GROUP BY ALL
UNION ALL SELECT 'accountlines_fees', borrowernumber, accountno, 'collector_too_long', COUNT(*)
FROM accountlines_fees WHERE length(collector) > 10 GROUP BY ALL
UNION ALL SELECT 'accountlines_fees', borrowernumber, accountno, 'bad_month', COUNT(*)
FROM accountlines_fees WHERE fees NOT BETWEEN 1 AND 12 GROUP BY ALL
UNION ALL SELECT 'accountlines_fees', f.borrowernumber, f.accountno, 'orphan_link', COUNT(*)
FROM accountlines_fees f WHERE NOT EXISTS (SELECT 1 FROM accountlines a WHERE a.borrowernumber = f.borrowernumber
                                           AND a.accountno = f.accountno) GROUP BY ALL
UNION ALL SELECT 'accountlines', a.borrowernumber, a.accountno, 'missing_link', COUNT(*)
FROM accountlines a WHERE a.accounttype = 'fee' AND NOT EXISTS (
  SELECT 1 FROM accountlines_fees f WHERE f.borrowernumber = a.borrowernumber AND f.accountno = a.accountno) GROUP BY ALL
"""
