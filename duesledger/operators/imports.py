"""Import of staged payment rows (a charge and its payment per matched row)
and the checks run on the staging table before importing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..plans.delta import LedgerDelta, ledger_rows
from ..session import cut_lineage
from ..sources.schemas import MONEY, TOTAL
from ..sources.tables import Tables, load_tables
from .common import max_accountno
from .numbering import number_within, sum_before

STAGED = ["socio", "fechaPago", "fechaCobro", "cobrador", "monto"]


def staged_order():
    """Order of staged rows: the five columns ascending, nulls first."""
    return [F.col(c).asc_nulls_first() for c in STAGED]


def import_order():
    """Order of a member's staged rows of one payment date when imported: period
    text, collector, amount (nulls first); the card text only breaks ties
    between rows that give identical lines."""
    return [F.col(c).asc_nulls_first() for c in ("fechaCobro", "cobrador", "monto", "socio")]


def card_members(t: Tables) -> DataFrame:
    """Members by card key (case and trailing blanks ignored, empty left out)."""
    return t.borrowers.select(
        "borrowernumber", X.card_key("cardnumber").alias("__card")
    ).filter(F.col("__card").isNotNull() & (F.col("__card") != ""))


def match_members(t: Tables, staged: DataFrame) -> DataFrame:
    """Staged rows with the matching member's borrowernumber (null when none)."""
    keyed = staged.withColumn("__card", X.card_key("socio"))
    return keyed.join(card_members(t), "__card", "left").drop("__card")


def payment_text(cobrador) -> F.Column:
    """'recibo numero X' for a receipt-number collector, else 'Cobrado por X'."""
    x = F.coalesce(X.col(cobrador), F.lit(""))
    return F.when(X.is_receipt_number(x), F.concat(F.lit(X.RECEIPT_TEXT), x)).otherwise(
        F.concat(F.lit(X.COLLECTED_BY_TEXT), x)
    )


def stage_import_rows(t: Tables, staged: DataFrame | None = None) -> DataFrame:
    """Every staged row numbered in column order with its member and status:
    no_member, no_date, no_amount, not_positive or ok."""
    staged = t.import_acountlines if staged is None else staged
    status = (
        F.when(F.col("borrowernumber").isNull(), "no_member")
        .when(F.col("fechaPago").isNull(), "no_date")
        .when(F.col("monto").isNull(), "no_amount")
        .when(F.col("monto") <= 0, "not_positive")
        .otherwise("ok")
    )
    numbered = number_within(staged.select(*STAGED), [], staged_order(), "row_no")
    return match_members(t, numbered).select(
        "row_no",
        "socio",
        "borrowernumber",
        status.alias("status"),
        payment_text("cobrador").alias("payment_text"),
        "fechaPago",
        "fechaCobro",
        "cobrador",
        "monto",
    )


def quarantine(staged_rows: DataFrame) -> DataFrame:
    """Rows a staged import must not apply, with their status."""
    return staged_rows.filter(F.col("status") != "ok")


def _importable(matched: DataFrame) -> DataFrame:
    """Staged rows that import: a matched member, a payment date, an amount."""
    return matched.filter(
        F.col("borrowernumber").isNotNull()
        & F.col("fechaPago").isNotNull()
        & F.col("monto").isNotNull()
    )


def _pair(first_accountno: F.Column | None = None) -> F.Column:
    """The two ledger lines of one staged row: old-type charge, then payment."""
    zero = F.lit(0).cast(MONEY)

    def line(j, amount, description, kind):
        fields = [
            F.lit(j).alias("j"),
            amount.cast(MONEY).alias("amount"),
            description.alias("description"),
            F.lit(kind).alias("accounttype"),
            zero.alias("amountoutstanding"),
        ]
        if first_accountno is not None:
            fields.insert(0, (first_accountno + j).cast("int").alias("accountno"))
        return F.struct(*fields)

    charge = line(
        0, F.col("monto"), F.concat(F.lit(X.IMPORT_CHARGE_TEXT), F.coalesce(F.col("fechaCobro"), F.lit(""))), "A"
    )
    payment = line(1, -F.col("monto"), payment_text("cobrador"), "Pay")
    return F.array(charge, payment)


def import_lines(t: Tables, staged: DataFrame | None = None) -> DataFrame:
    """Matched staged rows as their two new ledger lines, without numbers."""
    staged = t.import_acountlines if staged is None else staged
    return _importable(match_members(t, staged)).select(
        "borrowernumber", *STAGED, F.explode(_pair()).alias("line")
    ).select(
        "borrowernumber",
        *STAGED,
        "line.j",
        F.col("fechaPago").alias("date"),
        "line.amount",
        "line.description",
        "line.accounttype",
        "line.amountoutstanding",
        F.lit(None).cast("int").alias("notify_id"),
        F.lit(None).cast("int").alias("notify_level"),
    )


def _complete() -> F.Column:
    """Whether a staged row has a card, a payment date and an amount."""
    card = F.coalesce(X.card_key("socio"), F.lit(""))
    return (card != "") & F.col("fechaPago").isNotNull() & F.col("monto").isNotNull()


def _numbered_rows(t: Tables, staged: DataFrame, few_members: bool) -> DataFrame:
    """Complete staged rows, once for each member of their card, with the row's
    first new account number (``__first``); without a member, they come once.

    A member has one card, so rows are counted per card and year before they meet
    the members. The rows themselves are shuffled once, and those of a card with
    very many are spread over their years.
    """
    key = ["__card", "__year"]
    rows = staged.filter(_complete()).select(*STAGED, X.card_key("socio").alias("__card"), F.year("fechaPago").alias("__year"))
    earlier = Window.partitionBy("__card").orderBy("__year").rowsBetween(Window.unboundedPreceding, -1)
    years = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("__rows"))
    years = years.select(*key, F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__earlier"))
    members = years.join(card_members(t), "__card")
    last = max_accountno(t, members.select("borrowernumber") if few_members else None)
    members = members.join(last, "borrowernumber", "left").select(
        *key, "borrowernumber", (F.coalesce("max_accountno", F.lit(0)) + 2 * F.col("__earlier")).alias("__before")
    )
    position = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("fechaPago"), *import_order()))
    numbered = rows.withColumn("__position", position).join(members, key, "left")
    return numbered.withColumn("__first", F.col("__before") + 2 * F.col("__position") - 1)


def _as_lines(rows: DataFrame, *more: str) -> DataFrame:
    """The two new ledger lines of each numbered row, with its columns ``more``.
    A row without a member gives one line, which has no number."""
    pair = _pair(F.col("__first"))
    lines = F.when(F.col("borrowernumber").isNull(), F.slice(pair, 1, 1)).otherwise(pair)
    return rows.select("borrowernumber", "fechaPago", *more, F.explode(lines).alias("line")).select(
        "borrowernumber",
        "line.accountno",
        F.col("fechaPago").alias("date"),
        "line.amount",
        "line.description",
        "line.accounttype",
        "line.amountoutstanding",
        F.lit(None).cast("int").alias("notify_id"),
        F.lit(None).cast("int").alias("notify_level"),
        *more,
    )


def import_payments(t: Tables, staged: DataFrame | None = None) -> DataFrame:
    """New ledger lines of the import, numbered per member after the
    member's largest account number, rows in column order, charge first.

    Staged rows are numbered per member before they become two lines each,
    so the k-th row of a member takes numbers base + 2k - 1 and base + 2k;
    identical staged rows give identical pairs in any order.
    """
    # A given batch (a stream's micro-batch) only needs its own members' numbers.
    rows = _numbered_rows(t, t.import_acountlines if staged is None else staged, few_members=staged is not None)
    return _as_lines(rows.filter(F.col("borrowernumber").isNotNull()))


def import_and_reject(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The lines of :func:`import_payments` and the rows of :func:`rejected_rows`
    from one pass over the staged rows, written out once."""
    left_out = F.when(F.col("borrowernumber").isNull(), F.struct(*STAGED, F.lit("no_member").alias("status")))
    rows = _numbered_rows(t, t.import_acountlines, few_members=False).withColumn("rejected", left_out)
    judged = cut_lineage(_as_lines(rows, "rejected"))
    unmatched = judged.filter(F.col("borrowernumber").isNull()).select("rejected.*")
    incomplete = rejected_rows(t, t.import_acountlines.filter(~_complete()))
    return judged.filter(F.col("borrowernumber").isNotNull()).drop("rejected"), unmatched.unionByName(incomplete)


def _matched_lines(t: Tables, matched: DataFrame, few_members: bool) -> DataFrame:
    """The lines of :func:`import_payments` for rows that have their members."""
    rows = _importable(matched).select("borrowernumber", *STAGED, F.year("fechaPago").alias("__year"))
    order = [F.col("fechaPago"), *import_order()]
    numbered = sum_before(rows, ["borrowernumber"], "__year", order, F.lit(1), "__earlier")
    last = max_accountno(t, rows.select("borrowernumber") if few_members else None)
    first = F.coalesce(F.col("max_accountno"), F.lit(0)) + 2 * F.col("__earlier") + 1
    return _as_lines(numbered.join(last, "borrowernumber", "left").withColumn("__first", first))


def import_payments_delta(
    t: Tables, staged: DataFrame | None = None, entered_at: dt.datetime | None = None
) -> LedgerDelta:
    """Ledger lines of the import (no link rows), a log line per imported
    row, and all staged rows with their status under ``extra['staged']``."""
    ts = F.lit(entered_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    judged = cut_lineage(stage_import_rows(t, staged))
    lines = cut_lineage(_matched_lines(t, judged, few_members=staged is not None))
    return LedgerDelta(
        new_lines=ledger_rows(lines.withColumn("timestamp", ts)), log=imported_log(lines), extra={"staged": judged}
    )


def import_log(t: Tables, staged: DataFrame | None = None) -> DataFrame:
    """One log line per imported staged row: member, date, text and amount."""
    return imported_log(import_lines(t, staged))


def imported_log(lines: DataFrame) -> DataFrame:
    """The log lines of an import whose ledger lines are given."""
    return lines.filter(F.col("accounttype") == "Pay").select(
        F.concat_ws(
            " ",
            F.lit("importado socio"),
            F.col("borrowernumber").cast("string"),
            F.col("date").cast("string"),
            F.col("description"),
            (-F.col("amount")).cast("string"),
        ).alias("text")
    )


def rejected_rows(t: Tables, staged: DataFrame | None = None) -> DataFrame:
    """Staged rows that an import leaves out, with the reason as status."""
    staged = t.import_acountlines if staged is None else staged
    status = (
        F.when(F.col("borrowernumber").isNull(), "no_member")
        .when(F.col("fechaPago").isNull(), "no_date")
        .when(F.col("monto").isNull(), "no_amount")
    )
    return match_members(t, staged).select(*STAGED, status.alias("status")).filter("status IS NOT NULL")


def quarantined(rejected: DataFrame) -> DataFrame:
    """Rejected staged rows in the form that the quarantine keeps, where rows may
    also have a number and a file's unreadable records stand as text."""
    return rejected.select(
        F.lit(None).cast("long").alias("row_no"), *STAGED, "status", F.lit(None).cast("string").alias("record")
    )


def import_duplicates(t: Tables) -> DataFrame:
    """Groups of identical staged rows (null equal to null) with 2+ copies."""
    return (
        t.import_acountlines.groupBy(*STAGED)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def import_unmatched_cards(t: Tables) -> DataFrame:
    """Staged card numbers matching no member, with a likely member when
    only blanks, case or leading zeros differ (exactly one candidate)."""
    staged = t.import_acountlines.filter(F.col("socio").isNotNull())
    unmatched = staged.withColumn("__card", X.card_key("socio")).join(
        card_members(t).select("__card"), "__card", "left_anti"
    )
    per_socio = unmatched.groupBy("socio").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("monto").cast(TOTAL).alias("amount")
    )

    def loose(c):
        return F.regexp_replace(F.lower(F.regexp_replace(c, " ", "")), r"^0+", "")

    loose_members = (
        t.borrowers.filter(F.col("cardnumber").isNotNull())
        .select("borrowernumber", loose(F.col("cardnumber")).alias("__loose"))
        .groupBy("__loose")
        .agg(F.count(F.lit(1)).alias("__n"), F.min("borrowernumber").alias("__b"))
    )
    return (
        per_socio.withColumn("__loose", loose(F.col("socio")))
        .join(loose_members, "__loose", "left")
        .select(
            "socio",
            "rows",
            "amount",
            F.when(F.col("__n") == 1, F.col("__b")).alias("candidate"),
        )
    )


def import_amount_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of staged amounts per
    normalised collector (receipt numbers, empty and null as '')."""
    rows = t.import_acountlines.filter(F.col("monto") > 0).select(
        X.collector_group("cobrador").alias("collector"), F.col("monto").cast("double").alias("m")
    )
    q = F.percentile_approx("m", [0.25, 0.5, 0.75, 0.99], accuracy)
    return rows.groupBy("collector").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "collector",
        "rows",
        *[F.col("q")[i].cast(MONEY).alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])],
    )


def collections_totals(staged: DataFrame) -> DataFrame:
    """Staged collections per normalised collector and payment month."""
    return (
        staged.filter(F.col("fechaPago").isNotNull() & F.col("monto").isNotNull())
        .select(
            X.collector_group("cobrador").alias("collector"),
            F.year("fechaPago").alias("year"),
            F.month("fechaPago").alias("month"),
            "monto",
        )
        .groupBy("collector", "year", "month")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("monto").cast(TOTAL).alias("amount"))
    )


def run_stage_import_rows(spark: SparkSession, path: str) -> DataFrame:
    return stage_import_rows(load_tables(spark, path)).select(
        "row_no", "socio", "borrowernumber", "status", "payment_text"
    )


def run_import_payments(spark: SparkSession, path: str) -> DataFrame:
    return import_payments(load_tables(spark, path))


def run_import_duplicates(spark: SparkSession, path: str) -> DataFrame:
    return import_duplicates(load_tables(spark, path))


def run_import_unmatched_cards(spark: SparkSession, path: str) -> DataFrame:
    return import_unmatched_cards(load_tables(spark, path))


def run_import_amount_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return import_amount_quantiles(load_tables(spark, path))


# Independent SQL (DuckDB dialect).

IMPORT_DUPLICATES_SQL = """
SELECT socio, fechaPago, fechaCobro, cobrador, monto, COUNT(*) AS copies
FROM import_acountlines GROUP BY ALL HAVING COUNT(*) >= 2
"""

IMPORT_UNMATCHED_CARDS_SQL = """
WITH cards AS (SELECT DISTINCT lower(rtrim(cardnumber)) AS k FROM borrowers
               WHERE cardnumber IS NOT NULL AND lower(rtrim(cardnumber)) <> ''),
un AS (SELECT socio, COUNT(*) AS n_rows, SUM(monto) AS amount FROM import_acountlines s
       WHERE socio IS NOT NULL AND lower(rtrim(socio)) NOT IN (SELECT k FROM cards) GROUP BY socio),
loose AS (SELECT regexp_replace(lower(replace(cardnumber, ' ', '')), '^0+', '') AS l, COUNT(*) AS n,
                 min(borrowernumber) AS b FROM borrowers WHERE cardnumber IS NOT NULL GROUP BY 1)
SELECT un.socio, un.n_rows AS rows, un.amount, CASE WHEN loose.n = 1 THEN loose.b END AS candidate
FROM un LEFT JOIN loose ON loose.l = regexp_replace(lower(replace(un.socio, ' ', '')), '^0+', '')
"""

# Staged rows with their member, status and payment text, numbered in column order.
STAGE_IMPORT_ROWS_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (ORDER BY socio NULLS FIRST, fechaPago NULLS FIRST, fechaCobro NULLS FIRST,
                                        cobrador NULLS FIRST, monto NULLS FIRST) AS row_no FROM import_acountlines)
SELECT row_no, socio, borrowernumber,
       CASE WHEN borrowernumber IS NULL THEN 'no_member' WHEN fechaPago IS NULL THEN 'no_date'
            WHEN monto IS NULL THEN 'no_amount' WHEN monto <= 0 THEN 'not_positive' ELSE 'ok' END AS status,
       CASE WHEN regexp_matches(COALESCE(cobrador, ''), '^-?[0-9.|]*$') THEN 'recibo numero ' || COALESCE(cobrador, '')
            ELSE 'Cobrado por ' || COALESCE(cobrador, '') END AS payment_text
FROM s LEFT JOIN borrowers b ON lower(rtrim(b.cardnumber)) = lower(rtrim(s.socio)) AND lower(rtrim(b.cardnumber)) <> ''
"""

IMPORT_PAYMENTS_SQL = """
WITH m AS (
  SELECT s.*, b.borrowernumber FROM import_acountlines s
  JOIN borrowers b ON lower(rtrim(b.cardnumber)) = lower(rtrim(s.socio)) AND lower(rtrim(b.cardnumber)) <> ''
  WHERE s.fechaPago IS NOT NULL AND s.monto IS NOT NULL),
top AS (SELECT borrowernumber, max(accountno) AS mx FROM (
          SELECT borrowernumber, accountno FROM accountlines
          UNION ALL SELECT borrowernumber, accountno FROM accountlines_fees) GROUP BY borrowernumber),
n AS (SELECT m.*, row_number() OVER (PARTITION BY borrowernumber ORDER BY fechaPago NULLS FIRST,
                                     fechaCobro NULLS FIRST, cobrador NULLS FIRST, monto NULLS FIRST,
                                     socio NULLS FIRST) AS k FROM m)
SELECT n.borrowernumber, CAST(COALESCE(top.mx, 0) + 2 * n.k - 1 AS INTEGER) AS accountno, n.fechaPago AS date,
       n.monto AS amount, 'Couta hasta ' || COALESCE(n.fechaCobro, '') AS description, 'A' AS accounttype,
       CAST(0 AS DECIMAL(18,2)) AS amountoutstanding, CAST(NULL AS INTEGER) AS notify_id, CAST(NULL AS INTEGER) AS notify_level
FROM n LEFT JOIN top ON top.borrowernumber = n.borrowernumber
UNION ALL
SELECT n.borrowernumber, CAST(COALESCE(top.mx, 0) + 2 * n.k AS INTEGER), n.fechaPago, -n.monto,
       CASE WHEN regexp_matches(COALESCE(n.cobrador, ''), '^-?[0-9.|]*$') THEN 'recibo numero ' || COALESCE(n.cobrador, '')
            ELSE 'Cobrado por ' || COALESCE(n.cobrador, '') END,
       'Pay', CAST(0 AS DECIMAL(18,2)), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)
FROM n LEFT JOIN top ON top.borrowernumber = n.borrowernumber
"""

IMPORT_PAYMENTS_STREAM_SQL = f"""
SELECT borrowernumber, date, amount, description, accounttype, amountoutstanding FROM ({IMPORT_PAYMENTS_SQL})
"""

COLLECTIONS_STREAM_TOTALS_SQL = """
SELECT CASE WHEN cobrador IS NULL OR regexp_matches(lower(trim(cobrador)), '^-?[0-9.|]*$') THEN ''
            ELSE lower(trim(cobrador)) END AS collector,
       year(fechaPago) AS year, month(fechaPago) AS month, COUNT(*) AS rows, SUM(monto) AS amount
FROM import_acountlines WHERE fechaPago IS NOT NULL AND monto IS NOT NULL
GROUP BY ALL
"""
