"""Jobs that create, write off, delete or rename: fee generation, charges,
re-enrolment, debt migration, deletions and collector renames.

Each job has a result function (the rows the job creates or changes) and a
``*_delta`` function turning that result into a :class:`LedgerDelta` for
publishing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..plans.delta import LedgerDelta, ledger_rows, link_rows, row_mark
from ..sources.schemas import MONEY
from ..sources.tables import Tables, load_tables
from .common import KEY, last_paid_attributes, max_accountno, money, open_fees, setting_decimal
from .numbering import number_within
from .views import DEFAULT_AS_OF, DEFAULT_MONTH, DEFAULT_YEAR, next_fee_period, parse_period_payload

# A member may receive at most this many lines from one debt migration.
MIGRATION_LINE_LIMIT = 600


def legacy_amount(amount: Column) -> Column:
    """Fee amount as the old screens stored it: the whole part only (15.90
    was written as 15). Used when ``legacy=True`` to reproduce old rows."""
    return F.when(amount >= 0, F.floor(amount)).otherwise(F.ceil(amount)).cast(MONEY)


def _first_of(year: int, month: int) -> dt.date:
    return dt.date(year, month, 1)


def _add_month(d: dt.date, n: int = 1) -> dt.date:
    idx = d.year * 12 + d.month - 1 + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def allocate_accountno(t: Tables, batch: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Next free account numbers for a batch (row_id, borrowernumber, ord).

    Per member, rows sorted by ``order`` (default ord, row_id) get
    consecutive numbers from one above the member's largest number in the
    ledger and the link table (from 1 when the member has none).
    """
    order = order or [F.col("ord").asc_nulls_first(), F.col("row_id").asc()]
    numbered = number_within(batch, ["borrowernumber"], order, "__seq")
    return numbered.join(max_accountno(t), "borrowernumber", "left").withColumn(
        "accountno", (F.coalesce(F.col("max_accountno"), F.lit(0)) + F.col("__seq")).cast("int")
    ).drop("__seq", "max_accountno")


def create_charges(t: Tables, requests: DataFrame, legacy: bool = False) -> DataFrame:
    """Charge requests -> ledger line and period link values with new numbers.

    requests: req_id (unique), borrowernumber, description, amount, year,
    month, collector, receipt_number. Requests with null amount, null year
    or a month outside 1..12 are rejected.
    """
    ok = requests.filter(
        F.col("amount").isNotNull()
        & F.col("year").isNotNull()
        & F.col("month").between(1, 12)
        & F.col("borrowernumber").isNotNull()
    )
    if legacy:
        ok = ok.withColumn("amount", legacy_amount(F.col("amount")))
    batch = ok.withColumn("row_id", F.col("req_id")).withColumn("ord", F.col("req_id"))
    numbered = allocate_accountno(t, batch)
    return numbered.select(
        "req_id",
        "borrowernumber",
        "accountno",
        X.period_start("year", "month").alias("date"),
        F.col("amount").cast(MONEY).alias("amount"),
        "description",
        F.lit("fee").alias("accounttype"),
        F.col("amount").cast(MONEY).alias("amountoutstanding"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("fees"),
        F.coalesce(F.col("collector"), F.lit("")).alias("collector"),
        F.coalesce(F.col("receipt_number"), F.lit(0)).cast("int").alias("receipt_number"),
    )


def charges_delta(charges: DataFrame, entered_at: dt.datetime | None = None) -> LedgerDelta:
    """Ledger rows (type from the rows, notify 1/0) and link rows of new charges."""
    ts = F.lit(entered_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    lines = charges.select(
        "borrowernumber",
        "accountno",
        "date",
        "amount",
        "description",
        "accounttype",
        "amountoutstanding",
        F.lit(1).alias("notify_id"),
        F.lit(0).alias("notify_level"),
        ts.alias("timestamp"),
    )
    links = charges.select(
        "borrowernumber",
        "accountno",
        "year",
        "fees",
        F.coalesce(F.col("collector"), F.lit("")).alias("collector")
        if "collector" in charges.columns
        else F.lit("").alias("collector"),
        F.coalesce(F.col("receipt_number"), F.lit(0)).alias("receipt_number")
        if "receipt_number" in charges.columns
        else F.lit(0).alias("receipt_number"),
    )
    return LedgerDelta(new_lines=ledger_rows(lines), new_links=link_rows(links))


def _paid_before(t: Tables) -> DataFrame:
    """Per member the earliest parseable last-paid month."""
    return (
        last_paid_attributes(t)
        .filter(F.col("paid_month").isNotNull())
        .groupBy("borrowernumber")
        .agg(F.min("paid_month").alias("min_paid"))
    )


def eligible_for_period(
    t: Tables,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Members to charge the dues fee of (year, month), with the amount.

    Some parseable 'ult_pago' month strictly before the period, enrolled on
    or before its first day, expiry after ``as_of``, a category fee above 0
    and no link row for the period of any line type (an explicit anti join).
    """
    first = _first_of(year, month)
    paying = t.categories.filter(F.col("enrolmentfee") > 0).select("categorycode", "enrolmentfee")
    already = t.accountlines_fees.filter(
        (F.col("year") == year) & (F.col("fees") == month)
    ).select("borrowernumber")
    return (
        t.borrowers.filter(
            (F.col("dateenrolled") <= F.lit(first)) & (F.col("dateexpiry") > F.lit(as_of))
        )
        .join(paying, "categorycode", "inner")
        .join(_paid_before(t).filter(F.col("min_paid") < F.lit(first)), "borrowernumber", "left_semi")
        .join(already, "borrowernumber", "left_anti")
        .select("borrowernumber", "enrolmentfee")
    )


def generate_period_fees(
    t: Tables,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    as_of: dt.date = DEFAULT_AS_OF,
    legacy: bool = False,
) -> DataFrame:
    """The dues fee of (year, month) for every eligible member."""
    first = _first_of(year, month)
    amount = legacy_amount(F.col("enrolmentfee")) if legacy else F.col("enrolmentfee")
    return (
        eligible_for_period(t, year, month, as_of)
        .join(max_accountno(t), "borrowernumber", "left")
        .select(
            "borrowernumber",
            (F.coalesce(F.col("max_accountno"), F.lit(0)) + 1).cast("int").alias("accountno"),
            F.lit(first).alias("date"),
            amount.alias("amount"),
            F.lit(f"{X.FEE_TEXT}{month}-{year}").alias("description"),
            F.lit(year).alias("year"),
            F.lit(month).alias("fees"),
        )
    )


def fee_rows(df: DataFrame) -> DataFrame:
    """Add the fee line columns: type 'fee', outstanding = amount, link '' / 0."""
    return df.withColumn("accounttype", F.lit("fee")).withColumn(
        "amountoutstanding", F.col("amount")
    ).withColumn("collector", F.lit("")).withColumn("receipt_number", F.lit(0))


def generate_period_fees_delta(
    t: Tables, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, as_of: dt.date = DEFAULT_AS_OF
) -> LedgerDelta:
    fees = fee_rows(generate_period_fees(t, year, month, as_of))
    delta = charges_delta(fees)
    delta.log = generated_log(fees, year, month)
    return delta


def generated_log(fees: DataFrame, year: int, month: int) -> DataFrame:
    """Log line with the number of fees generated."""
    return fees.agg(F.count(F.lit(1)).alias("n")).select(
        F.concat(F.lit("generadas "), F.col("n").cast("string"), F.lit(f" cuotas para {month}-{year}")).alias("text")
    )


def catch_up_fees(
    t: Tables,
    first: tuple[int, int] = (2011, 1),
    last: tuple[int, int] = (2011, 6),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Period generation for every month from ``first`` to ``last`` in order,
    as if it ran month after month, computed in one pass.

    Fees of one period add link rows only for that period, so a member's
    eligibility for each month does not depend on the earlier months' fees;
    only account numbers do: the k-th fee of a member in the range takes
    number base + k. Candidate months per member come from one bounded
    ``sequence`` over the range, then the period anti join and numbering.
    """
    start = _first_of(*first)
    end = _first_of(*last)
    paying = t.categories.filter(F.col("enrolmentfee") > 0).select("categorycode", "enrolmentfee")
    members = (
        t.borrowers.filter(F.col("dateexpiry") > F.lit(as_of))
        .join(paying, "categorycode", "inner")
        .join(_paid_before(t), "borrowernumber", "inner")
        .filter(F.col("dateenrolled").isNotNull())
    )
    # First candidate month: on or after the range start, on or after
    # enrolment (its first day not before dateenrolled), after the paid month.
    enrol_month = F.when(
        F.dayofmonth("dateenrolled") == 1, F.col("dateenrolled")
    ).otherwise(F.add_months(X.month_start("dateenrolled"), 1))
    lo = F.greatest(F.lit(start), enrol_month, F.add_months(F.col("min_paid"), 1))
    months = members.select(
        "borrowernumber",
        "enrolmentfee",
        F.explode(
            F.when(
                lo <= F.lit(end), F.sequence(lo, F.lit(end), F.expr("interval 1 month"))
            ).otherwise(F.array().cast("array<date>"))
        ).alias("date"),
    ).select(
        "borrowernumber",
        "enrolmentfee",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("fees"),
    )
    linked = t.accountlines_fees.filter(
        (F.col("year") * 12 + F.col("fees")).between(
            start.year * 12 + start.month, end.year * 12 + end.month
        )
    ).select("borrowernumber", "year", "fees")
    due = months.join(linked, ["borrowernumber", "year", "fees"], "left_anti")
    numbered = number_within(due, ["borrowernumber"], [F.col("date").asc()], "__k", bounded=True)
    return numbered.join(max_accountno(t), "borrowernumber", "left").select(
        "borrowernumber",
        (F.coalesce(F.col("max_accountno"), F.lit(0)) + F.col("__k")).cast("int").alias("accountno"),
        "date",
        F.col("enrolmentfee").alias("amount"),
        F.concat(F.lit(X.FEE_TEXT), X.period_text("year", "fees")).alias("description"),
        "year",
        "fees",
    )


def advance_fee(
    t: Tables, members: DataFrame, amount: Decimal | None = None, legacy: bool = False
) -> DataFrame:
    """Charge listed members their next period at the default dues amount."""
    if amount is None:
        amount = setting_decimal(t, "DefaultFeeValue")
    if legacy and amount is not None:
        amount = Decimal(int(amount))
    listed = members.select("borrowernumber").distinct()
    nxt = next_fee_period(t).join(listed, "borrowernumber", "left_semi").filter(
        F.col("new_year").isNotNull() & F.col("new_period").between(1, 12)
    )
    return (
        nxt.join(max_accountno(t), "borrowernumber", "left")
        .select(
            "borrowernumber",
            (F.coalesce(F.col("max_accountno"), F.lit(0)) + 1).cast("int").alias("accountno"),
            X.period_start("new_year", "new_period").alias("date"),
            money(amount).alias("amount"),
            F.concat(F.lit(X.FEE_TEXT), X.period_text("new_year", "new_period")).alias("description"),
            F.col("new_year").alias("year"),
            F.col("new_period").alias("fees"),
        )
        .filter(F.col("date").isNotNull())
    )


def reenrol_preview(t: Tables, members: DataFrame) -> DataFrame:
    """Open lines (any type) of the listed members that re-enrolment writes off."""
    listed = members.select("borrowernumber").distinct()
    return (
        t.accountlines.filter(F.col("amountoutstanding") > 0)
        .join(listed, "borrowernumber", "left_semi")
        .select(
            "borrowernumber",
            "accountno",
            F.col("amountoutstanding").alias("amount"),
            "description",
        )
    )


def reenrol_members(
    t: Tables,
    members: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    price: Decimal | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Write off every open line of the listed members, then charge one
    re-enrolment fee for as_of's month. Rows: kind 'write_off' or 'fee'.

    ``legacy=True`` reproduces the old screens: the price loses its
    decimals and the month is taken 0-based (one month early; January gives
    month 0 and no date)."""
    return _reenrolled(t, members, as_of, price, legacy).drop("row")


def _reenrolled(
    t: Tables, members: DataFrame, as_of: dt.date, price: Decimal | None, legacy: bool = False
) -> DataFrame:
    """As :func:`reenrol_members`, with the mark of each written-off row."""
    if price is None:
        price = setting_decimal(t, "ReenrolmentValue")
    if legacy and price is not None:
        price = Decimal(int(price))
    listed = members.select("borrowernumber").distinct()
    write_offs = (
        t.accountlines.filter(F.col("amountoutstanding") > 0)
        .join(listed, "borrowernumber", "left_semi")
        .select(
            F.lit("write_off").alias("kind"),
            "borrowernumber",
            "accountno",
            "date",
            "amount",
            F.concat(F.col("description"), F.lit(X.WRITE_OFF_SUFFIX)).alias("description"),
            "accounttype",
            F.lit(0).cast(MONEY).alias("amountoutstanding"),
            row_mark().alias("row"),
        )
    )
    month = as_of.month - 1 if legacy else as_of.month
    first = _first_of(as_of.year, month) if month >= 1 else None
    fees = listed.join(max_accountno(t), "borrowernumber", "left").select(
        F.lit("fee").alias("kind"),
        "borrowernumber",
        (F.coalesce(F.col("max_accountno"), F.lit(0)) + 1).cast("int").alias("accountno"),
        F.lit(first).cast("date").alias("date"),
        money(price).alias("amount"),
        F.lit(f"{X.REENROL_FEE_TEXT}{month}-{as_of.year}").alias("description"),
        F.lit("fee").alias("accounttype"),
        money(price).alias("amountoutstanding"),
        F.lit(None).cast("long").alias("row"),
    )
    return write_offs.unionByName(fees)


def reenrol_delta(
    t: Tables, members: DataFrame, as_of: dt.date = DEFAULT_AS_OF, price: Decimal | None = None
) -> LedgerDelta:
    """Only the open lines change; a closed line with the same number stays."""
    result = _reenrolled(t, members, as_of, price)
    write_offs = result.filter(F.col("kind") == "write_off")
    fees = result.filter(F.col("kind") == "fee").withColumn("year", F.lit(as_of.year)).withColumn(
        "fees", F.lit(as_of.month)
    )
    delta = charges_delta(fees)
    delta.row_updates = write_offs.select(*KEY, "row", "amountoutstanding", "description")
    delta.log = fees.select(
        F.concat_ws(
            " ",
            F.lit("reinscripcion"),
            F.lit(f"{as_of.month}-{as_of.year}"),
            F.col("borrowernumber").cast("string"),
            F.col("amount").cast("string"),
        ).alias("text")
    )
    return delta


def debt_migration_months(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Months owed (positive) or paid ahead (negative) per 'AD' attribute row,
    kept below 20, with the fee and the number of lines migration creates."""
    current = as_of.year * 12 + as_of.month
    ad = t.borrowers.filter(F.col("categorycode") == "AD").select("borrowernumber", "categorycode")
    fee = t.categories.filter(F.col("categorycode") == "AD").select("categorycode", "enrolmentfee")
    months = (F.lit(current) - X.month_index("paid_month")).cast("int")
    return (
        last_paid_attributes(t)
        .filter(F.col("paid_month").isNotNull())
        .join(ad, "borrowernumber", "inner")
        .join(fee, "categorycode", "inner")
        .withColumn("months", months)
        .filter(F.col("months") < 20)
        .select(
            "borrowernumber",
            "attribute",
            "months",
            "enrolmentfee",
            F.when(F.col("months") > 0, F.col("months"))
            .when(F.col("months") < 0, -2 * F.col("months"))
            .otherwise(0)
            .cast("int")
            .alias("lines"),
            "paid_month",
        )
    )


def migrate_debt(
    t: Tables, as_of: dt.date = DEFAULT_AS_OF, line_limit: int = MIGRATION_LINE_LIMIT, check: bool = True
) -> DataFrame:
    """Back-fill dues lines for adult members from their last paid period.

    m > 0: one open fee per month from C-(m-1) to C. m < 0: for k = |m|-1
    down to 0 a settled fee of month C+k followed by its payment. Every
    line dated ``as_of``; numbers continue each member's largest, in that
    order. Refuses to run when a member would get more than ``line_limit``
    lines.
    """
    months = debt_migration_months(t, as_of)
    if check:
        worst = (
            months.groupBy("borrowernumber")
            .agg(F.sum("lines").alias("n"))
            .agg(F.max("n").alias("n"))
            .first()["n"]
        ) or 0
        if worst > line_limit:
            raise ValueError(
                f"debt migration would create {worst} lines for one member (limit {line_limit})"
            )
    current = _first_of(as_of.year, as_of.month)
    m = F.col("months")
    # k runs m-1 .. 0 (arrears) or |m|-1 .. 0 (prepaid); position i orders lines.
    ks = F.when(m > 0, F.sequence(m - 1, F.lit(0), F.lit(-1))).when(
        m < 0, F.sequence(-m - 1, F.lit(0), F.lit(-1))
    ).otherwise(F.array().cast("array<int>"))
    # Lines of one attribute row stay together even when attribute rows
    # repeat: identical rows are counted and given copy numbers 0..n-1, a
    # deterministic identity that survives task retries.
    copies = months.groupBy("borrowernumber", "attribute", "months", "enrolmentfee").agg(
        F.count(F.lit(1)).alias("__copies")
    )
    exploded = copies.select(
        "borrowernumber",
        "attribute",
        F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)).alias("__row"),
        "months",
        "enrolmentfee",
    ).select(
        "borrowernumber", "attribute", "__row", "months", "enrolmentfee", F.posexplode(ks).alias("i", "k")
    ).withColumn(
        "period",
        F.when(m > 0, F.add_months(F.lit(current), -F.col("k"))).otherwise(
            F.add_months(F.lit(current), F.col("k"))
        ),
    )
    text = X.period_text(F.year("period"), F.month("period"))
    fee = F.col("enrolmentfee")
    zero = F.lit(0).cast(MONEY)
    arrears = F.array(
        F.struct(
            F.lit(0).alias("j"),
            fee.alias("amount"),
            F.concat(F.lit(X.ARREARS_TEXT), text).alias("description"),
            F.lit("fee").alias("accounttype"),
            fee.alias("amountoutstanding"),
        )
    )
    prepaid = F.array(
        F.struct(
            F.lit(0).alias("j"),
            fee.alias("amount"),
            F.concat(F.lit(X.PREPAID_FEE_TEXT), text).alias("description"),
            F.lit("fee").alias("accounttype"),
            zero.alias("amountoutstanding"),
        ),
        F.struct(
            F.lit(1).alias("j"),
            (-fee).cast(MONEY).alias("amount"),
            F.concat(F.lit(X.PREPAID_PAY_TEXT), text).alias("description"),
            F.lit("Pay").alias("accounttype"),
            zero.alias("amountoutstanding"),
        ),
    )
    lines = exploded.select(
        "borrowernumber",
        "attribute",
        "__row",
        "i",
        "period",
        F.explode(F.when(m > 0, arrears).otherwise(prepaid)).alias("line"),
    ).select("borrowernumber", "attribute", "__row", "i", "period", "line.*")
    numbered = number_within(
        lines,
        ["borrowernumber"],
        [F.col("attribute").asc_nulls_first(), F.col("__row").asc(), F.col("i").asc(), F.col("j").asc()],
        "__n",
        bounded=check,
    )
    return numbered.join(max_accountno(t), "borrowernumber", "left").select(
        "borrowernumber",
        (F.coalesce(F.col("max_accountno"), F.lit(0)) + F.col("__n")).cast("int").alias("accountno"),
        F.lit(as_of).alias("date"),
        F.col("amount").cast(MONEY).alias("amount"),
        "description",
        "accounttype",
        F.col("amountoutstanding").cast(MONEY).alias("amountoutstanding"),
        F.year("period").alias("year"),
        F.month("period").alias("fees"),
    )


def migrate_debt_delta(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> LedgerDelta:
    lines = migrate_debt(t, as_of).withColumn("collector", F.lit("")).withColumn(
        "receipt_number", F.lit(0)
    )
    delta = charges_delta(lines)
    delta.log = migrate_debt_log(t, as_of)
    return delta


def migrate_debt_log(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Log line 'borrowernumber : months' per migrated attribute row."""
    return debt_migration_months(t, as_of).select(
        F.concat(F.col("borrowernumber").cast("string"), F.lit(" : "), F.col("months").cast("string")).alias("text")
    )


def delete_period_fees(t: Tables, payload: str = "6_2011") -> DataFrame:
    """Keys of the still-open dues fees of period 'M_Y', with the number of
    ledger rows the deletion removes under each key."""
    month, year = parse_period_payload(payload)
    keys = (
        open_fees(t)
        .filter((F.col("year") == year) & (F.col("fees") == month))
        .select(*KEY)
        .distinct()
    )
    return (
        t.accountlines.join(keys, KEY, "left_semi")
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
    )


def delete_period_fees_delta(t: Tables, payload: str = "6_2011") -> LedgerDelta:
    month, year = parse_period_payload(payload)
    keys = delete_period_fees(t, payload).select(*KEY)
    log = t.spark.createDataFrame([(f"eliminadas las cuotas de {month} - {year}",)], "text string")
    return LedgerDelta(deleted_keys=keys, log=log)


def delete_lines(t: Tables, keys: DataFrame) -> DataFrame:
    """The ledger after deleting the given keys, whatever the line type."""
    return t.accountlines.join(keys.select(*KEY).distinct(), KEY, "left_anti")


def delete_lines_delta(keys: DataFrame) -> LedgerDelta:
    return LedgerDelta(deleted_keys=keys.select(*KEY).distinct())


def _by_old_name(renames: DataFrame) -> DataFrame:
    """One new name (the first in text order) per old name, ignoring its case
    and trailing blanks."""
    return renames.groupBy(X.name_key("old").alias("__old")).agg(F.min("new").alias("__new"))


def spelling_renames(t: Tables) -> DataFrame:
    """Renames (old, new) that bring every stored spelling of a collector to
    the official one."""
    official = t.authorised_values.filter(F.col("category") == "Cobrador").select(
        F.col("authorised_value").alias("old"), F.col("authorised_value").alias("new")
    )
    stored = t.borrower_attributes.filter(X.code_is("code", X.COLLECTOR_CODE)).select(
        F.col("attribute").alias("old")
    ).distinct()
    return (
        stored.withColumn("__old", X.name_key("old"))
        .join(_by_old_name(official), "__old", "inner")
        .filter(F.col("old") != F.col("__new"))
        .select("old", F.col("__new").alias("new"))
    )


def rename_collector(t: Tables, renames: DataFrame) -> DataFrame:
    """Attribute bag after renaming collectors (old, new): 'cobrador' rows
    equal to an old name ignoring case and trailing blanks take the new one."""
    r = _by_old_name(renames)
    attrs = t.borrower_attributes
    is_coll = X.code_is("code", X.COLLECTOR_CODE)
    joined = attrs.join(r, is_coll & (X.name_key("attribute") == F.col("__old")), "left")
    return joined.select(
        "borrowernumber",
        "code",
        F.coalesce(F.col("__new"), F.col("attribute")).alias("attribute"),
    )


def rename_authorised_values(t: Tables, renames: DataFrame) -> DataFrame:
    """Official collector list after the renames (value and label)."""
    r = _by_old_name(renames)
    av = t.authorised_values
    joined = av.join(
        r, (F.col("category") == "Cobrador") & (X.name_key("authorised_value") == F.col("__old")), "left"
    )
    return joined.select(
        "id",
        "category",
        F.coalesce(F.col("__new"), F.col("authorised_value")).alias("authorised_value"),
        F.when(F.col("__new").isNotNull(), F.col("__new")).otherwise(F.col("lib")).alias("lib"),
    )


def rename_log(renames: DataFrame) -> DataFrame:
    return renames.select(F.concat(F.lit("Renombrado  "), F.col("old"), F.lit(" como  "), F.col("new")).alias("text"))


# Runners with the default arguments.


def run_eligible_for_period(spark: SparkSession, path: str) -> DataFrame:
    return eligible_for_period(load_tables(spark, path))


def run_generate_period_fees(spark: SparkSession, path: str) -> DataFrame:
    return generate_period_fees(load_tables(spark, path))


def run_catch_up_fees(spark: SparkSession, path: str) -> DataFrame:
    return catch_up_fees(load_tables(spark, path))


def run_debt_migration_months(spark: SparkSession, path: str) -> DataFrame:
    return debt_migration_months(load_tables(spark, path)).drop("paid_month")


def run_migrate_debt(spark: SparkSession, path: str) -> DataFrame:
    return migrate_debt(load_tables(spark, path))


def run_delete_period_fees(spark: SparkSession, path: str) -> DataFrame:
    return delete_period_fees(load_tables(spark, path))


# Independent SQL (DuckDB dialect) for the jobs above with default arguments.

# Parseable 'ult_pago' months: trimmed 'M-YYYY' or 'MM-YYYY', month 1..12.
PAID_MONTHS_CTE = """
paid AS (
  SELECT borrowernumber, attribute,
         CASE WHEN regexp_matches(trim(attribute), '^[0-9]{1,2}-[0-9]{4}$')
                   AND TRY_CAST(split_part(trim(attribute), '-', 1) AS INTEGER) BETWEEN 1 AND 12
              THEN make_date(TRY_CAST(split_part(trim(attribute), '-', 2) AS INTEGER),
                             TRY_CAST(split_part(trim(attribute), '-', 1) AS INTEGER), 1) END AS m
  FROM borrower_attributes WHERE lower(code) = 'ult_pago'
)"""

ELIGIBLE_FOR_PERIOD_SQL = f"""
WITH {PAID_MONTHS_CTE}
SELECT b.borrowernumber, c.enrolmentfee
FROM borrowers b JOIN categories c ON b.categorycode = c.categorycode
WHERE c.enrolmentfee > 0 AND b.dateenrolled <= DATE '2011-06-01' AND b.dateexpiry > DATE '2011-06-15'
  AND EXISTS (SELECT 1 FROM paid p WHERE p.borrowernumber = b.borrowernumber AND p.m < DATE '2011-06-01')
  AND NOT EXISTS (SELECT 1 FROM accountlines_fees f WHERE f.borrowernumber = b.borrowernumber
                  AND f.year = 2011 AND f.fees = 6)
"""

MAX_ACCOUNTNO_CTE = """
top AS (
  SELECT borrowernumber, max(accountno) AS mx FROM (
    SELECT borrowernumber, accountno FROM accountlines
    UNION ALL SELECT borrowernumber, accountno FROM accountlines_fees) GROUP BY borrowernumber
)"""

GENERATE_PERIOD_FEES_SQL = f"""
WITH {MAX_ACCOUNTNO_CTE}, e AS ({ELIGIBLE_FOR_PERIOD_SQL})
SELECT e.borrowernumber, CAST(COALESCE(top.mx, 0) + 1 AS INTEGER) AS accountno, DATE '2011-06-01' AS date,
       e.enrolmentfee AS amount, 'Couta societaria 6-2011' AS description, 2011 AS year, 6 AS fees
FROM e LEFT JOIN top ON e.borrowernumber = top.borrowernumber
"""

DELETE_PERIOD_FEES_SQL = """
WITH k AS (SELECT DISTINCT a.borrowernumber, a.accountno
           FROM accountlines a JOIN accountlines_fees f
             ON a.borrowernumber = f.borrowernumber AND a.accountno = f.accountno
           WHERE a.accounttype = 'fee' AND a.amountoutstanding > 0 AND f.year = 2011 AND f.fees = 6)
SELECT k.borrowernumber, k.accountno, COUNT(*) AS ledger_rows
FROM k JOIN accountlines a ON a.borrowernumber = k.borrowernumber AND a.accountno = k.accountno
GROUP BY k.borrowernumber, k.accountno
"""

DEBT_MIGRATION_MONTHS_SQL = f"""
WITH {PAID_MONTHS_CTE},
mm AS (
  SELECT p.borrowernumber, p.attribute, CAST((2011 * 12 + 6) - (year(p.m) * 12 + month(p.m)) AS INTEGER) AS months,
         c.enrolmentfee
  FROM paid p JOIN borrowers b ON b.borrowernumber = p.borrowernumber AND b.categorycode = 'AD'
  JOIN categories c ON c.categorycode = 'AD'
  WHERE p.m IS NOT NULL
)
SELECT borrowernumber, attribute, months, enrolmentfee,
       CAST(CASE WHEN months > 0 THEN months WHEN months < 0 THEN -2 * months ELSE 0 END AS INTEGER) AS lines
FROM mm WHERE months < 20
"""

MIGRATE_DEBT_SQL = f"""
WITH {PAID_MONTHS_CTE}, {MAX_ACCOUNTNO_CTE},
mm AS (
  SELECT p.borrowernumber, p.attribute, CAST((2011 * 12 + 6) - (year(p.m) * 12 + month(p.m)) AS INTEGER) AS months,
         c.enrolmentfee
  FROM paid p JOIN borrowers b ON b.borrowernumber = p.borrowernumber AND b.categorycode = 'AD'
  JOIN categories c ON c.categorycode = 'AD'
  WHERE p.m IS NOT NULL),
cp AS (SELECT *, row_number() OVER (PARTITION BY borrowernumber, attribute, months, enrolmentfee) - 1 AS copy
       FROM mm WHERE months < 20 AND months <> 0),
ks AS (SELECT *, unnest(generate_series(0, abs(months) - 1)) AS i FROM cp),
lines AS (
  SELECT *, 0 AS j,
         CASE WHEN months > 0 THEN DATE '2011-06-01' - to_months(months - 1 - i)
              ELSE DATE '2011-06-01' + to_months(-months - 1 - i) END AS period
  FROM ks
  UNION ALL
  SELECT *, 1 AS j, DATE '2011-06-01' + to_months(-months - 1 - i) AS period FROM ks WHERE months < 0)
SELECT l.borrowernumber,
       CAST(COALESCE(top.mx, 0) + row_number() OVER (PARTITION BY l.borrowernumber ORDER BY l.attribute, l.copy, l.i, l.j)
            AS INTEGER) AS accountno,
       DATE '2011-06-15' AS date,
       CASE WHEN j = 1 THEN -enrolmentfee ELSE enrolmentfee END AS amount,
       CASE WHEN months > 0 THEN 'Deuda Migrada ' WHEN j = 0 THEN 'Couta Migrada ' ELSE 'Pago Migrado ' END
         || CAST(month(period) AS VARCHAR) || '-' || CAST(year(period) AS VARCHAR) AS description,
       CASE WHEN j = 1 THEN 'Pay' ELSE 'fee' END AS accounttype,
       CASE WHEN months > 0 THEN enrolmentfee ELSE CAST(0 AS DECIMAL(18,2)) END AS amountoutstanding,
       CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS fees
FROM lines l LEFT JOIN top ON top.borrowernumber = l.borrowernumber
"""


def _eligible_sql(year: int, month: int, as_of: str) -> str:
    return f"""
SELECT b.borrowernumber, c.enrolmentfee, {year} AS year, {month} AS fees
FROM borrowers b JOIN categories c ON b.categorycode = c.categorycode
WHERE c.enrolmentfee > 0 AND b.dateenrolled <= DATE '{year}-{month:02d}-01' AND b.dateexpiry > DATE '{as_of}'
  AND EXISTS (SELECT 1 FROM paid p WHERE p.borrowernumber = b.borrowernumber AND p.m < DATE '{year}-{month:02d}-01')
  AND NOT EXISTS (SELECT 1 FROM accountlines_fees f WHERE f.borrowernumber = b.borrowernumber
                  AND f.year = {year} AND f.fees = {month})"""


CATCH_UP_FEES_SQL = f"""
WITH {PAID_MONTHS_CTE}, {MAX_ACCOUNTNO_CTE},
e AS ({" UNION ALL ".join(_eligible_sql(2011, m, "2011-06-15") for m in range(1, 7))})
SELECT e.borrowernumber,
       CAST(COALESCE(top.mx, 0) + row_number() OVER (PARTITION BY e.borrowernumber ORDER BY e.year, e.fees) AS INTEGER)
         AS accountno,
       make_date(e.year, e.fees, 1) AS date, e.enrolmentfee AS amount,
       'Couta societaria ' || CAST(e.fees AS VARCHAR) || '-' || CAST(e.year AS VARCHAR) AS description,
       e.year, e.fees
FROM e LEFT JOIN top ON top.borrowernumber = e.borrowernumber
"""
