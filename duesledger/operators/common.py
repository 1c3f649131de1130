"""Building blocks shared by the dues jobs: open fees, collector attributes,
next account numbers and settings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..sources.schemas import MONEY
from ..sources.tables import Tables

KEY = ["borrowernumber", "accountno"]


def links(t: Tables) -> DataFrame:
    """Period link rows; the key (borrowernumber, accountno) is unique."""
    return t.accountlines_fees


def fee_lines(t: Tables) -> DataFrame:
    """Ledger rows of type 'fee' that have a period link row, with the period."""
    ledger = t.accountlines.filter(F.col("accounttype") == "fee")
    return ledger.join(
        links(t).select(*KEY, "year", "fees", "collector", "receipt_number"), KEY, "inner"
    )


def open_fees(t: Tables) -> DataFrame:
    """Open dues fees: type 'fee', outstanding above 0, with a period link row.

    Repeated ledger rows are kept. The filter on the ledger is pushed into the
    parquet scan before the join.
    """
    ledger = t.accountlines.filter(
        (F.col("accounttype") == "fee") & (F.col("amountoutstanding") > 0)
    )
    return ledger.join(links(t).select(*KEY, "year", "fees"), KEY, "inner")


def collector_attributes(t: Tables) -> DataFrame:
    """Rows of the attribute bag with code 'cobrador' (any letter case)."""
    return t.borrower_attributes.filter(X.code_is("code", X.COLLECTOR_CODE)).select(
        "borrowernumber", F.col("attribute").alias("cobrador")
    )


def collector_members(t: Tables, collector: str) -> DataFrame:
    """Attribute rows naming ``collector`` ignoring case and trailing blanks."""
    return collector_attributes(t).filter(X.name_key("cobrador") == X.name_key(F.lit(collector)))


def last_paid_attributes(t: Tables) -> DataFrame:
    """'ult_pago' attribute rows with the parsed month (null when unreadable)."""
    return t.borrower_attributes.filter(X.code_is("code", X.LAST_PAID_CODE)).select(
        "borrowernumber", "attribute", X.month_year_start("attribute").alias("paid_month")
    )


def max_accountno(t: Tables, members: DataFrame | None = None) -> DataFrame:
    """Largest account number per member over the ledger and the link table.

    With ``members`` (a small set, such as the members of one micro-batch)
    only their keys are aggregated: the set is joined to both key scans
    before the aggregate, so the ledger's keys are not shuffled."""
    ledger_keys = t.accountlines.select(*KEY)
    link_keys = links(t).select(*KEY)
    if members is not None:
        wanted = members.select("borrowernumber").distinct()
        ledger_keys = ledger_keys.join(wanted, "borrowernumber", "left_semi")
        link_keys = link_keys.join(wanted, "borrowernumber", "left_semi")
    both = ledger_keys.unionByName(link_keys)
    return both.groupBy("borrowernumber").agg(F.max("accountno").alias("max_accountno"))


def setting(t: Tables, variable: str) -> str | None:
    """Value of one dues setting (a seven-row table; read once as a job argument)."""
    row = t.fee_settings.filter(F.col("variable") == variable).select("value").first()
    return None if row is None else row[0]


def setting_decimal(t: Tables, variable: str) -> Decimal | None:
    value = setting(t, variable)
    if value is None:
        return None
    try:
        return Decimal(value.strip()).quantize(Decimal("0.01"))
    except ArithmeticError:
        return None


def setting_int(t: Tables, variable: str) -> int | None:
    value = setting(t, variable)
    try:
        return int(value.strip()) if value is not None else None
    except ValueError:
        return None


def money(value) -> F.Column:
    return F.lit(value).cast(MONEY)


def total_owed_per_member(t: Tables) -> DataFrame:
    """Sum of amountoutstanding and row count per member over all ledger rows."""
    return t.accountlines.groupBy("borrowernumber").agg(
        F.sum("amountoutstanding").alias("owed"), F.count(F.lit(1)).alias("lines")
    )
