"""Column expressions for periods, names, money texts and raw-input parsing.

Everything here is a native Spark expression (no Python UDF), so it stays in
whole-stage code generation and works under ANSI mode: parsing of dirty text
goes through ``try_cast`` and regular expressions, never a failing cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import MONEY

ColumnOrName = Column | str

# Attribute codes of the member attribute bag.
COLLECTOR_CODE = "cobrador"
LAST_PAID_CODE = "ult_pago"

# Description texts of ledger lines, as the dues screens write them.
FEE_TEXT = "Couta societaria "
REENROL_FEE_TEXT = "Reinscripcion y Couta societaria "
WRITE_OFF_SUFFIX = " - Deuda dada de baja por reinscripcion"
ARREARS_TEXT = "Deuda Migrada "
PREPAID_FEE_TEXT = "Couta Migrada "
PREPAID_PAY_TEXT = "Pago Migrado "
IMPORT_CHARGE_TEXT = "Couta hasta "
COLLECTED_BY_TEXT = "Cobrado por "
RECEIPT_TEXT = "recibo numero "
PAID_TEXT = "Cobrado "

# A staged collector value that is a receipt number: optional '-' then only
# digits, '.' or '|' (the empty text included).
RECEIPT_NUMBER_PATTERN = r"^-?[0-9.|]*$"
# A plain decimal amount typed on a form: digits with an optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
# A last-paid period text: month (1 or 2 digits) and four-digit year.
MONTH_YEAR_PATTERN = r"^([0-9]{1,2})-([0-9]{4})$"
# Leading number of a text, as a numeric sort of card numbers reads it.
LEADING_NUMBER_PATTERN = r"^([-+]?[0-9]+(\.[0-9]+)?)"
# Leading number of a money display text ('1,234.50' reads as 1).
DISPLAY_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_is(code_col: ColumnOrName, code: str) -> Column:
    """Attribute code comparison ignoring letter case."""
    return F.lower(col(code_col)) == F.lit(code.lower())


def name_key(c: ColumnOrName) -> Column:
    """Key for comparing names ignoring letter case and trailing blanks."""
    return F.lower(F.rtrim(col(c)))


def collector_group(c: ColumnOrName) -> Column:
    """Staged collector normalised: lower-cased and trimmed; receipt numbers,
    empty and null values all become ''."""
    norm = F.lower(F.trim(col(c)))
    return F.when(norm.isNull() | norm.rlike(RECEIPT_NUMBER_PATTERN), F.lit("")).otherwise(norm)


def is_receipt_number(c: ColumnOrName) -> Column:
    """True when the collector text (null read as empty) is a receipt number."""
    return F.coalesce(col(c), F.lit("")).rlike(RECEIPT_NUMBER_PATTERN)


def period_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """First day of (year, month); null when the month is outside 1..12."""
    y, m = col(year), col(month)
    return F.when(
        y.isNotNull() & m.between(1, 12) & y.between(1, 9999), F.make_date(y, m, F.lit(1))
    )


def month_year_start(text: ColumnOrName) -> Column:
    """First day of a trimmed 'M-YYYY' or 'MM-YYYY' text (month 1..12), else null."""
    t = F.trim(col(text))
    ok = t.rlike(MONTH_YEAR_PATTERN)
    month = F.regexp_extract(t, MONTH_YEAR_PATTERN, 1).try_cast("int")
    year = F.regexp_extract(t, MONTH_YEAR_PATTERN, 2).try_cast("int")
    return F.when(ok & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def month_index(d: ColumnOrName) -> Column:
    """Months since year 0 of a date: differences give whole months."""
    return F.year(col(d)) * 12 + F.month(col(d))


def month_start(d: ColumnOrName) -> Column:
    return F.trunc(col(d), "month")


def period_text(year: ColumnOrName, month: ColumnOrName, sep: str = "-") -> Column:
    """'M-YYYY' (or 'M/YYYY'), month without a leading zero."""
    return F.concat(col(month).cast("string"), F.lit(sep), col(year).cast("string"))


def money_text(c: ColumnOrName) -> Column:
    """Two decimals with comma thousands separators: 1234.5 -> '1,234.50'."""
    return F.format_number(col(c), 2)


def display_number(c: ColumnOrName) -> Column:
    """The number at the start of the money display text, as the old screens
    added it: '1,234.50' counts as 1, '999.99' as 999.99."""
    text = money_text(c)
    return F.regexp_extract(text, DISPLAY_NUMBER_PATTERN, 0).try_cast(MONEY)


def plain_decimal(c: ColumnOrName) -> Column:
    """A typed amount: trimmed text of digits with optional fraction, as
    decimal(18,2) rounded half up; anything else is null."""
    t = F.trim(col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(MONEY))


def digits_as(c: ColumnOrName, type_name: str) -> Column:
    """Text of digits only as an integer type, null when not digits or too big."""
    t = col(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast(type_name))


def leading_number(c: ColumnOrName) -> Column:
    """Numeric value of the leading number of a text (0 when there is none)."""
    num = F.regexp_extract(col(c), LEADING_NUMBER_PATTERN, 1)
    return F.coalesce(F.when(num != "", num.try_cast("double")), F.lit(0.0))


def full_name(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Two name parts joined by one blank, nulls skipped."""
    return F.concat_ws(" ", col(first), col(second))


def card_key(c: ColumnOrName) -> Column:
    """Card number compared ignoring letter case and trailing blanks."""
    return name_key(c)
