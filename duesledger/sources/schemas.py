"""Declared schemas of the ledger tables.

Money is ``decimal(18,2)``; a dues period is ``(year, fees)`` where ``fees`` is
the month 1-12. Reading with these schemas (never inferring) keeps types stable
across files and lets the parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


BORROWERS = _schema(
    ("borrowernumber", LongType(), False),
    ("cardnumber", StringType(), True),
    ("surname", StringType(), True),
    ("firstname", StringType(), True),
    ("address", StringType(), True),
    ("address2", StringType(), True),
    ("city", StringType(), True),
    ("zipcode", StringType(), True),
    ("country", StringType(), True),
    ("phone", StringType(), True),
    ("email", StringType(), True),
    ("branchcode", StringType(), True),
    ("categorycode", StringType(), True),
    ("dateenrolled", DateType(), True),
    ("dateexpiry", DateType(), True),
)

BORROWER_ATTRIBUTES = _schema(
    ("borrowernumber", LongType(), True),
    ("code", StringType(), True),
    ("attribute", StringType(), True),
)

ACCOUNTLINES = _schema(
    ("borrowernumber", LongType(), True),
    ("accountno", IntegerType(), True),
    ("date", DateType(), True),
    ("amount", MONEY, True),
    ("description", StringType(), True),
    ("accounttype", StringType(), True),
    ("amountoutstanding", MONEY, True),
    ("notify_id", IntegerType(), True),
    ("notify_level", IntegerType(), True),
    ("timestamp", TimestampType(), True),
)

ACCOUNTLINES_FEES = _schema(
    ("borrowernumber", LongType(), True),
    ("accountno", IntegerType(), True),
    ("year", IntegerType(), True),
    ("fees", IntegerType(), True),
    ("collector", StringType(), True),
    ("receipt_number", IntegerType(), True),
)

IMPORT_ACOUNTLINES = _schema(
    ("socio", StringType(), True),
    ("fechaPago", DateType(), True),
    ("fechaCobro", StringType(), True),
    ("cobrador", StringType(), True),
    ("monto", MONEY, True),
)

PAYMENT_FIELDS = _schema(
    ("seq", LongType(), True),
    ("form_id", LongType(), True),
    ("field", StringType(), True),
    ("value", StringType(), True),
    ("collector", StringType(), True),
)

CATEGORIES = _schema(
    ("categorycode", StringType(), True),
    ("description", StringType(), True),
    ("enrolmentfee", MONEY, True),
    ("category_type", StringType(), True),
)

CATEGORIES_FEES = _schema(
    ("categorycode", StringType(), True),
    ("fee_amount", MONEY, True),
    ("fees_by_year", IntegerType(), True),
)

BRANCHES = _schema(
    ("branchcode", StringType(), True),
    ("branchname", StringType(), True),
)

AUTHORISED_VALUES = _schema(
    ("id", LongType(), True),
    ("category", StringType(), True),
    ("authorised_value", StringType(), True),
    ("lib", StringType(), True),
)

FEE_SETTINGS = _schema(
    ("variable", StringType(), True),
    ("value", StringType(), True),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "borrowers": BORROWERS,
    "borrower_attributes": BORROWER_ATTRIBUTES,
    "accountlines": ACCOUNTLINES,
    "accountlines_fees": ACCOUNTLINES_FEES,
    "import_acountlines": IMPORT_ACOUNTLINES,
    "payment_fields": PAYMENT_FIELDS,
    "categories": CATEGORIES,
    "categories_fees": CATEGORIES_FEES,
    "branches": BRANCHES,
    "authorised_values": AUTHORISED_VALUES,
    "fee_settings": FEE_SETTINGS,
}

# Dimension tables with a fixed, small number of rows: safe to broadcast.
SMALL_DIMENSIONS = ("categories", "categories_fees", "branches", "fee_settings")

# Column lists of the two ledger tables, in stored order.
LEDGER_COLUMNS = [f.name for f in ACCOUNTLINES.fields]
LINK_COLUMNS = [f.name for f in ACCOUNTLINES_FEES.fields]

LINE_STRUCT = StructType(
    [
        StructField("accountno", IntegerType(), True),
        StructField("amount", MONEY, True),
        StructField("description", StringType(), True),
    ]
)

BOOLEAN = BooleanType()
