"""Reading staged payment rows (parquet or CSV) with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .schemas import IMPORT_ACOUNTLINES

CORRUPT = "_corrupt_record"


def read_staged_csv(spark: SparkSession, path: str, header: bool = True) -> tuple[DataFrame, DataFrame]:
    """(readable rows, unreadable records) of a staged CSV export.

    Records that do not fit the schema (bad date or amount, wrong field
    count) are kept as raw text in the second frame for quarantine instead
    of failing the load or silently turning into nulls.
    """
    schema = StructType(IMPORT_ACOUNTLINES.fields + [StructField(CORRUPT, StringType(), True)])
    raw = (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    good = raw.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    # The parsed columns stay next to the raw text: Spark does not scan a
    # text source for its corrupt-record column alone.
    bad = raw.filter(F.col(CORRUPT).isNotNull()).select(
        *[f.name for f in IMPORT_ACOUNTLINES.fields],
        F.col(CORRUPT).alias("record"),
        F.lit("unreadable").alias("status"),
    )
    return good, bad
