"""A ledger change as data, and its application to both ledger tables.

Every writing job returns a :class:`LedgerDelta` instead of updating rows in
place: parquet has no row update, and keeping the change as DataFrames lets
one publish step write the ledger and the period link table together.
:func:`apply_delta` gives both tables in full, :func:`changed_rows` only what a
store has to add to them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.schemas import ACCOUNTLINES, ACCOUNTLINES_FEES, LEDGER_COLUMNS, LINK_COLUMNS, MONEY

KEY = ["borrowernumber", "accountno"]
#: The version of a store that wrote a row; 0 for the table it started from.
VERSION = "__version"


@dataclass
class LedgerDelta:
    """Inserts, updates and deletes for the two ledger tables, plus log lines.

    new_lines:    rows with the ledger columns
    new_links:    rows with the link-table columns
    updates:      (borrowernumber, accountno, amountoutstanding, description),
                  for every row of a key; a null column keeps the stored value,
                  and where a key repeats, its lowest values count
    row_updates:  the same with ``row`` (see :func:`row_mark`), for that row of
                  the key only
    deleted_keys: (borrowernumber, accountno); a deleted key wins over an update
    log:          one ``text`` column
    """

    new_lines: DataFrame | None = None
    new_links: DataFrame | None = None
    updates: DataFrame | None = None
    row_updates: DataFrame | None = None
    deleted_keys: DataFrame | None = None
    log: DataFrame | None = None
    extra: dict[str, DataFrame] = field(default_factory=dict)

    def combine(self, other: "LedgerDelta") -> "LedgerDelta":
        def union(a, b):
            if a is None:
                return b
            if b is None:
                return a
            return a.unionByName(b)

        return LedgerDelta(
            union(self.new_lines, other.new_lines),
            union(self.new_links, other.new_links),
            union(self.updates, other.updates),
            union(self.row_updates, other.row_updates),
            union(self.deleted_keys, other.deleted_keys),
            union(self.log, other.log),
            {**self.extra, **other.extra},
        )


def stored_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Project to the columns of a table with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ledger_rows(df: DataFrame) -> DataFrame:
    return stored_rows(df, ACCOUNTLINES)


def link_rows(df: DataFrame) -> DataFrame:
    return stored_rows(df, ACCOUNTLINES_FEES)


def with_balance_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """``ledger`` with ``changes`` (borrowernumber, accountno, change) added to
    the outstanding amounts, on every row of a key. Unknown amounts stay so."""
    sums = changes.groupBy(*KEY).agg(F.sum("change").alias("__change"))
    changed = F.coalesce(F.col("amountoutstanding") + F.col("__change"), "amountoutstanding")
    return ledger.join(sums, KEY, "left").withColumn("amountoutstanding", changed.cast(MONEY)).select(*ledger.columns)


def without_removed(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """``rows`` but those whose key a later version is listed with in ``removed``;
    rows of that same version stay. Drops the version column."""
    last = removed.groupBy(*KEY).agg(F.max(VERSION).alias("__removed"))
    stays = F.col("__removed").isNull() | (F.col(VERSION) >= F.col("__removed"))
    return rows.join(last, KEY, "left").filter(stays).select(*[c for c in rows.columns if c != VERSION])


def row_mark() -> Column:
    """Tells the rows that share a key apart: a hash of all ledger columns and
    of which are null. Identical rows share it."""
    return F.xxhash64(*[part for c in LEDGER_COLUMNS for part in (F.col(c), F.col(c).isNull())])


def log_lines(spark: SparkSession, texts: list[str]) -> DataFrame:
    return spark.createDataFrame([(t,) for t in texts], "text string")


def _updated(base: DataFrame, updates: DataFrame, by: list[str]) -> DataFrame:
    """``base`` with the values of ``updates`` on every row that agrees in ``by``."""
    new = updates.groupBy(*by).agg(
        F.min("amountoutstanding").alias("__new_out"), F.min("description").alias("__new_desc")
    )
    return (
        base.join(new, by, "left")
        .withColumn("amountoutstanding", F.coalesce("__new_out", "amountoutstanding"))
        .withColumn("description", F.coalesce("__new_desc", "description"))
        .drop("__new_out", "__new_desc")
    )


def _apply_one(base: DataFrame, columns: list[str], inserts, updates, row_updates, deletes) -> DataFrame:
    out = base
    if deletes is not None:
        out = out.join(deletes.select(*KEY).distinct(), KEY, "left_anti")
    if row_updates is not None:
        out = _updated(out.withColumn("row", row_mark()), row_updates, [*KEY, "row"])
    if updates is not None:
        out = _updated(out, updates, KEY)
    out = out.select(*columns)
    if inserts is not None:
        out = out.unionByName(inserts.select(*columns))
    return out


def apply_delta(ledger: DataFrame, links: DataFrame, delta: LedgerDelta) -> tuple[DataFrame, DataFrame]:
    """New versions of (ledger, links) after the delta.

    Deletes are an anti join, updates a left join on the key replacing the
    changed columns on every row of the key, inserts a union.
    """
    new_ledger = _apply_one(
        ledger.select(*LEDGER_COLUMNS),
        LEDGER_COLUMNS,
        None if delta.new_lines is None else ledger_rows(delta.new_lines),
        delta.updates,
        delta.row_updates,
        delta.deleted_keys,
    )
    new_links = _apply_one(
        links.select(*LINK_COLUMNS),
        LINK_COLUMNS,
        None if delta.new_links is None else link_rows(delta.new_links),
        None,
        None,
        delta.deleted_keys,
    )
    return new_ledger, new_links


def changed_rows(ledger: DataFrame, delta: LedgerDelta) -> dict[str, DataFrame]:
    """The delta as rows to add: the keys whose stored lines and links go, and the
    new lines and links. All lines of an updated key go and come back as they are
    after the update, so the rest of the ledger is read but not written."""
    gone = None if delta.deleted_keys is None else delta.deleted_keys.select(*KEY)
    rows = {} if gone is None else {"removed_links": gone.distinct()}
    updated = [u.select(*KEY) for u in (delta.updates, delta.row_updates) if u is not None]
    lines = None if delta.new_lines is None else ledger_rows(delta.new_lines)
    if updated:
        touched = reduce(DataFrame.unionByName, updated).distinct()
        stored = ledger.select(*LEDGER_COLUMNS).join(touched, KEY, "left_semi")
        lines = _apply_one(stored, LEDGER_COLUMNS, lines, delta.updates, delta.row_updates, gone)
        gone = touched if gone is None else gone.unionByName(touched)
    if gone is not None:
        rows["removed_lines"] = gone.distinct()
    if lines is not None:
        rows["accountlines"] = lines
    if delta.new_links is not None:
        rows["accountlines_fees"] = link_rows(delta.new_links)
    return rows


def delta_counts(ledger: DataFrame, links: DataFrame, delta: LedgerDelta) -> DataFrame:
    """Per table: rows before, inserted, updated, deleted and after.

    One pass per table: each stored row is flagged as deleted or updated by
    a join with the (distinct) key sets; inserted rows are added with their
    own flags; a grouped sum gives the counts.
    """
    spark = ledger.sparkSession
    frames = []
    for name, base, inserts, changes in (
        ("accountlines", ledger.withColumn("row", row_mark()), delta.new_lines,
         [(delta.updates, KEY), (delta.row_updates, [*KEY, "row"])]),
        ("accountlines_fees", links, delta.new_links, []),
    ):
        flagged = base.withColumn("__upd", F.lit(False))
        for updates, by in changes:
            if updates is not None:
                named = updates.select(*by).distinct().withColumn("__named", F.lit(True))
                flagged = flagged.join(named, by, "left").withColumn(
                    "__upd", F.col("__upd") | F.col("__named").isNotNull()
                ).drop("__named")
        if delta.deleted_keys is not None:
            dk = delta.deleted_keys.select(*KEY).distinct().withColumn("__del", F.lit(1))
            flagged = flagged.join(dk, KEY, "left")
        else:
            flagged = flagged.withColumn("__del", F.lit(None).cast("int"))
        deleted = F.col("__del").isNotNull()
        stored = flagged.select(
            F.lit(name).alias("table"),
            F.lit(1).alias("before"),
            F.lit(0).alias("inserted"),
            F.when(~deleted & F.col("__upd"), 1).otherwise(0).alias("updated"),
            F.when(deleted, 1).otherwise(0).alias("deleted"),
            F.when(deleted, 0).otherwise(1).alias("after"),
        )
        frames.append(stored)
        if inserts is not None:
            frames.append(
                inserts.select(
                    F.lit(name).alias("table"),
                    F.lit(0).alias("before"),
                    F.lit(1).alias("inserted"),
                    F.lit(0).alias("updated"),
                    F.lit(0).alias("deleted"),
                    F.lit(1).alias("after"),
                )
            )
    names = spark.createDataFrame([("accountlines",), ("accountlines_fees",)], "table string")
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    sums = union.groupBy("table").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("before", "inserted", "updated", "deleted", "after")]
    )
    return names.join(sums, "table", "left").select(
        "table",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("before", "inserted", "updated", "deleted", "after")],
    )
