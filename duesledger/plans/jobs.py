"""End-to-end ledger jobs: compute a change on the current ledger version and
publish it as the next version of the store, with its log lines.

Jobs write what they change and leave the rest of the ledger alone: new rows,
deleted keys, and the lines of updated keys as they are afterwards. Only repair
and :meth:`LedgerJobs.rewrite_ledger` write both ledger tables in full. Every job takes a ``run_id``: running it again with the same id
after a stop publishes nothing new and returns the version already written.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, audits, charges, imports, membership, payments, receipts, repair
from ..operators.common import setting_int
from ..operators.views import DEFAULT_AS_OF, DEFAULT_COLLECTOR, DEFAULT_MONTH, DEFAULT_YEAR
from ..session import cut_lineage, scratch_dir
from ..sources.tables import Tables, load_tables
from . import monthly
from .delta import LedgerDelta, changed_rows
from .store import LedgerStore


def new_run(label: str) -> str:
    """A run id of its own for each call, so new input is never taken for a repeat."""
    return f"{label}-{uuid.uuid4().hex}"


class LedgerJobs:
    """The writing jobs over one store and its base tables."""

    def __init__(self, spark: SparkSession, base_path: str, store_root: str):
        self.spark = spark
        self.base = load_tables(spark, base_path)
        self.store = LedgerStore(spark, store_root)

    def current(self) -> Tables:
        return self.store.tables(base=self.base)

    def _log(self, delta: LedgerDelta, job: str) -> DataFrame | None:
        if delta.log is None:
            return None
        return delta.log.select(F.lit(job).alias("job"), "text", F.current_timestamp().alias("logged_at"))

    def _publish(self, t: Tables, delta: LedgerDelta, job: str, run_id: str, extra: dict | None = None) -> int:
        # The updated keys and their new lines must come from the same updates.
        updates = {
            name: cut_lineage(df)
            for name in ("updates", "row_updates", "deleted_keys")
            if (df := getattr(delta, name)) is not None
        }
        append = {**(extra or {}), **changed_rows(t.accountlines, replace(delta, **updates))}
        log = self._log(delta, job)
        if log is not None:
            append["operation_log"] = log
        return self.store.publish(job=job, run_id=run_id, append=append)

    # Adding jobs.

    def generate_period_fees(self, year=DEFAULT_YEAR, month=DEFAULT_MONTH, as_of=DEFAULT_AS_OF, run_id=None) -> int:
        t = self.current()
        delta = charges.generate_period_fees_delta(t, year, month, as_of)
        return self._publish(t, delta, "generate_period_fees", run_id or new_run(f"generate-{year}-{month}"))

    def catch_up_fees(self, first=(2011, 1), last=(2011, 6), as_of=DEFAULT_AS_OF, run_id=None) -> int:
        t = self.current()
        fees = charges.fee_rows(charges.catch_up_fees(t, first, last, as_of))
        delta = charges.charges_delta(fees)
        delta.log = fees.groupBy("year", "fees").count().select(
            F.concat(F.lit("generadas "), F.col("count").cast("string"), F.lit(" cuotas para "),
                     F.col("fees").cast("string"), F.lit("-"), F.col("year").cast("string")).alias("text")
        )
        return self._publish(t, delta, "catch_up_fees", run_id or new_run(f"catch-up-{first[0]}-{first[1]}-{last[0]}-{last[1]}"))

    def migrate_debt(self, as_of=DEFAULT_AS_OF, run_id=None) -> int:
        t = self.current()
        delta = charges.migrate_debt_delta(t, as_of)
        return self._publish(t, delta, "migrate_debt", run_id or new_run(f"migrate-{as_of}"))

    def advance_fee(self, members: DataFrame, amount: Decimal | None = None, run_id=None) -> int:
        t = self.current()
        fees = charges.fee_rows(charges.advance_fee(t, members, amount))
        return self._publish(t, charges.charges_delta(fees), "advance_fee", run_id or new_run("advance"))

    def post_payments(self, as_of=DEFAULT_AS_OF, run_id=None, fields: DataFrame | None = None) -> int:
        """Post the payment form fields, or a batch of them; seq must rise from
        batch to batch. A payment adds rows and changes none. Payments taken at
        the counter get their receipts, with header and footer, in the same
        version, and rejected ones go to quarantine."""
        t = self.current() if fields is None else self.current().replace(payment_fields=fields)
        judged = cut_lineage(payments.judge_payments(t))
        posted = cut_lineage(payments.post_payments(t, as_of, judged))
        at_counter = payments.counter_receipts(t, as_of=as_of, judged=judged.filter("outstanding_before IS NOT NULL"))
        log = self._log(payments.post_payments_delta_from(posted), "post_payments")
        return self.store.publish(
            job="post_payments",
            run_id=run_id or new_run(f"post-{as_of}"),
            append={
                **payments.posted_rows(posted),
                "counter_receipts": receipts.with_texts(t, at_counter),
                "payment_quarantine": payments.rejected_payments(judged),
                "operation_log": log,
            },
        )

    def import_payments(self, staged: DataFrame | None = None, unreadable: DataFrame | None = None, run_id=None) -> int:
        """Import staged rows; rows that match no member or lack a date or an
        amount (and unreadable records, when given) go to ``import_quarantine``
        with their status, in the same version."""
        t = self.current()
        staged = t.import_acountlines if staged is None else staged
        delta = imports.import_payments_delta(t, staged)
        quarantine = imports.quarantine(delta.extra["staged"]).filter(
            F.col("status").isin("no_member", "no_date", "no_amount")
        ).select("row_no", "socio", "fechaPago", "fechaCobro", "cobrador", "monto", "status", F.lit(None).cast("string").alias("record"))
        if unreadable is not None:
            quarantine = quarantine.unionByName(
                unreadable.select(
                    F.lit(None).cast("long").alias("row_no"),
                    *[F.lit(None).cast(c).alias(n) for n, c in (("socio", "string"), ("fechaPago", "date"),
                                                                ("fechaCobro", "string"), ("cobrador", "string"),
                                                                ("monto", "decimal(18,2)"))],
                    F.lit("unreadable").alias("status"),
                    F.col("record"),
                )
            )
        return self._publish(t, delta, "import_payments", run_id or new_run("import"), {"import_quarantine": quarantine})

    def stage_import(self, staged: DataFrame | None = None, run_id=None) -> int:
        """Check staged rows before an import: those that can't be imported as
        they are go to ``staging_quarantine`` with their status."""
        rejected = imports.quarantine(imports.stage_import_rows(self.current(), staged))
        return self.store.publish(
            job="stage_import", run_id=run_id or new_run("stage"), append={"staging_quarantine": rejected}
        )

    # Changing jobs.

    def apply(self, delta: LedgerDelta, job: str = "ledger_delta", run_id=None) -> int:
        """Publish any change of both ledger tables as one version."""
        return self._publish(self.current(), delta, job, run_id or new_run(job))

    def settle_credit(self, run_id=None) -> int:
        """Carry the credit of over-paid fees onto the members' open fees."""
        return self.apply(analytics.settle_credit_delta(self.current()), "settle_credit", run_id)

    def reenrol(self, members: DataFrame, as_of=DEFAULT_AS_OF, price: Decimal | None = None, run_id=None) -> int:
        t = self.current()
        return self._publish(t, charges.reenrol_delta(t, members, as_of, price), "reenrol", run_id or new_run(f"reenrol-{as_of}"))

    def delete_period_fees(self, payload: str = "6_2011", run_id=None) -> int:
        t = self.current()
        delta = charges.delete_period_fees_delta(t, payload)
        return self._publish(t, delta, "delete_period_fees", run_id or new_run(f"delete-{payload}"))

    def delete_lines(self, keys: DataFrame, run_id=None) -> int:
        t = self.current()
        return self._publish(t, charges.delete_lines_delta(keys), "delete_lines", run_id or new_run("delete-lines"))

    def rewrite_ledger(self, run_id=None) -> int:
        """Write both ledger tables in full as they are now, so that reading them
        no longer has to look up changes and deletions of earlier versions."""
        t = self.current()
        return self.store.publish(
            {"accountlines": t.accountlines, "accountlines_fees": t.accountlines_fees},
            job="rewrite_ledger",
            run_id=run_id or new_run("rewrite"),
        )

    def repair_ledger(self, run_id=None) -> int:
        """Bring both ledger tables to their declared key, in one version. Merged
        repeats and removed links go to quarantine with the reason."""
        repaired = repair.repair_ledger(self.current())
        return self.store.publish(
            {"accountlines": repaired.lines, "accountlines_fees": repaired.links},
            job="repair_ledger",
            run_id=run_id or new_run("repair"),
            append={"ledger_quarantine": repaired.repeated, "link_quarantine": repaired.removed},
        )

    def rename_collectors(self, renames: DataFrame, run_id=None) -> int:
        """Attributes and the official list rewritten together; ledger texts
        and link collectors keep the old names."""
        t = self.current()
        log = charges.rename_log(renames).select(F.lit("rename_collector").alias("job"), "text",
                                                F.current_timestamp().alias("logged_at"))
        return self.store.publish(
            {
                "borrower_attributes": charges.rename_collector(t, renames),
                "authorised_values": charges.rename_authorised_values(t, renames),
            },
            job="rename_collector",
            run_id=run_id or new_run("rename"),
            append={"operation_log": log},
        )

    def refresh_last_paid(self, run_id=None) -> int:
        """Bring the stored last paid periods up to date from the ledger."""
        t = self.current()
        refreshed = membership.refresh_last_paid(t)
        return self.store.publish(
            {"borrower_attributes": membership.with_last_paid(t, refreshed)},
            job="refresh_last_paid",
            run_id=run_id or new_run("last-paid"),
        )

    def collector_receipts(self, collector: str = DEFAULT_COLLECTOR, per_page: int = 3, run_id=None) -> tuple[DataFrame, int]:
        """Receipts of one collector; the receipts and the advanced counter
        ('ReceiptNumber' = start + receipts) are published together."""
        t = self.current()
        start = setting_int(t, "ReceiptNumber") or 0
        rec = receipts.collector_receipts(t, collector, per_page, start)
        version = self._publish_receipts(
            t, rec.withColumn("collector", F.lit(collector)), start, "collector_receipts", run_id or new_run(f"receipts-{collector}")
        )
        return rec, version

    def all_receipts(self, per_page: int = 3, run_id=None) -> tuple[DataFrame, int]:
        """Receipts of every collector, numbered on from the counter, which is
        stored once after all of them."""
        t = self.current()
        start = setting_int(t, "ReceiptNumber") or 0
        rec = receipts.receipts_all_collectors(t, per_page, start)
        return rec, self._publish_receipts(t, rec, start, "receipts_all_collectors", run_id or new_run("receipts"))

    def _publish_receipts(self, t: Tables, rec: DataFrame, start: int, table: str, run_id: str) -> int:
        """Receipts with header and footer, and the counter after them."""
        return self.store.publish(
            {"fee_settings": receipts.settings_after(t, rec, start)},
            job=table,
            run_id=run_id,
            append={table: receipts.with_texts(t, rec)},
        )

    def monthly_dues_run(self, year=DEFAULT_YEAR, month=DEFAULT_MONTH, as_of=DEFAULT_AS_OF, per_page: int = 3, run_id=None) -> DataFrame:
        """A whole dues month as one version: see :func:`monthly.dues_month`.

        Returns the month's figures per member. A month is run once: unless it
        gets another ``run_id``, a repeated call returns the figures stored, and
        one repeated after a stop starts from the tables before the month."""
        run_id = run_id or f"dues-month-{year}-{month:02d}"
        if self.store.version_of_run(run_id) is None:
            done = monthly.dues_month(self.current(), year, month, as_of, per_page)
            figures = done.members.withColumn("run_id", F.lit(run_id))
            self.store.publish(
                {"fee_settings": done.settings},
                job="monthly_dues_run",
                run_id=run_id,
                append={**done.added, "dues_months": figures},
            )
        return self.store.table("dues_months").filter(F.col("run_id") == run_id).drop("run_id")

    def check_keys(self, version: int | None = None, run_id=None) -> int:
        """Key and limit violations of a ledger version, written next to it."""
        t = self.store.tables(version, base=self.base)
        checked = version if version is not None else (self.store.current_version() or 0)
        found = audits.ledger_key_violations(t).withColumn("checked_version", F.lit(checked).cast("long"))
        return self.store.publish(job="ledger_key_violations", run_id=run_id or new_run(f"check-{checked}"),
                                  append={"key_violations": found})


def run_monthly_dues_run(spark: SparkSession, path: str) -> DataFrame:
    """The default month over the tables under ``path``, published to a new store."""
    return LedgerJobs(spark, path, scratch_dir(spark, "dues-month")).monthly_dues_run()


def post_in_batches(spark: SparkSession, path: str, batches: int = 3, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ledger after the payment fields under ``path`` were posted in several
    batches of rising seq, each judged by what the ones before left."""
    jobs = LedgerJobs(spark, path, scratch_dir(spark, "posted-ledger"))
    fields = jobs.base.payment_fields
    shares = [i / batches for i in range(1, batches)]
    cuts = fields.agg(F.percentile_approx("seq", shares, 10_000)).first()[0] or []
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = fields if low is None else fields.filter(F.col("seq") > low)
        jobs.post_payments(as_of, fields=batch if high is None else batch.filter(F.col("seq") <= high))
    return jobs.current().accountlines


def run_post_in_batches(spark: SparkSession, path: str) -> DataFrame:
    return post_in_batches(spark, path).select(
        "borrowernumber", "accountno", "date", "amount", "description", "accounttype", "amountoutstanding"
    )


# Independent SQL (DuckDB dialect): the stored ledger less all accepted payments
# of each fee, and a line per payment.
POST_IN_BATCHES_SQL = f"""
WITH p AS ({payments.POST_PAYMENTS_SQL}),
s AS (SELECT borrowernumber, fee_accountno AS accountno, SUM(paid) AS paid FROM p GROUP BY ALL)
SELECT l.borrowernumber, l.accountno, l.date, l.amount, l.description, l.accounttype,
       l.amountoutstanding - COALESCE(s.paid, 0) AS amountoutstanding
FROM accountlines l LEFT JOIN s ON s.borrowernumber = l.borrowernumber AND s.accountno = l.accountno
UNION ALL
SELECT borrowernumber, pay_accountno, date, amount, description, 'Pay', 0 FROM p
"""
