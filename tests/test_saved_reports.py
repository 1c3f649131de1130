"""Stored reports: run from another session, replaced by name, same rows as the jobs."""

from __future__ import annotations

import os

import pytest

from duesledger.operators import analytics, reports
from duesledger.plans import catalog
from duesledger.sources.tables import load_tables

from .builders import line, link, tables
from .compare import same_bag, spark_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_reports_give_the_rows_of_their_jobs(spark, data_dir, scratch, name):
    root = os.path.join(scratch, "reports")
    catalog.StoredReports(spark, root).install(catalog.STANDARD_REPORTS)
    later = spark.newSession()
    stored, t = catalog.StoredReports(later, root), load_tables(later, os.path.join(data_dir, name))
    for collector in ("Ventanilla", "ventanilla ", "%a%"):
        for report, params, job in (
            (catalog.BALANCE_REPORT, {}, reports.report_balance(t, collector)),
            (catalog.MONTHLY_REPORT, {"anio": 2010, "mes": 12}, reports.report_monthly_collections(t, collector, 2010, 12)),
            (catalog.ACCOUNT_STATE_REPORT, {}, reports.report_account_state(t, collector)),
        ):
            rows = stored.run(t, report, cobrador=collector, **params)
            assert rows.columns == job.columns
            if report == catalog.BALANCE_REPORT:
                assert spark_rows(rows) == spark_rows(job)
            else:
                same, difference = same_bag(spark_rows(rows), spark_rows(job))
                assert same, difference


def test_ids_stay_when_reports_are_replaced(spark, scratch):
    root = os.path.join(scratch, "reports")
    stored = catalog.StoredReports(spark, root)
    stored.install(catalog.STANDARD_REPORTS)
    stored.install(catalog.STANDARD_REPORTS)
    assert stored.store.current_version() == 1
    ids = {r["report_name"]: r["id"] for r in stored.all()}
    assert sorted(ids.values()) == [1, 2, 3]
    count = catalog.ReportDefinition(catalog.MONTHLY_REPORT, ("least",), "SELECT count(*) AS n FROM {accountlines} WHERE amount >= :least")
    stored.install([catalog.ReportDefinition("Otro", (), "SELECT 1 AS one"), count])
    assert {r["report_name"]: r["id"] for r in catalog.StoredReports(spark, root).all()} == ids | {"Otro": 4}
    t = tables(spark, accountlines=[line(1, 1, 5), line(1, 2, 9)])
    assert stored.run(t, catalog.MONTHLY_REPORT, least=6).first()["n"] == 1
    assert stored.run(t, "Otro").first()["one"] == 1
    with pytest.raises(TypeError):
        stored.run(t, catalog.MONTHLY_REPORT)
    with pytest.raises(KeyError):
        stored.run(t, "none")


def test_only_form_payments_to_a_collector_count_as_such(spark):
    pays = ["Cobrado Couta 1-2011 (Ana)", "Cobrado Couta 1-2011 ", "Pago Migrado 1-2011", "Cobrado por Ana"]
    t = tables(
        spark,
        accountlines=[line(1, n, -(2**n), "Pay", 0, desc=text) for n, text in enumerate(pays)],
        accountlines_fees=[link(1, 0, 2011, 1, "Ana"), link(1, 1, 2011, 1), link(1, 2, 2011, 1, "Ana")],
    )
    row = analytics.member_payment_history(t).first()
    assert (row.paid_form, row.paid_other, row.collectors) == (1, 14, ["Ana"])
