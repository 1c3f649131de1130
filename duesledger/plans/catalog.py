"""Catalogue of saved reports: run a report by its name with named parameters.

:class:`StoredReports` keeps reports as data: SQL text with named parameters, in
a table that any later process reads. Adding a report under an existing name
replaces it. Parameters are bound as values, never written into the text.
:class:`ReportCatalogue` does the same for reports that are functions, as long as
the process lives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..operators.views import DEFAULT_COLLECTOR, DEFAULT_MONTH, DEFAULT_YEAR
from ..session import scratch_dir
from ..sources.tables import Tables, load_tables
from .store import LedgerStore


@dataclass(frozen=True)
class SavedReport:
    name: str
    run: Callable[..., DataFrame]
    params: dict[str, str]  # catalogue parameter name -> job argument name
    notes: str = ""


# Names of the saved reports as the dues screens call them.
BALANCE_REPORT = "Resumen de cuenta por cobrador"
MONTHLY_REPORT = "Resumen mensual de cobros por cobrador"
ACCOUNT_STATE_REPORT = "Estado de cuenta de socios por cobrador"


class ReportCatalogue:
    def __init__(self) -> None:
        self._reports: dict[str, SavedReport] = {}

    def save(self, report: SavedReport) -> None:
        """Add a report, replacing any report of the same name."""
        self._reports[report.name] = report

    def names(self) -> list[str]:
        return sorted(self._reports)

    def run(self, t: Tables, name: str, **params: object) -> DataFrame:
        if name not in self._reports:
            raise KeyError(f"no saved report named {name!r}")
        report = self._reports[name]
        unknown = set(params) - set(report.params)
        if unknown:
            raise TypeError(f"report {name!r} takes no parameter(s) {sorted(unknown)}")
        args = {report.params[k]: v for k, v in params.items()}
        return report.run(t, **args)


def default_catalogue() -> ReportCatalogue:
    cat = ReportCatalogue()
    cat.save(
        SavedReport(
            BALANCE_REPORT,
            reports.report_balance,
            {"cobrador": "pattern"},
            "How much each child or adult member of a collector still owes.",
        )
    )
    cat.save(
        SavedReport(
            MONTHLY_REPORT,
            reports.report_monthly_collections,
            {"cobrador": "collector", "anio": "year", "mes": "month"},
            "What a collector collected in a month.",
        )
    )
    cat.save(
        SavedReport(
            ACCOUNT_STATE_REPORT,
            reports.report_account_state,
            {"cobrador": "collector"},
            "Old-type debt per member of a collector and the fees it amounts to.",
        )
    )
    return cat


@dataclass(frozen=True)
class ReportDefinition:
    """A report as it is stored: SQL over ``{table}`` names, with its parameters
    as ``:name`` and listed in the order in which a user is asked for them."""

    report_name: str
    parameters: tuple[str, ...]
    definition: str
    notes: str = ""


BALANCE_DEFINITION = r"""
SELECT b.cardnumber, concat_ws(' ', b.firstname, b.surname) AS nombre,
       format_number(CAST(owed.amount * m.times AS DECIMAL(28,2)), 2) AS deuda
FROM {borrowers} b
JOIN (SELECT borrowernumber, count(*) AS times FROM {borrower_attributes}
      WHERE lower(code) = 'cobrador' AND attribute ILIKE :cobrador GROUP BY borrowernumber) m
  ON m.borrowernumber = b.borrowernumber
LEFT JOIN (SELECT borrowernumber, sum(amountoutstanding) AS amount FROM {accountlines} GROUP BY borrowernumber) owed
  ON owed.borrowernumber = b.borrowernumber
WHERE b.categorycode IN ('NI', 'AD')
ORDER BY coalesce(try_cast(nullif(regexp_extract(b.cardnumber, '^([-+]?[0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE), 0),
         b.cardnumber NULLS FIRST, b.borrowernumber
"""

MONTHLY_DEFINITION = """
SELECT b.cardnumber AS Carnet, concat_ws(' ', b.surname, b.firstname) AS Nombre, -a.amount AS Monto, c.attribute AS Cobrador
FROM {accountlines} a
JOIN {borrower_attributes} c ON c.borrowernumber = a.borrowernumber AND lower(c.code) = 'cobrador'
JOIN {borrowers} b ON b.borrowernumber = a.borrowernumber
JOIN {categories} k ON k.categorycode = b.categorycode
WHERE lower(a.accounttype) = 'pay' AND lower(rtrim(c.attribute)) = lower(rtrim(:cobrador))
  AND lower(rtrim(a.description)) = lower(rtrim(concat('Cobrado por ', c.attribute)))
  AND a.date >= make_date(:anio, :mes, 1) AND a.date < add_months(make_date(:anio, :mes, 1), 1)
"""

ACCOUNT_STATE_DEFINITION = """
SELECT b.cardnumber, concat_ws(' ', b.surname, b.firstname) AS Nombre, m.cobrador,
       format_number(CAST(old.debt * m.times AS DECIMAL(28,2)), 2) AS Deuda,
       CAST(round(try_divide(old.debt * m.times, k.enrolmentfee)) AS BIGINT) AS coutas
FROM {borrowers} b
JOIN (SELECT borrowernumber, count(*) AS times, min(attribute) AS cobrador FROM {borrower_attributes}
      WHERE lower(code) = 'cobrador' AND lower(rtrim(attribute)) = lower(rtrim(:cobrador)) GROUP BY borrowernumber) m
  ON m.borrowernumber = b.borrowernumber
JOIN {categories} k ON k.categorycode = b.categorycode
JOIN (SELECT borrowernumber, sum(amountoutstanding) AS debt FROM {accountlines} WHERE accounttype = 'A' GROUP BY borrowernumber) old
  ON old.borrowernumber = b.borrowernumber
"""

STANDARD_REPORTS = [
    ReportDefinition(BALANCE_REPORT, ("cobrador",), BALANCE_DEFINITION, "How much each child or adult member of a collector still owes."),
    ReportDefinition(MONTHLY_REPORT, ("cobrador", "anio", "mes"), MONTHLY_DEFINITION, "What a collector collected in a month."),
    ReportDefinition(ACCOUNT_STATE_REPORT, ("cobrador",), ACCOUNT_STATE_DEFINITION, "Old-type debt per member of a collector and the fees it amounts to."),
]


class StoredReports:
    """Saved reports under ``root``, published as one table so that readers see
    all reports of an installation or none."""

    SCHEMA = "id long, report_name string, parameters array<string>, definition string, notes string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = LedgerStore(spark, root)

    def all(self) -> list:
        """The stored reports by id; people write them, so they are few."""
        if "saved_reports" not in self.store.layout():
            return []
        return self.store.table("saved_reports").orderBy("id").collect()

    def install(self, definitions: list[ReportDefinition]) -> None:
        """Add reports, or replace those of the same name, which keep their id.
        Installing what is stored already writes nothing."""
        before = {r["report_name"]: tuple(r) for r in self.all()}
        after, following = dict(before), max((row[0] for row in before.values()), default=0) + 1
        for d in definitions:
            if d.report_name not in after:
                after[d.report_name] = (following,)
                following += 1
            after[d.report_name] = (after[d.report_name][0], d.report_name, list(d.parameters), d.definition, d.notes)
        if after != before:
            rows = self.spark.createDataFrame(list(after.values()), self.SCHEMA)
            self.store.publish({"saved_reports": rows.coalesce(1)}, job="install_saved_reports")

    def run(self, t: Tables, name: str, **params: object) -> DataFrame:
        """Run a stored report over ``t``; every parameter it asks for is needed."""
        report = next((r for r in self.all() if r["report_name"] == name), None)
        if report is None:
            raise KeyError(f"no saved report named {name!r}")
        if set(params) != set(report["parameters"]):
            raise TypeError(f"report {name!r} takes the parameters {report['parameters']}, not {sorted(params)}")
        tables = {field for _, field, _, _ in Formatter().parse(report["definition"]) if field}
        return self.spark.sql(report["definition"], args=params, **{table: t.get(table) for table in tables})


def report_sizes(stored: StoredReports, t: Tables, values: dict[str, object]) -> DataFrame:
    """Run every stored report with those of ``values`` that it asks for: id,
    report_name, parameters and the number of rows it returns."""
    out = t.spark.createDataFrame([], "id long, report_name string, parameters array<string>, row_count long")
    for r in stored.all():
        rows = stored.run(t, r["report_name"], **{p: values[p] for p in r["parameters"]})
        out = out.unionByName(
            rows.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(r["id"]).alias("id"), F.lit(r["report_name"]).alias("report_name"),
                F.array(*map(F.lit, r["parameters"])).alias("parameters"), "row_count",
            )
        )
    return out


def run_install_saved_reports(spark: SparkSession, path: str) -> DataFrame:
    """Install the standard reports in a new catalogue and run what it stores."""
    root = scratch_dir(spark, "saved-reports")
    StoredReports(spark, root).install(STANDARD_REPORTS)
    values = {"cobrador": DEFAULT_COLLECTOR, "anio": DEFAULT_YEAR, "mes": DEFAULT_MONTH}
    return report_sizes(StoredReports(spark, root), load_tables(spark, path), values)


def run_saved_report(t: Tables, name: str = MONTHLY_REPORT, **params: object) -> DataFrame:
    """Run a saved report by name, e.g. run_saved_report(t, MONTHLY_REPORT,
    cobrador='Ventanilla', anio=2011, mes=6)."""
    return default_catalogue().run(t, name, **params)


def run_saved_report_default(spark: SparkSession, path: str) -> DataFrame:
    return run_saved_report(
        load_tables(spark, path), MONTHLY_REPORT, cobrador="Ventanilla", anio=2011, mes=6
    )


# The default run is the monthly collections report; its SQL states the result.
RUN_SAVED_REPORT_DEFAULT_SQL = reports.REPORT_MONTHLY_COLLECTIONS_SQL

INSTALL_SAVED_REPORTS_SQL = f"""
SELECT 1 AS id, '{BALANCE_REPORT}' AS report_name, ['cobrador'] AS parameters, (SELECT count(*) FROM ({reports.REPORT_BALANCE_SQL})) AS row_count
UNION ALL SELECT 2, '{MONTHLY_REPORT}', ['cobrador', 'anio', 'mes'], (SELECT count(*) FROM ({reports.REPORT_MONTHLY_COLLECTIONS_SQL}))
UNION ALL SELECT 3, '{ACCOUNT_STATE_REPORT}', ['cobrador'], (SELECT count(*) FROM ({reports.REPORT_ACCOUNT_STATE_SQL}))
"""
