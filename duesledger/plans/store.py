"""Versioned ledger store: tables published together as numbered versions.

Layout under ``root``::

    v00000001-<run_id>-<attempt>/<table>/   parquet written by one publish
    _commits/                               one JSON row per published version

A commit row names the tables that its version replaced or added rows to. Jobs
add rows even where they take something away. What a payment takes off a fee's
balance is a row of ``balance_changes``, and reading the ledger adds the changes up
per fee. Deleted keys are rows of ``removed_lines`` and ``removed_links``; they hide
what earlier versions wrote under a key, so a key can be written anew, or replaced
in one version. Replacing a whole table settles all changes and deletions before it.

A version becomes visible only when its commit row is appended, after all
its folders are fully written; Spark's file commit makes that append atomic.
So a job stopped before publishing leaves the previous version current,
readers never see one table without the other, and earlier versions stay
readable by number. Each publish carries a ``run_id``; publishing the same
run again returns the version already committed. Folders of an attempt that
never committed are left in place, unreferenced. Single writer per store.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..sources.schemas import TABLE_SCHEMAS
from ..sources.tables import Tables
from .delta import VERSION, stored_rows, with_balance_changes, without_removed

COMMIT_SCHEMA = "version long, run_id string, job string, folder string, tables string, committed_at timestamp"

LEDGER, CHANGES = "accountlines", "balance_changes"
REMOVED = {LEDGER: "removed_lines", "accountlines_fees": "removed_links"}


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.commits_path)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _commit_rows(self) -> list:
        # One small row per published version.
        return self.commits().orderBy("version").collect()

    def current_version(self) -> int | None:
        rows = self._commit_rows()
        return rows[-1]["version"] if rows else None

    def version_of_run(self, run_id: str) -> int | None:
        return next((r["version"] for r in self._commit_rows() if r["run_id"] == run_id), None)

    def layout(self, version: int | None = None) -> dict[str, dict]:
        """Per table: {'base': bool, 'folders': [...]} as of ``version``; 'base'
        says whether the table that the store started from lies underneath."""
        state: dict[str, dict] = {}
        for row in self._commit_rows():
            if version is not None and row["version"] > version:
                break
            changed = json.loads(row["tables"])
            for name in changed["replaced"]:
                state[name] = {"base": False, "folders": [f"{row['folder']}/{name}"]}
                state.pop(REMOVED.get(name), None)
                if name == LEDGER:
                    state.pop(CHANGES, None)
            for name in changed["appended"]:
                state.setdefault(name, {"base": True, "folders": []})["folders"].append(f"{row['folder']}/{name}")
        return state

    def _read(self, name: str, entry: dict) -> DataFrame:
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(*[f"{self.root}/{f}" for f in entry["folders"]])

    def _versioned(self, name: str, entry: dict) -> DataFrame:
        """With the version that wrote each row, taken from its file's folder."""
        version = F.regexp_extract("_metadata.file_path", r"/v(\d+)-[^/]*/[^/]+/[^/]+$", 1)
        return self._read(name, entry).withColumn(VERSION, version.cast("long"))

    def _table(self, name: str, state: dict[str, dict], base: Tables | None) -> DataFrame:
        entry = state.get(name)
        if entry is None and base is None:
            raise KeyError(f"table {name} is not in the store")
        removed = state.get(REMOVED.get(name))
        read = self._read if removed is None else self._versioned
        rows = None if entry is None else read(name, entry)
        if base is not None and (entry is None or entry["base"]):
            under = base.get(name) if removed is None else base.get(name).withColumn(VERSION, F.lit(0).cast("long"))
            rows = under if rows is None else under.unionByName(rows.select(*under.columns))
        if removed is not None:
            removed = self._versioned(REMOVED[name], removed)
            rows = without_removed(rows, removed)
        if name == LEDGER and CHANGES in state:
            changes = self._versioned(CHANGES, state[CHANGES])
            rows = with_balance_changes(rows, changes if removed is None else without_removed(changes, removed))
        return rows

    def table(self, name: str, version: int | None = None, base: Tables | None = None) -> DataFrame:
        """A table as of ``version`` (default: current) over ``base``."""
        return self._table(name, self.layout(version), base)

    def added(self, name: str, version: int | None = None) -> DataFrame | None:
        """Rows a table gained in the store, as they were written."""
        entry = self.layout(version).get(name)
        return None if entry is None else self._read(name, entry)

    def tables(self, version: int | None = None, base: Tables | None = None) -> Tables:
        """Tables as of ``version`` (default: current) over ``base``."""
        state = self.layout(version)
        stored = {name for name in state if name in TABLE_SCHEMAS}
        if base is not None:
            stored |= {name for name, removed in REMOVED.items() if removed in state}
        frames = {name: self._table(name, state, base) for name in stored}
        return Tables.of(self.spark, **frames) if base is None else base.replace(**frames)

    def publish(
        self,
        replace: dict[str, DataFrame] | None = None,
        job: str = "",
        run_id: str | None = None,
        append: dict[str, DataFrame] | None = None,
    ) -> int:
        """Write the next version: ``replace`` tables get new contents and
        ``append`` tables extra rows, all visible at once."""
        replace, append = replace or {}, append or {}
        run_id = run_id or uuid.uuid4().hex
        rows = self._commit_rows()
        for row in rows:
            if row["run_id"] == run_id:
                return row["version"]
        version = rows[-1]["version"] + 1 if rows else 1
        safe = re.sub(r"[^A-Za-z0-9._-]+", "_", run_id)[:80]
        folder = f"v{version:08d}-{safe}-{uuid.uuid4().hex[:8]}"
        for name, df in [*replace.items(), *append.items()]:
            out = stored_rows(df, TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else df
            out.write.mode("errorifexists").parquet(f"{self.root}/{folder}/{name}")
        changed = json.dumps({"replaced": list(replace), "appended": list(append)})
        commit = self.spark.createDataFrame(
            [(version, run_id, job, folder, changed, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA
        )
        commit.coalesce(1).write.mode("append").json(self.commits_path)
        return version
