"""Readers for the ledger tables stored as parquet folders or files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SMALL_DIMENSIONS, TABLE_SCHEMAS


def table_path(spark: SparkSession, root: str, name: str) -> tuple[str, bool]:
    """Where table ``name`` lies under ``root``, in any store Spark can read,
    and whether that is a folder of files: ``<name>.parquet``, else ``<name>``.
    Raises FileNotFoundError if there is neither."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    for candidate in (f"{root.rstrip('/')}/{name}.parquet", f"{root.rstrip('/')}/{name}"):
        path = hadoop(candidate)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            return candidate, files.getFileStatus(path).isDirectory()
    raise FileNotFoundError(f"no table {name} under {root}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; extra stored columns are ignored."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(spark, root, name)[0])


class Tables:
    """Lazy access to the tables of one ledger folder.

    Each attribute is read on first use with its declared schema; small fixed
    dimension tables come back marked for broadcast. Any table can be replaced
    by a DataFrame (``Tables.of``) so the same job runs on hand-built rows or
    on a newly published ledger version.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, **frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, **merged)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        df = self._frames[name]
        if name in SMALL_DIMENSIONS:
            return F.broadcast(df)
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.get(name)


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
