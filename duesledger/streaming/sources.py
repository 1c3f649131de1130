"""Streaming reads of the ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import TABLE_SCHEMAS
from ..sources.tables import table_path


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of appended files.

    The table is found as for batch reads. A folder of files is watched as a
    whole; a single file is picked out of ``root`` by its name.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path, is_folder = table_path(spark, root, name)
    if is_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rpartition("/")[2]).parquet(root)
