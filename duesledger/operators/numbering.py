"""Consecutive numbering of rows inside groups, safe for hot groups.

``row_number()`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; when one collector or member holds a large share of the rows that
task becomes the whole job. Rows are range-partitioned on the key *and* the
ordering columns instead, so a hot key is spread over many partitions; each
partition numbers its rows locally, and a small per-(partition, key) count
table gives every partition the number of rows of the same key that sit in
earlier partitions. The result equals ``row_number()`` over the same order.

The partition ids and local positions are written out with a reliable
``checkpoint()`` before they are used twice (counts and rows): re-running a
range shuffle can sample other bounds, and the two uses must agree. The
checkpoint also cuts the lineage, so a lost executor re-reads the written
rows instead of recomputing the upstream joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_PART = "__part"
_IDX = "__idx"
_FIRST = "__first"
_BEFORE = "__before"


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions. Rows dealt out to a stated number
    stay that finely divided, where Spark would merge small partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "seq",
    num_partitions: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row inside its ``keys`` group
    following ``order`` (a list of sort expressions). With no keys the
    position is global. Give ``order`` a total order (a unique tie-breaker)
    so the numbering is repeatable when a task is recomputed. ``bounded``
    says that the job itself limits the rows of a group, whatever the size of
    the tables; a plain window then numbers them.
    """
    keys = list(keys)
    if bounded:
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, F.row_number().over(window).cast("long"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = (
        df.repartitionByRange(num_partitions or shuffle_partitions(df), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _IDX,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
    )
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    key_alias = {k: f"__k_{i}" for i, k in enumerate(keys)}
    parts = ranged.groupBy(_PART, *keys).agg(
        F.min(_IDX).alias(_FIRST), F.count(F.lit(1)).alias("__n")
    )
    before_w = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = parts.withColumn(_BEFORE, F.coalesce(F.sum("__n").over(before_w), F.lit(0)))
    parts = parts.select(
        F.col(_PART).alias("__p2"),
        *[F.col(k).alias(a) for k, a in key_alias.items()],
        _FIRST,
        _BEFORE,
    )
    cond = F.col(_PART) == F.col("__p2")
    for k, a in key_alias.items():
        cond = cond & F.col(k).eqNullSafe(F.col(a))
    joined = ranged.join(parts, cond, "inner")
    seq = (F.col(_BEFORE) + F.col(_IDX) - F.col(_FIRST) + 1).cast("long")
    return joined.withColumn(name, seq).drop(
        _PART, _IDX, "__p2", _FIRST, _BEFORE, *key_alias.values()
    )


def sum_before(
    df: DataFrame, keys: Sequence[str], part: str, order: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the earlier rows of the same ``keys``,
    ordered by ``part``, then ``order``; 0 for the first row.

    For groups of any size whose rows spread over many values of ``part``: sums
    run within each part, and the totals of the earlier parts are added. A null
    ``part`` comes first. Rows with a null key only count those of their own part.
    """
    valued = df.withColumn("__value", value)
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = valued.groupBy(*keys, part).agg(F.sum("__value").alias("__total"))
    totals = totals.select(*keys, part, F.sum("__total").over(earlier).alias(_BEFORE))
    summed = valued.withColumn("__local", F.coalesce(F.sum("__value").over(within), F.lit(0)))
    out = summed.join(totals, [*keys, part], "left")
    return out.withColumn(name, F.coalesce(_BEFORE, F.lit(0)) + F.col("__local")).drop(_BEFORE, "__local", "__value")


def prefix_sum_by_seq(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    value: str,
    name: str,
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the earlier rows (smaller ``seq``)
    of the same ``keys`` group; 0 for the first row.

    ``seq`` must be a unique integer. Rows are bucketed by ``seq`` range so no
    window group holds more than ``bucket_width`` rows even when one key holds
    most of the data; a small per-(key, bucket) sum table carries the totals
    of earlier buckets.
    """
    keys = list(keys)
    bucketed = df.withColumn("__bucket", F.floor(F.col(seq) / F.lit(bucket_width)))
    local_w = (
        Window.partitionBy(*keys, "__bucket")
        .orderBy(F.col(seq))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = bucketed.withColumn("__local", F.coalesce(F.sum(value).over(local_w), F.lit(0)))
    sums = bucketed.groupBy(*keys, "__bucket").agg(F.sum(value).alias("__s"))
    earlier_w = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = sums.withColumn(
        _BEFORE, F.coalesce(F.sum("__s").over(earlier_w), F.lit(0))
    ).drop("__s")
    key_alias = {k: f"__k_{i}" for i, k in enumerate(keys)}
    sums = sums.select(
        *[F.col(k).alias(a) for k, a in key_alias.items()],
        F.col("__bucket").alias("__b2"),
        _BEFORE,
    )
    cond = F.col("__bucket") == F.col("__b2")
    for k, a in key_alias.items():
        cond = cond & F.col(k).eqNullSafe(F.col(a))
    out = local.join(sums, cond, "inner")
    return out.withColumn(name, F.col(_BEFORE) + F.col("__local")).drop(
        "__bucket", "__local", "__b2", _BEFORE, *key_alias.values()
    )
