"""Skew-safe numbering and running sums equal their plain window versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from duesledger.operators.numbering import number_within, prefix_sum_by_seq, sum_before


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One hot key holding about a third of the rows, some null keys.
        key = 1 if rnd.random() < 0.34 else (None if rnd.random() < 0.02 else rnd.randint(2, 60))
        out.append((i, key, rnd.randint(0, 50), rnd.randint(1, 9)))
    return out


@pytest.mark.parametrize("bounded", [False, True])
def test_number_within_equals_row_number(spark, bounded):
    df = spark.createDataFrame(_rows(), "id long, k long, o int, v int")
    got = number_within(df, ["k"], [F.col("o").asc(), F.col("id").asc()], "seq", num_partitions=7, bounded=bounded)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("o", "id")))
    assert sorted(got.select("id", "seq").collect()) == sorted(want.select("id", "seq").collect())


def test_number_within_global(spark):
    df = spark.createDataFrame(_rows(500), "id long, k long, o int, v int")
    got = number_within(df, [], [F.col("o").asc(), F.col("id").asc()], "pos", num_partitions=5)
    rows = sorted(got.select("o", "id", "pos").collect(), key=lambda r: (r.o, r.id))
    assert [r.pos for r in rows] == list(range(1, 501))


def test_sum_before_equals_window(spark):
    df = spark.createDataFrame(_rows(), "id long, k long, o int, v int").filter("k IS NOT NULL")
    got = sum_before(df, ["k"], "o", [F.col("id").asc()], F.col("v"), "s")
    earlier = Window.partitionBy("k").orderBy("o", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("s", F.coalesce(F.sum("v").over(earlier), F.lit(0)))
    assert sorted(got.select("id", "s").collect()) == sorted(want.select("id", "s").collect())


def test_sum_before_with_null_key_or_part(spark):
    df = spark.createDataFrame([(None, 1, 5), (None, 1, 6), (None, 2, 4), (1, None, 7), (1, 2, 8)], "k long, o int, v int")
    got = sum_before(df, ["k"], "o", [F.col("v").asc()], F.col("v"), "s")
    assert sorted((r.v, r.s) for r in got.collect()) == [(4, 0), (5, 0), (6, 5), (7, 0), (8, 7)]


def test_prefix_sum_by_seq_equals_window(spark):
    df = spark.createDataFrame(_rows(), "id long, k long, o int, v int")
    got = prefix_sum_by_seq(df, ["k"], "id", "v", "before", bucket_width=37)
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert sorted(got.select("id", "before").collect()) == sorted(want.select("id", "before").collect())
