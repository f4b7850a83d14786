"""Generic table-shaping operators and the concurrent table writer."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from equilens.operators import columns as C
from equilens.operators.ordering import with_sequence
from equilens.sources.tables import write_tables


def test_tag_rename_normalize_conform(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3)], ["Close", "Adj Close", "Extra Col"])
    tagged = C.tag_stock(df, "ABC")
    assert tagged.columns[0] == "stock" and tagged.first().stock == "ABC"
    renamed = C.rename_columns(tagged, {**C.PRICE_RENAMES, "Missing": "x"})
    assert renamed.columns == ["stock", "Close", "adj_close", "Extra Col"]
    assert C.normalize_names(renamed, lower=True, strip_spaces=True).columns == ["stock", "close", "adj_close", "extracol"]
    conformed = C.conform_columns(renamed, ["stock", "adj_close", "volume"])
    assert conformed.columns == ["stock", "adj_close", "volume"] and conformed.first().volume is None


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2,)], "id int")
    assert sorted(C.union_batches(a, b, a).collect(), key=lambda r: (r.id, r.s or "")) == [(1, "x"), (1, "x"), (2, None)]


def test_dedupe_keeps_first_in_order_and_plans_a_group_limit(spark):
    df = spark.createDataFrame([("A", 3, "c"), ("A", 1, "a"), ("A", 1, "a"), ("B", 2, "b")], "k string, seq int, v string")
    out = C.dedupe_by_key(df, ["k"], ["seq"])
    assert sorted(map(tuple, out.collect())) == [("A", 1, "a"), ("B", 2, "b")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_reset_tables_ignores_absent(spark):
    spark.range(2).write.mode("overwrite").saveAsTable("equilens_reset_probe")
    C.reset_tables(spark, ["equilens_reset_probe", "equilens_never_created"])
    assert not spark.catalog.tableExists("equilens_reset_probe")


def test_write_tables_writes_every_table_and_raises_a_failure(spark, scratch):
    root = tempfile.mkdtemp(dir=scratch)
    small = spark.range(5)
    folders = write_tables(
        {"a": lambda path: small.write.parquet(path), "b": lambda path: small.where("id > 2").write.parquet(path)},
        root,
    )
    assert sorted(r.id for r in spark.read.parquet(folders["a"]).collect()) == [0, 1, 2, 3, 4]
    assert sorted(r.id for r in spark.read.parquet(folders["b"]).collect()) == [3, 4]

    def broken(path):
        raise ValueError("write failed")

    with pytest.raises(ValueError):
        write_tables({"c": lambda path: small.write.parquet(path), "d": broken}, root)


def test_with_sequence_matches_a_single_partition_row_number(spark):
    # Unique keys spread over many input partitions, in scrambled order.
    df = spark.range(0, 5000, numPartitions=13).select(((F.col("id") * 7919) % 5003).alias("k"), F.col("id"))
    got = {(r.k, r.seq) for r in with_sequence(df, ["k"], "seq", start=1).collect()}
    keys = sorted(r.k for r in df.collect())
    assert got == {(k, i + 1) for i, k in enumerate(keys)}


def test_with_sequence_numbers_ties_and_empty_input(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("b", 3), ("a", 4), (None, 5)], ["k", "v"]).repartition(3)
    rows_ = with_sequence(df, ["k"], "pos").collect()
    assert sorted(r.pos for r in rows_) == [0, 1, 2, 3, 4]
    by_pos = sorted(rows_, key=lambda r: r.pos)
    assert [r.k for r in by_pos] == [None, "a", "a", "b", "b"]
    empty = with_sequence(df.where("v > 10"), ["k"], "pos")
    assert empty.count() == 0 and empty.columns == ["k", "v", "pos"]
