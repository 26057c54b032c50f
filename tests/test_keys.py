"""Dense numbering and id allocation: gap-free, ordered, partition-independent."""

from pyspark.sql import functions as F

from rollcall.operators import keys as K


def test_dense_number_many_buckets_and_hot_key(spark):
    # One hot leading key holds most rows: numbering must still be exact.
    df = spark.range(5000).select(
        F.when(F.col("id") < 4000, F.lit("hot")).otherwise(F.concat(F.lit("f"), (F.col("id") % 7).cast("string"))).alias("file"),
        F.col("id").alias("row_no"),
    ).repartition(13)
    out = K.dense_number(df, ["file", "row_no"], "seq", buckets=9)
    rows = out.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, 5001))
    expected = sorted((r.file, r.row_no) for r in df.collect())
    assert [(r.file, r.row_no) for r in rows] == expected


def test_dense_number_independent_of_partitioning(spark):
    df = spark.range(777).select((F.col("id") * 38 % 777).alias("k"))
    a = {r.k: r.seq for r in K.dense_number(df.repartition(3), ["k"]).collect()}
    b = {r.k: r.seq for r in K.dense_number(df.repartition(11), ["k"], buckets=5).collect()}
    assert a == b == {k: k + 1 for k in range(777)}


def test_struct_order_over_many_tasks(spark):
    n = 600_000
    df = spark.range(n).select(F.lit("f").alias("file"), F.struct((F.col("id") * 7 % n).alias("b"), F.lit(0).alias("m")).alias("pos"))
    out = K.number_within(df, ["file"], "pos", "row_no")
    assert out.where(F.col("row_no") != F.col("pos.b") + 1).count() == 0 and out.count() == n


def test_number_within_groups(spark):
    df = spark.createDataFrame([("a", 5), ("a", 9), ("b", 1), ("a", 7)], "g string, o long")
    got = sorted((r.g, r.o, r.pos) for r in K.number_within(df, ["g"], "o", "pos").collect())
    assert got == [("a", 5, 1), ("a", 7, 2), ("a", 9, 3), ("b", 1, 1)]


def test_allocate_ids_above_existing(spark):
    existing = spark.createDataFrame([(3,), (41,)], "id long")
    rows = spark.createDataFrame([("x",), ("y",)], "k string")
    got = sorted((r.k, r.id) for r in K.allocate_ids(rows, existing, ["k"]).collect())
    assert got == [("x", 42), ("y", 43)]
    empty = spark.createDataFrame([], "id long")
    assert sorted(r.id for r in K.allocate_ids(rows, empty, ["k"]).collect()) == [1, 2]
