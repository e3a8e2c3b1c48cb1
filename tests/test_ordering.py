"""Global numbering across many partitions against a sort in Python."""

import random

from pyspark.sql import functions as F

from campuscard.operators.ordering import dense_index, with_position


def test_with_position_matches_a_python_sort(spark):
    rnd = random.Random(7)
    # Made-up rows with many ties and nulls in the ordering columns.
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(13)
    out = with_position(df, [F.col("k").asc_nulls_first(), F.col("v").desc(), F.col("id")], "pos").collect()
    got = [r["id"] for r in sorted(out, key=lambda r: r["pos"])]
    want = [r[2] for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", -r[1], r[2]))]
    assert got == want
    assert sorted(r["pos"] for r in out) == list(range(1, 3001))


def test_dense_index_numbers_distinct_values_from_zero(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("c",)], "m string")
    assert sorted((r["m"], r["idx"]) for r in dense_index(df, "m").collect()) == [("a", 0), ("b", 1), ("c", 2)]
