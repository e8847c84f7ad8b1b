import random
from functools import reduce
from operator import xor

from nextstop.functions.arrays import build_lookup_array, parity_bitmap
from tests.support import get_query_plan


def test_parity_bitmap_handles_arrays_of_any_length(spark):
    rng = random.Random(1)
    arrays = [
        [rng.randint(-(2**31), 2**31 - 1) for _ in range(size)] for size in range(140)
    ]
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<int>")
    for numbers, bitmap in df.select("numbers", parity_bitmap("numbers")).collect():
        assert bitmap % 2**64 == reduce(
            xor, [1 << number % 64 for number in numbers], 0
        )


def test_lookup_array_in_transform_is_not_copied_per_row(spark):
    squares = build_lookup_array(spark, [i * i for i in range(1000)], "array<int>")
    df = spark.range(3).withColumn("squares", squares)
    result_df = df.selectExpr("transform(array(id, 999), no -> squares[no]) AS found")
    assert [row.found for row in result_df.collect()] == [
        [i * i, 998_001] for i in range(3)
    ]
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in plan and "AS squares" not in plan


def test_lookup_array_is_not_inlined_in_query_plan(spark, capsys):
    numbers = build_lookup_array(spark, list(range(10**9, 10**9 + 2**16)), "array<int>")
    result_df = (
        spark.range(2)
        .withColumn("numbers", numbers)
        .selectExpr("numbers[int(id)] AS found")
    )
    assert [row.found for row in result_df.collect()] == [10**9, 10**9 + 1]
    assert len(get_query_plan(result_df, capsys)) < 10_000
