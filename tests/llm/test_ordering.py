from collections import Counter

from pyspark.sql.functions import col, floor, when

from ledgergate.llm.ordering import with_duplicate_index


def test_duplicates_are_indexed_consecutively(spark, no_broadcast):
    content = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 3))
    df = spark.range(3000).select(col("id").alias("row"), content.alias("content"))
    rows = with_duplicate_index(df, "copy", "content", "row").collect()
    expected = [(-1, n) for n in range(1000)] + [
        (c, n) for c in range(1000) for n in (0, 1)
    ]
    assert Counter((row.content, row.copy) for row in rows) == Counter(expected)
    assert sorted(row.row for row in rows) == list(range(3000))


def test_unique_rows_get_index_zero(spark):
    df = spark.range(50).select(col("id").alias("row"), col("id").alias("content"))
    assert {
        row.copy for row in with_duplicate_index(df, "copy", "content", "row").collect()
    } == {0}
    assert with_duplicate_index(df.limit(0), "copy", "content", "row").count() == 0
