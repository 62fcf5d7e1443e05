"""The split ranking equals a plain row_number window, also when one group
holds most rows and the input is spread over many partitions."""

from pyspark.sql import functions as F

from marketlens.operators.ranking import rank_within, rank_within_split


def test_split_rank_matches_window_on_a_hot_group(spark):
    rows = [(1, None if i % 97 == 0 else i % 3, f"m{i:05d}", float(i % 50)) for i in range(4000)]
    rows += [(2, 1, f"x{i}", float(i)) for i in range(30)]
    rows += [(None, None, "solo", None)]
    df = spark.createDataFrame(rows, "month int, city int, merchant string, sales double").repartition(7)
    order = [F.col("sales").desc_nulls_last(), F.col("merchant").asc_nulls_last()]
    plain = rank_within(df, ["month", "city"], order)
    split = rank_within_split(df, ["month", "city"], order, partitions=16)
    assert split.columns == plain.columns
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
