"""Row numbers counted in parts equal a sort of the whole table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chartwise.operators.ranks import with_row_number


def test_numbers_follow_the_order(spark):
    pick = random.Random(5)
    rows = [(pick.choice([None, *range(20)]), i, "kept") for i in range(3000)]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, "score int, id int, _part0 string").repartition(7)
    found = with_row_number(frame, [F.desc_nulls_last("score"), "id"], "place").orderBy("place").collect()
    assert [tuple(r) for r in found] == [
        (*row, i) for i, row in enumerate(sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1])), 1)
    ]


def test_an_existing_column_is_replaced_and_an_empty_table_stays_empty(spark):
    frame = spark.createDataFrame([(5, 1), (5, 2)], "rank int, id int")
    assert {(r.id, r["rank"]) for r in with_row_number(frame, ["id"]).collect()} == {(1, 1), (2, 2)}
    assert with_row_number(frame.where("false"), ["id"]).collect() == []
