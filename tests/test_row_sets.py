"""Sets of sheet rows hold exactly their rows and stay small."""

from __future__ import annotations

from packline.operators.row_sets import join_rows, repeated_rows, row_set


def _rows(spark, numbers):
    return spark.createDataFrame([(n,) for n in numbers], "row_no long")


def _numbers(df):
    return sorted(r["row_no"] for r in df.collect())


def test_more_rows_than_a_side_table_may_have_fit_in_few_pages(spark):
    chosen = row_set(spark.range(2_500_000).withColumnRenamed("id", "row_no"))
    assert chosen.count() == 611
    assert _numbers(join_rows(_rows(spark, [-1, 0, 63, 2_499_999, 2_500_000]), chosen, "left_semi")) == [0, 63, 2_499_999]


def test_rows_seen_twice_are_told_from_their_neighbours(spark):
    rows = _rows(spark, [-3, -3, -2, 1, 63, 64, 64, 5000, None, None])
    repeated = repeated_rows(rows)
    assert _numbers(join_rows(rows, repeated, "left_semi")) == [-3, -3, 64, 64]
    assert _numbers(join_rows(rows.where("row_no is not null"), repeated, "left_anti")) == [-2, 1, 63, 5000]


def test_every_row_seen_three_times_or_more_is_found(spark):
    for copies in (3, 4, 5):
        rows = _rows(spark, [7] * copies + [8, 900])
        assert _numbers(join_rows(rows, repeated_rows(rows), "left_anti")) == [900]
