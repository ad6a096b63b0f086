"""Dates typed month first and counts typed with words, on sheets of many blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from packline import entrypoints as ep
from packline.plans import misreadings
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("block", [7, 900])
def test_bounds_are_found_across_blocks(spark, data_dir, monkeypatch, block):
    monkeypatch.setattr(misreadings, "BLOCK_ROWS", block)
    folder = f"{data_dir}/sf0.001"
    assert assert_same(ep.misread_dates(spark, folder), duck(folder), misreadings.MISREAD_DATES_SQL) > 0


def test_counts_in_texts(spark):
    expected = {"12,5": 12.5, " 12 bandejas\t": 12.0, "12d": 12.0, "12,25 kg": 12.25, "12ñ": 12.0, "1,200": None, "1e999": None, "": None,
                "bandejas": None, "12 de 14": None, None: None, "-3 d": None, "12,": None}
    rows = spark.createDataFrame([(t,) for t in expected], "t string").select("t", misreadings.count_in_text(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == expected
