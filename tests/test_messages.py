from __future__ import annotations

import json

import pytest
from tidepool.functions.text import WHITESPACE, split_exact


def test_split_rule(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), (None,), ("x\ty \r",)], "v string")
    got = [r.t for r in df.select(split_exact("v").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], None, ["x\ty", "\r"]]
    got = [r.t for r in df.select(split_exact("v", WHITESPACE).alias("t")).collect()]
    assert got[5] == ["x", "y"]
