"""The filter never loses a number of its table, and drops most others."""

import numpy as np

from eddy.llm import bit_filter as module
from eddy.llm.bit_filter import bit_filter, may_hold


def test_filter(spark, monkeypatch):
    numbers = np.arange(-500, 4500) * 7
    for most in (1 << 29, 1 << 10):
        monkeypatch.setattr(module, "MOST_BITS", most)
        table = bit_filter(spark.createDataFrame([(int(x),) for x in numbers], "x long").repartition(3))
        assert may_hold(table, numbers).all() and len(table) * 64 <= most
        if most > 1 << 20:
            assert may_hold(table, numbers + 1).mean() < 0.15
    assert not may_hold(bit_filter(spark.createDataFrame([], "x long")), numbers).any()
