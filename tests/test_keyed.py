"""Running totals and count windows, with chunks small enough to carry across."""

import random

from pyspark.sql import functions as F

from eddy.operators import scans

SCHEMA = "seq long, key long, value int"
# Fixture rows: key 1 receives 30, 5, 100, 7, 7, 8, 9 and key 2 receives 4, 6.
FIXTURE = [(1, 1, 30), (2, 2, 4), (3, 1, 5), (4, 1, 100), (5, 2, 6), (6, 1, 7), (7, 1, 7), (8, 1, 8),
           (9, 1, 9)]


def chunk(size=2):
    return scans.offset_chunk("seq", size)


def test_row_numbers_composite_order(spark):
    df = spark.createDataFrame([(1, 0, "a"), (1, 1, "a"), (0, 5, "a"), (2, 0, "b")],
                               "msg_offset long, pos int, word string")
    out = scans.row_numbers(df, ["word"], ["msg_offset", "pos"], scans.offset_chunk("msg_offset", 1), "n")
    got = sorted((r.msg_offset, r.pos, r.n) for r in out.collect())
    assert got == [(0, 5, 1), (1, 0, 2), (1, 1, 3), (2, 0, 1)]
    assert F is not None
