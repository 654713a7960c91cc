"""Text renderings of records, as the jobs print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(value: Column) -> Column:
    """A double in shortest round-trip form with at least one decimal: 120.0, 90.5, 1.0E7."""
    return value.cast("double").cast("string")


def order_result_text(order_id: Column, product_name: Column, price: Column,
                      create_time: Column, address: Column) -> Column:
    """A paired order as ``(id,name,price,create_time,address)``."""
    return F.concat(
        F.lit("("), order_id, F.lit(","), product_name, F.lit(","), double_text(price),
        F.lit(","), create_time, F.lit(","), address, F.lit(")"),
    )
