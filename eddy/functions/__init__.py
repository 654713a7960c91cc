"""Column expressions shared by the operators; all are Spark built-ins."""

from eddy.functions.text import split_fields, split_lines
from eddy.functions.parsing import plain_long, decimal_number, strip_control
from eddy.functions.render import double_text, order_result_text

__all__ = [
    "split_fields",
    "split_lines",
    "plain_long",
    "decimal_number",
    "strip_control",
    "double_text",
    "order_result_text",
]
