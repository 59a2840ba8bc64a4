"""Column expressions shared by the models.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from retail_marts.functions.dates import calendar_columns, month_label
from retail_marts.functions.money import money, money_sum, to_amount

__all__ = [
    "calendar_columns",
    "month_label",
    "money",
    "money_sum",
    "to_amount",
]
