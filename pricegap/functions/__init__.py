"""Column-level helpers: each takes and returns a :class:`pyspark.sql.Column`.

All of them are built from Spark's own expressions, so they stay inside whole-stage codegen and
behave the same whether or not the session runs with ANSI mode on: bad input gives NULL, except
for an identifier that does not fit 32 bits, which is an error.
"""
from pricegap.functions.money import abs_diff, in_open_range, percent_of, round_half_up, to_money
from pricegap.functions.quotes import first_quote, quote_field

__all__ = [
    "abs_diff",
    "first_quote",
    "in_open_range",
    "percent_of",
    "quote_field",
    "round_half_up",
    "to_money",
]
