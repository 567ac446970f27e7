"""Column expressions shared by the warehouse jobs."""

from reviewmart.functions.dates import parse_date_prefix, weekday_name
from reviewmart.functions.keys import surrogate_key
from reviewmart.functions.nulls import any_missing, missing_count
from reviewmart.functions.numbers import whole_number

__all__ = [
    "any_missing",
    "missing_count",
    "parse_date_prefix",
    "surrogate_key",
    "weekday_name",
    "whole_number",
]
