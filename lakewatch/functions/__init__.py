"""Column expressions shared by the operators. All are built-in Spark functions."""

from lakewatch.functions.text import (
    blank_to_null, ends_with, format_one_decimal, signed_int_text, strip_whitespace,
)
from lakewatch.functions.time import (
    as_utc, date_lit, day_start, ts_lit, utc_date, whole_days_between,
)
