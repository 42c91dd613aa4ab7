"""Column expressions shared by the operators; all are built-in Spark functions."""

from lectern.functions.text import (
    DURATION_PATTERN,
    clock_seconds,
    duration_seconds,
    duration_status,
    is_json_object,
    normal_form,
    present,
    title_words,
)
from lectern.functions.time import utc_date, utc_hour, utc_month, utc_text

__all__ = [
    "DURATION_PATTERN",
    "clock_seconds",
    "duration_seconds",
    "duration_status",
    "is_json_object",
    "normal_form",
    "present",
    "title_words",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utc_text",
]
