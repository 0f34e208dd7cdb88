"""Column expressions shared by the jobs; all are Spark built-ins, so they stay in codegen."""

from eventyard.functions.files import batch_day, delivery_order, is_resend, valid_day_text
from eventyard.functions.timestamps import (
    OPEN_END_TEXT,
    days_before,
    event_day,
    format_day,
    open_end,
    months_before,
    parse_event_time,
    timestamp_literal,
    year_month,
)

__all__ = [
    "OPEN_END_TEXT",
    "batch_day",
    "days_before",
    "delivery_order",
    "event_day",
    "format_day",
    "is_resend",
    "months_before",
    "open_end",
    "parse_event_time",
    "timestamp_literal",
    "valid_day_text",
    "year_month",
]
