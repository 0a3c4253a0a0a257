"""Column expressions shared by the ingest, export and report jobs."""

from recordflow.functions.text import (
    blank,
    export_delimited,
    field,
    field_count,
    fields,
    labelled,
    strip_cr,
    upper_full,
    utf16_length,
)
from recordflow.functions.parse import (
    day_month_year_date,
    int_text,
    iso_instant,
    to_bigint,
    to_int,
    unix_seconds_to_timestamp,
    utc_date,
)

__all__ = [
    "blank",
    "day_month_year_date",
    "export_delimited",
    "field",
    "field_count",
    "fields",
    "int_text",
    "iso_instant",
    "labelled",
    "strip_cr",
    "to_bigint",
    "to_int",
    "unix_seconds_to_timestamp",
    "upper_full",
    "utc_date",
    "utf16_length",
]
