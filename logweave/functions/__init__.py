"""Column-level building blocks: trimming, measure typing, templates, times."""

from logweave.functions.text import (
    HEADER_PREFIX,
    header_template,
    is_comment,
    is_header,
    java_trim,
)
from logweave.functions.measures import parse_long
from logweave.functions.template import Template
from logweave.functions.times import parse_log_time, utc_date, utc_floor
from logweave.functions.urls import url_host

__all__ = [
    "HEADER_PREFIX",
    "Template",
    "header_template",
    "is_comment",
    "is_header",
    "java_trim",
    "parse_log_time",
    "parse_long",
    "url_host",
    "utc_date",
    "utc_floor",
]
