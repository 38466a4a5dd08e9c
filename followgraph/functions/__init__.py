"""Column expressions shared by the operators.  All are Spark built-ins, so they run
inside generated code on the executors; none is a Python UDF."""

from followgraph.functions.parsing import (
    decimal_amount,
    epoch_ms_or_iso,
    json_user_fields,
    whole_number,
)
from followgraph.functions.labels import gender_label
from followgraph.functions.timefmt import (
    DEFAULT_TIME_PATTERN,
    format_epoch_ms,
    timestamp_utc_day,
    utc_day,
    utc_ntz,
)

__all__ = [
    "whole_number",
    "json_user_fields",
    "decimal_amount",
    "epoch_ms_or_iso",
    "gender_label",
    "format_epoch_ms",
    "utc_day",
    "utc_ntz",
    "timestamp_utc_day",
    "DEFAULT_TIME_PATTERN",
]
