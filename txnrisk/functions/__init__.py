"""Column expressions shared by every job: date parsing, status reading, exact measures."""

from txnrisk.functions.dates import (
    format_timestamp,
    hours_between,
    parse_transaction_date,
    trim_ws,
    utc_day,
    utc_hour_of_day,
    utc_hour_start,
)
from txnrisk.functions.measures import (
    exact_mean,
    exact_sum,
    exact_sum_decimal,
    has_nan,
    round_measure,
)
from txnrisk.functions.status import (
    BRONZE_STATUSES,
    known_status,
    status_key,
)
from txnrisk.functions.bands import score_band

__all__ = [
    "BRONZE_STATUSES",
    "exact_mean",
    "exact_sum",
    "exact_sum_decimal",
    "format_timestamp",
    "has_nan",
    "hours_between",
    "known_status",
    "parse_transaction_date",
    "round_measure",
    "score_band",
    "status_key",
    "trim_ws",
    "utc_day",
    "utc_hour_of_day",
    "utc_hour_start",
]
