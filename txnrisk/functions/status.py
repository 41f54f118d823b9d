"""Reading free-text status values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.dates import trim_ws

# The three statuses a landed transaction may carry, in their canonical spelling.
BRONZE_STATUSES = ("Approved", "Pending", "Flagged_Review")


def status_key(col) -> Column:
    """Matching key of a status text: trimmed, upper case, each space read as an underscore."""
    return F.upper(F.regexp_replace(trim_ws(col), " ", "_"))


def known_status(col, statuses=BRONZE_STATUSES) -> Column:
    """Canonical spelling of a status text among ``statuses``, else null.

    Case and surrounding white space never matter; inner spelling does, except that a
    space reads as an underscore (``Flagged Review`` is ``Flagged_Review``).
    """
    key = status_key(col)
    expr = None
    for status in statuses:
        cond = key == F.lit(status.upper())
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr
