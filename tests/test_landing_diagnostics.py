"""Landing-zone diagnostics against plain-SQL statements of their results."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from txnrisk.plans import landing

CASES = [
    (landing.parse_transaction_dates, landing.PARSE_TRANSACTION_DATES_SQL),
    (landing.validate_landing_rows, landing.VALIDATE_LANDING_ROWS_SQL),
    (landing.check_landing_headers, landing.CHECK_LANDING_HEADERS_SQL),
    (landing.profile_landing_columns, landing.PROFILE_LANDING_COLUMNS_SQL),
    (landing.reconcile_landing_to_silver, landing.RECONCILE_LANDING_TO_SILVER_SQL),
    (landing.detect_late_arrivals, landing.DETECT_LATE_ARRIVALS_SQL),
    (landing.dedup_exact_rows, landing.DEDUP_EXACT_ROWS_SQL),
    (landing.find_conflicting_duplicates, landing.FIND_CONFLICTING_DUPLICATES_SQL),
    (landing.normalize_status_values, landing.NORMALIZE_STATUS_VALUES_SQL),
    (landing.ids_in_several_environments, landing.IDS_IN_SEVERAL_ENVIRONMENTS_SQL),
    (landing.find_unprocessed_files, landing.FIND_UNPROCESSED_FILES_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-12)


def test_parse_rules(spark):
    rows = [("2026-03-01",), (" 2026-03-01T10:11:12.5 ",), ("2026-02-30 00:00:00",), ("2026-03-01 24:00:00",),
            ("31/03/2026 10:00",), ("",), (None,), ("2026-03-01 10:11:12.1234567",), ("2026-3-1",)]
    from txnrisk.functions import parse_transaction_date
    import datetime as dt
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_transaction_date("s")).collect()]
    utc = dt.timezone.utc
    want = [dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1, 10, 11, 12, 500000), None, None, None, None, None,
            dt.datetime(2026, 3, 1, 10, 11, 12, 123456), None]
    assert [g if g is None else g.replace(tzinfo=None) for g in got] == want
    assert utc


def test_conflicting_duplicates_move_rows_once(spark, sf001):
    plan = landing.find_conflicting_duplicates(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
