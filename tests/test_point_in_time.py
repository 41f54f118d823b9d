"""Features known at a transaction, and exposure to open transactions."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from txnrisk.plans import point_in_time as pit

CASES = [
    (pit.features_known_at_transaction, pit.FEATURES_KNOWN_AT_TRANSACTION_SQL),
    (pit.peak_open_exposure, pit.PEAK_OPEN_EXPOSURE_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-12)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture()
def small_lake(spark, scratch_dir):
    """Made-up transactions of one customer: two at one moment, a decision that turns, one reopened."""
    transactions = [(1, 7, 10.0, at(1, 6), "Pending"), (2, 7, float("nan"), at(2, 6), "Approved"), (3, 7, -4.0, at(2, 6), "Pending"),
                    (4, 7, 100.0, at(5), "Approved"), (5, None, 1.0, at(5), "odd"), (6, 7, 1.0, None, "Pending")]
    updates = [(1, " approved ", at(2, 6)), (1, "Declined", at(4)), (1, "Approved", at(4)), (3, "Declined", at(1)), (1, "Pending", at(5))]
    codes = [("Approved", True), ("Declined", True), ("Pending", False)]
    for name, rows, schema in [
        ("risk_silver_prior", transactions, "TransactionID long, CustomerID long, TransactionAmount double, TransactionDate timestamp, Status string"),
        ("status_updates", [(*u, None) for u in updates], "TransactionID long, Status string, UpdatedAt timestamp, Reviewer string"),
        ("status_codes", codes, "Status string, IsFinal boolean"),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_only_what_came_before_is_known(spark, small_lake):
    found = {r["TransactionID"]: tuple(r)[3:] for r in pit.features_known_at_transaction(spark, small_lake).collect()}
    assert found == {1: (0, 0.0, 0, None, 0, 0), 2: (1, 10.0, 1, 24.0, 0, 0), 3: (1, 10.0, 1, 24.0, 0, 0),
                     4: (3, 6.0, 0, 66.0, 2, 2)}


def test_exposure_follows_openings_and_closings(spark, small_lake):
    found = [(r["ExposureDay"].day, r["PeakAmount"], r["PeakAt"].astimezone(dt.timezone.utc), r["OpenCount"])
             for r in pit.peak_open_exposure(spark, small_lake).orderBy("ExposureDay").collect()]
    assert found == [(1, 10.0, at(1, 6), 1), (2, 10.0, at(2), 1), (3, 0.0, at(3), 0), (4, 0.0, at(4), 0), (5, 10.0, at(5), 1)]
