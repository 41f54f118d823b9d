"""Streaming jobs over small arrival folders built by the tests, with restarts between
arrivals. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from txnrisk.schemas import LANDING, STATUS_UPDATES
from txnrisk.sources.lakehouse import Lakehouse
from txnrisk.streaming import status_updates as us

UTC = dt.timezone.utc


def _t(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


def _drop(spark, folder, seq, rows, schema=LANDING, stamp=None):
    target = f"{folder}/{seq:04d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(target)
    stamp = stamp or 1_700_000_000 + seq
    for name in os.listdir(target):
        os.utime(os.path.join(target, name), (stamp, stamp))
    return f"{folder}/*"


FILE_A = [(1, 50001, 0.1, 10.0, "2026-03-01 10:00:00", "Approved", "a.csv", _t(2)),
          (1, 50001, 0.1, 10.0, "2026-03-01 10:00:00", "Approved", "a.csv", _t(2)),
          (2, 50002, 0.9, 20.0, "nope", " pending", "a.csv", _t(2)),
          (None, 50003, 0.5, 5.0, "2026-03-01", "Approved", "a.csv", _t(2))]
FILE_B = [(1, 50001, 0.2, 11.0, "2026-02-20 10:00:00", "Flagged Review", "b.csv", _t(3)),
          (3, 50004, None, float("nan"), "", None, "b.csv", _t(3))]
FILE_C = [(2, 50002, 0.8, 21.0, "2026-03-02T01:00:00", "Approved", "c.csv", _t(5)),
          (4, 50005, 0.3, 1e6, "2026-03-04", "APPROVED", "c.csv", _t(5))]


def test_current_status_never_goes_back(spark, scratch_dir):
    lake = Lakehouse(spark, scratch_dir + "/lake")
    folder = scratch_dir + "/arrivals"
    codes = spark.createDataFrame(
        [("Approved", "a", True, False), ("Declined", "d", True, False), ("Pending", "p", False, False)],
        "Status string, Description string, IsFinal boolean, NeedsReview boolean")
    newer = [(1, "declined", _t(5), "rv-0002", None), (2, " approved", _t(4), None, None),
             (2, "Pending", _t(4), "rv-0001", None)]
    src = _drop(spark, folder, 0, newer, STATUS_UPDATES)
    us.stream_status_updates_upsert(spark, src, codes, lake)
    older = [(1, "Approved", _t(3), "rv-0009", "late message"), (2, "Approved", _t(4), "rv-0003", None),
             (3, "unknown", _t(3), None, None)]
    _drop(spark, folder, 1, older, STATUS_UPDATES)
    out = {r[0]: tuple(r[1:]) for r in us.stream_status_updates_upsert(spark, src, codes, lake).collect()}
    assert out == {1: ("Declined", dt.datetime(2026, 3, 5), "rv-0002"),
                   2: ("Pending", dt.datetime(2026, 3, 4), "rv-0001")}
