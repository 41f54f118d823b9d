"""Appended deliveries: what readers see, before and after compaction."""

from __future__ import annotations

import pytest

from tests.oracle import assert_frames_equal
from tests.test_parts import made_up_silver
from txnrisk.plans.appended_silver import AppendedSilver
from txnrisk.sources.lakehouse import Lakehouse


@pytest.fixture()
def lake(spark, scratch_dir):
    return Lakehouse(spark, scratch_dir + "/lake")


def test_small_delivery_leaves_files_alone(spark, lake):
    silver = AppendedSilver(lake)
    assert silver.read().count() == 0
    silver.append("first", made_up_silver(spark, [(i, i, 1.0, 0) for i in range(50)] + [(None, 1, 1.0, 0)]), turn=0)
    before = silver.table.folders()
    silver.append("second", made_up_silver(spark, [(7, None, 2.0, None)]), turn=1)
    silver.append("late", made_up_silver(spark, [(7, 1, 3.0, 0), (99, 1, 3.0, 0)]), turn=0)
    assert before.items() <= silver.table.folders().items()
    found = {r["TransactionID"]: r["TransactionAmount"] for r in silver.read().collect()}
    assert len(found) == 51 and found[7] == 2.0 and found[99] == 3.0


def test_compaction_changes_nothing_readers_see(spark, lake):
    silver = AppendedSilver(lake, most_deliveries=100)
    silver.append("prior", made_up_silver(spark, [(i, i, 1.0, 0) for i in range(40)]), turn=0)
    for n in range(5):
        silver.append(f"d{n}", made_up_silver(spark, [(n, n, 2.0, n), (3, n, float(n), n)]), turn=1 + n)
    before, folders = silver.read(), silver.table.folders()
    silver.compact()
    after = silver.table.folders()
    assert len(after) == 2 and after["prior"] == folders["prior"]
    assert silver.table.read().count() == 40 + 5
    assert_frames_equal(silver.read(), before)
    # A delivery repeated after a restart is known, although it was compacted.
    AppendedSilver(lake).append("d0", made_up_silver(spark, [(0, 0, 9.0, 9)]), turn=9)
    assert_frames_equal(silver.read(), before)
    silver.compact(everything=True)
    assert silver.table.read().count() == 40
    assert_frames_equal(silver.read(), before)
