"""Silver analytics against plain-SQL statements of their results."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from txnrisk.plans import analytics as a
from txnrisk.plans import gold

CASES = [
    (a.gold_rollup_day_status, a.GOLD_ROLLUP_DAY_STATUS_SQL, 0.0),
    (a.gold_cube_day_status_band, a.GOLD_CUBE_DAY_STATUS_BAND_SQL, 0.0),
    (a.status_mix_by_day, a.STATUS_MIX_BY_DAY_SQL, 1e-12),
    (a.risk_band_histogram, a.RISK_BAND_HISTOGRAM_SQL, 1e-9),
    (a.expected_loss_by_day, a.EXPECTED_LOSS_BY_DAY_SQL, 0.0),
    (a.amount_percentiles_by_status, a.AMOUNT_PERCENTILES_BY_STATUS_SQL, 0.0),
    (a.score_amount_correlation, a.SCORE_AMOUNT_CORRELATION_SQL, 1e-9),
    (a.customer_risk_profile, a.CUSTOMER_RISK_PROFILE_SQL, 0.0),
    (a.top_customers_by_amount, a.TOP_CUSTOMERS_BY_AMOUNT_SQL, 0.0),
    (a.customer_flag_rate_ranking, a.CUSTOMER_FLAG_RATE_RANKING_SQL, 1e-12),
    (a.rolling_7day_customer_amount, a.ROLLING_7DAY_CUSTOMER_AMOUNT_SQL, 0.0),
    (a.running_total_by_customer, a.RUNNING_TOTAL_BY_CUSTOMER_SQL, 0.0),
    (a.customer_velocity_flags, a.CUSTOMER_VELOCITY_FLAGS_SQL, 0.0),
    (a.sessionize_customer_activity, a.SESSIONIZE_CUSTOMER_ACTIVITY_SQL, 0.0),
    (a.top_transactions_per_day, a.TOP_TRANSACTIONS_PER_DAY_SQL, 0.0),
    (a.day_over_day_status_change, a.DAY_OVER_DAY_STATUS_CHANGE_SQL, 0.0),
    (a.find_repeated_payments, a.REPEATED_PAYMENTS_SQL, 0.0),
    (gold.gold_restatement_report, gold.GOLD_RESTATEMENT_SQL, 0.0),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, rel, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=rel)
