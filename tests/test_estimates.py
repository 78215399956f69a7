"""Tests that compare approximate (sketch-based) queries with exact results."""

import numpy as np
import pytest

from jamcast.plans import audits, roads
from tests.compare import to_sorted_rows, select


def _assert_quantiles(estimates, quantiles, values, rank_error):
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert np.mean(np.array(values) < estimate) <= quantile + rank_error
        assert np.mean(np.array(values) <= estimate) >= quantile - rank_error


def test_speed_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    exact_rows = select(
        data_dir,
        "SELECT monitor_id, ts::DATE, list(speed) FROM complete_readings GROUP BY ALL",
    )
    approx_rows = to_sorted_rows(roads.approx_speed_percentiles(spark, data_dir))
    for (*group_key, count, p15, p50, p85), (*exact_group_key, speeds) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (group_key, count) == (exact_group_key, len(speeds))
        _assert_quantiles([p15, p50, p85], [0.15, 0.5, 0.85], speeds, 0.01)


def test_delay_percentiles_are_within_half_percent_rank_error(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT date_trunc('minute', received_at), list(floor((epoch_us(received_at) - epoch_us(ts)) / 1000))
           FROM messages WHERE ts IS NOT NULL GROUP BY ALL""",
    )
    approx_rows = to_sorted_rows(audits.approx_delivery_delay(spark, data_dir))
    for row, (minute, delays) in zip(approx_rows, exact_rows, strict=True):
        n_over_minute = sum(delay > 60_000 for delay in delays)
        n_ahead = sum(delay < 0 for delay in delays)
        assert row[:4] == (minute, len(delays), n_over_minute, n_ahead)
        _assert_quantiles(row[4:], [0.5, 0.95, 0.99], delays, 0.005)


def test_monitor_counts_are_within_five_percent(spark, data_dir):
    exact_rows = select(
        data_dir,
        """WITH hours AS (SELECT date_trunc('hour', ts) AS hour_ts, monitor_id FROM complete_readings)
           SELECT hour_ts, count(*), count(DISTINCT monitor_id),
                  (SELECT count(DISTINCT monitor_id) FROM hours earlier
                   WHERE earlier.hour_ts BETWEEN h.hour_ts - INTERVAL 23 HOUR AND h.hour_ts)
           FROM hours h GROUP BY hour_ts""",
    )
    for approx_row, exact_row in zip(
        to_sorted_rows(roads.approx_reporting_monitors(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)
