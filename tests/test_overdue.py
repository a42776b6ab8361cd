"""Tests for freshness alerts on feeds that are stale at check time."""

from __future__ import annotations

from gavelworks.plans.monitoring.overdue import FeedFreshnessMonitor
from tests.support import ms, rows, utc, write_tables


def test_stale_feed_alert_is_raised_once_and_resolved_on_recovery(spark, tmp_path):
    def to_epoch_ms(minute):
        return ms(f"2018-12-10 00:{minute:02}")

    data_dir = write_tables(
        tmp_path / "data",
        app_events=[{"processed_ms": to_epoch_ms(n)} for n in (0, 20)],
    )

    def run_check(minute):
        monitor = FeedFreshnessMonitor(spark, f"{tmp_path}/alerts")
        return rows(
            monitor.check(data_dir, utc(f"2018-12-10 00:{minute:02}")).drop(
                "checked_ms"
            )
        )

    assert run_check(5) == [
        ("events", 1, to_epoch_ms(0), 300_000, False, False),
        ("people", 0, None, None, True, True),
    ]
    assert [row[-2:] for row in run_check(6)] == [(True, True), (True, False)]
    assert [row[-2:] for row in run_check(6)] == [(True, False), (True, False)]
    assert run_check(20)[0] == ("events", 2, to_epoch_ms(20), 0, False, False)

    monitor = FeedFreshnessMonitor(spark, f"{tmp_path}/alerts")
    assert rows(monitor.alerts.read()) == [
        ("events", to_epoch_ms(0), to_epoch_ms(6), to_epoch_ms(20)),
        ("people", None, to_epoch_ms(5), None),
    ]
    assert rows(monitor.check(data_dir), "feed", "raised") == [
        ("events", True),
        ("people", False),
    ]
