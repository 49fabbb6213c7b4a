"""The hourly rollup against exact answers from the archive."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from logtide.operators import rollup
from logtide.plans import archive
from logtide.plans.tables import archive_events

START, END = dt.datetime(2026, 10, 5, 6), dt.datetime(2026, 10, 19, 18)


def check(report, events) -> None:
    rows = collections.defaultdict(list)
    for e in events:
        if e.timestamp is not None and e.service_name is not None and START <= e.timestamp < END:
            rows[e.service_name].append(e)
    assert {r.service_name for r in report} == set(rows) and len(report) == len(rows)
    close = 0
    for r in report:
        own = rows[r.service_name]
        assert (r.events, r.errors) == (len(own), sum(e.severity in ("ERROR", "CRITICAL") for e in own))
        users = len({e.user_id for e in own if e.user_id is not None})
        assert abs(r.users - users) <= 0.25 * users
        close += abs(r.users - users) <= 0.1 * users
        values = sorted(e.network_latency_ms for e in own if e.network_latency_ms is not None)
        for name, q in rollup.PERCENTILES.items():
            if not values:
                assert r[name] is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            n = len(values)
            assert any(abs(rank - q * n) < 1 or abs(rank - q * n) <= 0.01 * n for rank in ranks), (r.service_name, name, n)
    assert close >= 0.95 * len(report)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_range_from_the_rollup(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    check(archive.rollup_history(spark, tables).collect(), archive_events(spark, tables).collect())
