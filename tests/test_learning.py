"""Baselines that keep learning, against one fit over all earlier rows in plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from logtide.operators import learning
from logtide.plans import archive
from logtide.plans.tables import archive_events
from logtide.schema import ENRICHED_COLUMNS, NUMERIC_METRICS


def usable(v) -> bool:
    return v is not None and not math.isnan(v)


def expected(rows) -> list[float]:
    """Each row's largest distance, by the rule taken literally."""
    values, days, out = collections.defaultdict(list), collections.defaultdict(list), {}
    for i, r in enumerate(rows):
        days[r.processing_time.date()].append((i, r))
    for day in sorted(days):
        stats = {}
        for i, r in days[day]:
            best = 0.0
            for m in NUMERIC_METRICS:
                if not usable(r[m]) or r.timestamp is None or r.service_name is None:
                    continue
                key = (r.service_name, r.timestamp.weekday(), r.timestamp.hour, m)
                if key not in stats:
                    known = values[key]
                    mean = math.fsum(known) / len(known) if known else 0
                    spread = math.sqrt(math.fsum((v - mean) ** 2 for v in known) / len(known)) if known else 0
                    stats[key] = mean, spread if len(known) >= 5 and min(known) < max(known) else None
                mean, spread = stats[key]
                if spread is not None:
                    best = max(best, abs(r[m] - mean) / spread)
            out[i] = round(min(best, 4), 6)
        for _, r in days[day]:
            for m in NUMERIC_METRICS:
                if usable(r[m]) and r.timestamp is not None and r.service_name is not None:
                    values[r.service_name, r.timestamp.weekday(), r.timestamp.hour, m].append(float(r[m]))
    return [out[i] for i in range(len(rows))]


def others(r) -> str:
    return repr([r[c] for c in ENRICHED_COLUMNS if not c.startswith("ai_")])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = archive_events(spark, tables).collect()
    want = sorted((others(r), m) for r, m in zip(rows, expected(rows)))
    got = sorted((others(r), (r.ai_score - 0.1) / 0.2, r.ai_category) for r in archive.learning_baseline_scores(spark, tables).collect())
    assert len(got) == len(want) and sum(m > 0 for _, m in want) > 20
    for (row, m), (got_row, got_m, label) in zip(want, got):
        assert row == got_row and abs(m - got_m) < 3e-6
        assert label == ("CRITICAL_ANOMALY" if got_m >= 3 - 1e-9 else "ANOMALY" if got_m >= 2 - 1e-9 else "NORMAL")


def test_days_learned_one_by_one_and_again_give_the_same(spark, sf001, tmp_path):
    history = archive_events(spark, sf001).where(F.col("processing_time") < F.lit(dt.datetime(2026, 10, 16))).cache()
    learning.learn_days(history, str(tmp_path / "whole"))
    cuts = [dt.datetime(2026, 1, 1), dt.datetime(2026, 10, 8), dt.datetime(2026, 10, 9), dt.datetime(2026, 10, 16)]
    for low, high in [*zip(cuts, cuts[1:]), (cuts[1], cuts[2])]:
        part = history.where((F.col("processing_time") >= F.lit(low)) & (F.col("processing_time") < F.lit(high)))
        learning.learn_days(part, str(tmp_path / "parts"))
    whole, parts = (sorted(map(repr, learning.score_days(history, spark.read.schema(learning.PARTS).parquet(str(tmp_path / p))).collect())) for p in ("whole", "parts"))
    assert whole == parts
