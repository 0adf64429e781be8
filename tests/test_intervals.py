"""AUUC intervals against a plain bootstrap, on customers made up for the tests."""

import os
import random

import numpy as np
import pytest

from basketlift.operators import evaluation, intervals
from basketlift.plans import targeting

from tables import data_root

SCHEMA = "customerid long, treatment int, converted int, uplift_s_learner double, uplift_t_learner double"


def plain_auuc(rows):
    """AUUC and gain of (treatment, converted) in ranked order."""
    whole = sum(t for t, _ in rows)
    n, y, curve = [0, 0], [0, 0], []
    for t, converted in rows:
        n[t] += 1
        y[t] += converted
        rate = [y[a] / n[a] if n[a] else 0 for a in (0, 1)]
        curve.append((rate[1] - rate[0]) * n[1] / whole if whole else 0)
    area = 0 if len(rows) == 1 else (sum(curve) - (curve[0] + curve[-1]) / 2) / len(rows)
    return area, area - (y[1] / n[1] - y[0] / n[0]) / 2 if n[0] and n[1] else None


@pytest.fixture(scope="module")
def customers():
    rng = random.Random(8)
    rows = []
    for i in range(1200):
        treated, score = rng.randint(0, 1), rng.random()
        rows.append((i, treated, int(rng.random() < 0.2 + 0.4 * treated * score), round(score, 2), rng.random() if i % 3 else None))
    return rows


def test_each_resample_equals_the_plain_figure(spark, customers):
    scored = spark.createDataFrame(customers[:150], SCHEMA).repartition(4)
    drawn = {r[0]: list(r[1]) for r in intervals.drawn_counts(scored, 20, 42).collect()}
    assert all(sum(counts[i] for counts in drawn.values()) == 150 for i in range(21))
    found = {(r.model, r.resample): (r.auuc, r.gain) for r in intervals.resampled_auucs(scored, resamples=20).collect()}
    for column, model in ((3, "uplift_s_learner"), (4, "uplift_t_learner")):
        ranked = sorted((row for row in customers[:150] if row[column] is not None), key=lambda row: (-row[column], row[0]))
        for i in range(21):
            want = plain_auuc([row[1:3] for row in ranked for _ in range(drawn[row[0]][i])])
            assert found[(model, i)] == pytest.approx(want, abs=1e-12)


def test_buckets_stay_small_and_change_nothing(spark, customers, monkeypatch):
    scored = spark.createDataFrame(customers[:300], SCHEMA)
    monkeypatch.setattr(intervals, "BLOCK", 30)
    asked, ordered_buckets = [], intervals.ordered_buckets

    def recorded(df, *args, buckets, **kwargs):
        asked.append(buckets)
        return ordered_buckets(df, *args, buckets=buckets, **kwargs)

    monkeypatch.setattr(intervals, "ordered_buckets", recorded)
    found = {r.model: r.auuc for r in intervals.resampled_auucs(scored, resamples=3).where("resample = 0").collect()}
    assert asked == [40]  # 1200 places for scores
    for column, model in ((3, "uplift_s_learner"), (4, "uplift_t_learner")):
        ranked = sorted((row for row in customers[:300] if row[column] is not None), key=lambda row: (-row[column], row[0]))
        assert found[model] == pytest.approx(plain_auuc([row[1:3] for row in ranked])[0], abs=1e-12)


def test_bounds_match_many_resamples(spark, customers):
    scored = spark.createDataFrame(customers, SCHEMA)
    found = {r.model: r for r in intervals.auuc_intervals(scored).collect()}
    rng = np.random.default_rng(0)
    ranked = sorted(customers, key=lambda row: (-row[3], row[0]))
    again = [plain_auuc([ranked[i][1:3] for i in np.sort(rng.integers(1200, size=1200))]) for _ in range(3000)]
    row = found["uplift_s_learner"]
    for i, name in enumerate(("auuc", "gain")):
        low, high = np.percentile([r[i] for r in again], [2.5, 97.5])
        assert abs(row[f"{name}_lower"] - low) < (high - low) / 5 and abs(row[f"{name}_upper"] - high) < (high - low) / 5
    assert found == {r.model: r for r in intervals.auuc_intervals(scored.repartition(7)).collect()}


def test_small_and_one_sided_tables(spark, customers):
    assert intervals.auuc_intervals(spark.createDataFrame([], SCHEMA)).count() == 0
    one_arm = spark.createDataFrame([(i, 1, 1, 0.5, None) for i in range(3)], SCHEMA)
    row = intervals.auuc_intervals(one_arm).collect()[0]
    assert row.model == "uplift_s_learner" and row.gain is None and row.gain_lower is None


def test_exact_figures_equal_the_auuc_job(spark):
    path = os.path.join(data_root(), "sf0.01")
    found = {r.model: r.auuc for r in targeting.auuc_intervals(spark, path, resamples=5).collect()}
    want = {r.model: r.auuc for r in evaluation.auuc(targeting.scored_with_ensemble(spark, path)).collect()}
    assert found == pytest.approx(want, rel=1e-9)
