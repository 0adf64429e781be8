"""The tuned recommender is the best of those compared, and is saved for serving."""

import os

from basketlift.plans import recommend
from basketlift.session import work_path

from tables import data_root


def test_best_combination_is_fitted_and_saved(spark):
    path = os.path.join(data_root(), "sf0.01")
    model = work_path(spark, "tuned")
    found = recommend.tune_recommender(spark, path, dims=(4, 16), iterations=(2, 8), model_path=model).collect()
    assert {(r.dims, r.iterations) for r in found} == {(4, 2), (4, 8), (16, 2), (16, 8)}
    assert len({r.customers for r in found}) == 1 and found[0].customers > 0
    order = sorted(found, key=lambda r: (-r.precision_at_k, -r.recall_at_k, r.dims, r.iterations))
    assert [r for r in found if r.selected] == order[:1]
    assert recommend.fitted_model(spark, path, model).rank == order[0].dims  # found again, not fitted anew


def test_nobody_to_judge_by(spark):
    path = os.path.join(data_root(), "sf0.001")
    found = recommend.tune_recommender(spark, path, dims=(2, 3), iterations=(1,), cutoff="2030-01-01 00:00:00").collect()
    assert [(r.dims, r.customers, r.precision_at_k, r.selected) for r in found] == [(2, 0, None, True), (3, 0, None, False)]
