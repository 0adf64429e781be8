"""Approximate jobs stay within their stated error of the exact answers."""

import os

import numpy as np
import pytest

from basketlift.plans import retail, retail_sql, targeting, targeting_sql

from tables import data_root, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    got = retail.approx_dataset_profile(spark, path).first().asDict()
    want = duck_for(path).execute(retail_sql.DATASET_PROFILE_SQL).df().iloc[0]
    for c in ("raw_lines", "anonymous_lines", "clean_lines"):
        assert got[c] == want[c]
    for c in ("customers", "products", "invoices"):
        assert abs(got[c] - want[c]) <= 0.05 * want[c], c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_category_mix_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    got = {r["category"]: r for r in retail.approx_category_mix(spark, path).collect()}
    want = duck_for(path).execute(retail_sql.PRODUCT_CATEGORY_MIX_SQL).df().set_index("category")
    assert set(got) == set(want.index)
    for cat, r in got.items():
        assert r["lines"] == want.loc[cat, "lines"] and r["units"] == want.loc[cat, "units"]
        assert r["revenue"] == pytest.approx(want.loc[cat, "revenue"], rel=1e-9)
        for c in ("products", "customers"):
            assert abs(r[c] - want.loc[cat, c]) <= 0.05 * want.loc[cat, c]


def test_approx_quantiles_rank_within_one_percent(spark):
    path = os.path.join(data_root(), "sf0.01")
    got = targeting.approx_score_quantiles(spark, path).toPandas()
    scored = duck_for(path).execute(targeting_sql.ATTACH_SCORES_SQL).df()
    for model, part in got.groupby("model"):
        values = np.sort(scored[model].dropna().to_numpy())
        n = len(values)
        part = part.sort_values("p")
        assert list(part["p"]) == pytest.approx([0.1 * i for i in range(1, 10)])
        assert part["value"].is_monotonic_increasing
        for p, v in zip(part["p"], part["value"]):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (model, p, v)
