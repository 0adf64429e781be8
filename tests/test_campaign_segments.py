"""Campaign uplift per scorecard segment against a plain pandas computation
of the same definition on the given tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from basketlift.functions.columns import RULE_WEIGHTS
from basketlift.plans import experiments, retail


def _expected(clean: pd.DataFrame, resolved: pd.DataFrame, window_days=90, segments=10) -> pd.DataFrame:
    by_customer = dict(tuple(clean.groupby("customerid")))
    rows = []
    for r in resolved.itertuples(index=False):
        lines = by_customer.get(r.customerid, clean.iloc[:0])
        start = r.assigned_at
        end = start + pd.Timedelta(days=window_days)
        pre = lines[lines["invoicedate"] < start]
        post = lines[(lines["invoicedate"] >= start) & (lines["invoicedate"] < end)]
        if pre.empty:
            continue
        invoices = pre["invoiceno"].nunique()
        products = pre["stockcode"].nunique()
        items = pre["quantity"].sum()
        reorder = (pre.groupby("stockcode")["invoiceno"].nunique() >= 2).sum() / products
        recency = (start - pre["invoicedate"].max()) // pd.Timedelta(days=1)
        w = RULE_WEIGHTS
        score = (w["w_div"] * products / max(items, 1) + w["w_inv"] * invoices / 60.0
                 - w["w_reo"] * reorder + w["w_rec"] * (1.0 - recency / 365.0))
        converted = int(post["stockcode"].str[:2].nunique() >= 2)
        rows.append((r.campaign, r.customerid, score, r.treatment, r.propensity, converted))
    df = pd.DataFrame(rows, columns=["campaign", "customerid", "score", "treatment", "propensity", "converted"])
    out = []
    for campaign, g in df.groupby("campaign"):
        g = g.sort_values(["score", "customerid"], ascending=[False, True]).reset_index(drop=True)
        n = len(g)
        g["segment"] = [math.ceil(segments * (i + 1) / n) for i in range(n)]
        for seg, s in g.groupby("segment"):
            t, c = s[s["treatment"] == 1], s[s["treatment"] == 0]
            usable = s[(s["propensity"] > 0) & (s["propensity"] < 1)]
            ipw = usable["converted"] * (usable["treatment"] / usable["propensity"]
                                         - (1 - usable["treatment"]) / (1 - usable["propensity"]))
            tc = t["converted"].mean() if len(t) else None
            cc = c["converted"].mean() if len(c) else None
            out.append((campaign, seg, len(s), s["score"].min(), s["score"].max(), len(t), len(c), tc, cc,
                        None if tc is None or cc is None else tc - cc, ipw.mean() if len(usable) else None))
    return pd.DataFrame(out, columns=["campaign", "segment", "customers", "min_score", "max_score", "treated",
                                      "controls", "treated_conversion", "control_conversion", "uplift",
                                      "weighted_uplift"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_pandas(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    clean = retail.clean_lines(spark, folder).toPandas()
    resolved = experiments.resolved_assignments(spark, folder).toPandas()
    want = _expected(clean, resolved).sort_values(["campaign", "segment"]).reset_index(drop=True)
    got = (experiments.campaign_uplift_by_segment(spark, folder).toPandas()
           .sort_values(["campaign", "segment"]).reset_index(drop=True))
    assert len(got) == len(want) > 0
    assert list(got.columns) == list(want.columns)
    for col in want.columns:
        a, b = got[col], want[col]
        if col in ("campaign", "segment", "customers", "treated", "controls"):
            assert a.astype(str).tolist() == b.astype(str).tolist(), col
        else:
            a, b = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            assert np.array_equal(np.isnan(a), np.isnan(b)), col
            ok = ~np.isnan(b)
            assert np.allclose(a[ok], b[ok], rtol=1e-9, atol=1e-12), col
