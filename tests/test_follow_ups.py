"""Follow-up purchases and features at any moment against plain Python, on purchases made up for the test."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from basketlift.operators.baskets import follow_up_purchases
from basketlift.operators.features import customer_features_as_of, features_at

LINES = "customerid long, stockcode string, invoiceno string, invoicedate timestamp_ntz, quantity long, revenue double"
START = datetime(2024, 1, 1)


def made_up_lines(n=600):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        customer = 1 if rng.random() < 0.3 else rng.randrange(2, 25)
        at = START + timedelta(hours=rng.choice([0, 24, 24 * 90, rng.randrange(24 * 300)]))
        invoice = None if rng.random() < 0.05 else f"{rng.randrange(150)}"
        rows.append((customer, f"{10000 + rng.randrange(15)}", invoice, None if rng.random() < 0.03 else at, rng.randrange(1, 5), 1.5))
    return rows + rows[:40]


@pytest.mark.parametrize("block", [None, 3])
def test_follow_ups_equal_a_plain_count(spark, block):
    rows = made_up_lines()
    first, buyers = {}, defaultdict(set)
    for customer, code, _, at, *_ in rows:
        buyers[code].add(customer)
        if at is not None:
            first[customer, code] = min(at, first.get((customer, code), at))
    days = defaultdict(list)
    for (customer, code), at in first.items():
        for (other, then), later in first.items():
            if customer == other and at < later < at + timedelta(days=90):
                days[code, then].append((later - at).days)
    found = follow_up_purchases(spark.createDataFrame(rows, LINES), 90, 3, block).collect()
    want = {pair: (len(d), len(days.get(pair[::-1], [])), len(d) / len(buyers[pair[0]]), sum(d) / len(d)) for pair, d in days.items() if len(d) >= 3}
    got = {(r.stockcode, r.next_stockcode): (r.customers, r.reverse_customers, r.follow_rate, r.avg_days) for r in found}
    assert len(found) == len(got) and got.keys() == want.keys()
    for pair, values in want.items():
        assert got[pair] == pytest.approx(values)


def test_features_at_each_moment_equal_those_computed_for_it(spark):
    rows = made_up_lines()
    lines = spark.createDataFrame(rows, LINES)
    times = [START, START + timedelta(hours=1), START + timedelta(days=90), START + timedelta(days=91, seconds=5), START + timedelta(days=400)]
    moments = [(customer, at) for customer in (1, 2, 3, 99, None) for at in times] + [(4, None), (1, times[2])]
    found = features_at(lines, spark.createDataFrame(moments, "customerid long, at timestamp_ntz")).collect()
    got = {(r["at"], r["customerid"]): tuple(r)[2:] for r in found}
    assert len(got) == len(found)
    want = {(at, r["customerid"]): tuple(r)[1:] for at in times for r in customer_features_as_of(lines, at).where("customerid in (1, 2, 3, 99)").collect()}
    assert got.keys() == want.keys() and want
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key


def test_no_purchases(spark):
    none = spark.createDataFrame([], LINES)
    assert follow_up_purchases(none).count() == 0
    assert features_at(none, spark.createDataFrame([(1, START)], "customerid long, at timestamp_ntz")).count() == 0
