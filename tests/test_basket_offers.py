"""Basket offers against a plain count, on pairs and baskets made up for the tests."""

import random
from collections import Counter, defaultdict

from basketlift.operators import offers


def test_blocks_and_groups_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(offers, "PARTNERS", 7)
    monkeypatch.setattr(offers, "BASKETS", 10)
    rng = random.Random(3)
    codes = [f"{i:05d}" for i in range(40)]
    pairs = [(a, b, rng.randint(1, 4)) for a in codes for b in codes if a < b and rng.random() < 0.4]
    history = [(rng.randrange(30), rng.choice(codes)) for _ in range(100)]
    lines = [(f"i{n}", n % 35, rng.choice([*codes, "99999"])) for n in range(50) for _ in range(rng.randint(1, 6))]
    found = offers.basket_offers(
        spark.createDataFrame(pairs, "stockcode_a string, stockcode_b string, co_purchase_count long"),
        spark.createDataFrame(history, "customerid long, stockcode string"),
        spark.createDataFrame(lines, "invoiceno string, customerid long, stockcode string"), k=4,
    )

    together, bought, baskets = defaultdict(dict), defaultdict(set), defaultdict(set)
    for a, b, n in pairs:
        together[a][b] = together[b][a] = n
    for customer, code in history:
        bought[customer].add(code)
    for invoice, customer, code in lines:
        baskets[invoice, customer].add(code)
    want = set()
    for (invoice, customer), items in baskets.items():
        strength = Counter()
        for code in items:
            strength.update(together[code])
        new = sorted((-n, code) for code, n in strength.items() if code not in items | bought[customer])
        want |= {(invoice, customer, rank, code, -n) for rank, (n, code) in enumerate(new[:4], 1)}
    assert sorted(map(tuple, found.collect())) == sorted(want)
