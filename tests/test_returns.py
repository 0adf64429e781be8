"""Returns matched to sales, against a walk over single units."""

import datetime as dt
import random

from basketlift.operators.products import match_returns


def made_up_lines():
    # Made-up invoice lines of three customers, with repeated lines, equal times, returns
    # before any sale, returns of more than was sold, and lines that no rule keeps.
    rng = random.Random(5)
    start, rows = dt.datetime(2024, 1, 1), []
    for i in range(500):
        returned = rng.random() < 0.4
        quantity = rng.randint(1, 9)
        rows.append((
            f"{'C' if returned else ''}{1000 + i // 2}", rng.choice(["10001", "10002A", "10003"]), "x", -quantity if returned else quantity,
            start + dt.timedelta(hours=rng.randint(0, 60)), rng.choice([1.5, 2.0]), float(rng.randint(1, 3)), "UK",
        ))
    rows += rows[:40]
    rows += [("C1", "POST", "x", -1, start, 1.0, 1.0, "UK"), ("C1", "10001", "x", -1, start, 1.0, None, "UK"), ("5", "10001", "x", -7, start, 1.0, 1.0, "UK")]
    return rows


def unit_by_unit(rows):
    entries = {}
    for invoice, code, _, quantity, at, price, customer, _ in rows:
        if customer is None or code == "POST" or (quantity < 0) != invoice.startswith("C"):
            continue
        entry = entries.setdefault((int(customer), code, invoice), [at, 0, 0.0])
        entry[0], entry[1], entry[2] = min(entry[0], at), entry[1] + abs(quantity), entry[2] + abs(quantity) * price
    found, held = {}, {}
    for (customer, code, invoice), (at, units, revenue) in sorted(entries.items(), key=lambda e: (e[1][0], e[0][2].startswith("C"), e[0][2])):
        stack = held.setdefault((customer, code), [])
        if not invoice.startswith("C"):
            stack += [(invoice, at, revenue / units)] * units
            continue
        for _ in range(units):
            sale, sold_at, price = stack.pop() if stack else (None, None, None)
            key = (customer, code, invoice, at, sale, sold_at)
            n, total = found.get(key, (0, None))
            found[key] = (n + 1, None if price is None else (total or 0.0) + price)
    return found


def test_returns_take_the_latest_sales_with_units_left(spark):
    rows = made_up_lines()
    schema = "invoiceno string, stockcode string, description string, quantity long, invoicedate timestamp_ntz, unitprice double, customerid double, country string"
    got = match_returns(spark.createDataFrame(rows, schema)).collect()
    want = unit_by_unit(rows)
    assert {tuple(r)[:6]: r["units"] for r in got} == {key: n for key, (n, _) in want.items()}
    assert len(got) == len(want) and any(r["sale_invoiceno"] is None for r in got)
    for r in got:
        revenue = want[tuple(r)[:6]][1]
        assert r["reversed_revenue"] is None if revenue is None else abs(r["reversed_revenue"] - revenue) < 1e-9


def test_no_lines_give_no_returns(spark):
    schema = "invoiceno string, stockcode string, description string, quantity long, invoicedate timestamp_ntz, unitprice double, customerid double, country string"
    assert match_returns(spark.createDataFrame([], schema)).count() == 0
