"""Click rates learned from a stream of made-up events equal those of the whole log."""

import random
from datetime import datetime, timedelta

from basketlift.operators import responses
from basketlift.streaming import offers

SCHEMA = "event_id long, request_id long, event string, stockcode string, position int, source string, revenue double, event_at timestamp_ntz"


def made_up_events():
    rng = random.Random(2)
    rows = []
    for request in range(40):
        start = datetime(2024, 3, 1) + timedelta(hours=request * 7)
        for position in range(1, 6):
            code = f"{rng.randint(10000, 10008)}"
            rows.append((request, "shown", code, position, "model", None, start + timedelta(minutes=rng.choice([0, 0, 5]))))
            for days in rng.choice([[], [], [0.1], [6.9999], [7.001], [-0.04], [9, 0.5]]):
                rows.append((request, "click", code, None, None, None, start + timedelta(days=days)))
            if rng.random() < 0.2:
                rows.append((request, "purchase", code, None, None, 5.0, start + timedelta(days=1)))
        rows.append((request, "click", "99999", None, None, None, start))  # never shown
    rows += rng.sample(rows, 60)  # delivered twice
    rng.shuffle(rows)
    return [(i, *row) for i, row in enumerate(rows)]


def test_shuffled_events_and_a_restart(spark, scratch):
    root = f"{scratch}/offers"
    events = made_up_events()
    segments = spark.createDataFrame([(r, f"{r % 3}") for r in range(30)], "request_id long, segment string")

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/source/*")
        offers.start_offer_stream(stream, segments, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
        return {tuple(r) for r in offers.learned_rates(spark, f"{root}/counts").collect()}

    third = len(events) // 3
    for i, part in enumerate([events[:third], events[third : 2 * third], events[2 * third :]]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{root}/source/{i}")
        found = run()  # starts again from its checkpoint
        so_far = spark.createDataFrame(events[: (i + 1) * third if i < 2 else None], SCHEMA)
        want = responses.offer_learning(responses.offer_outcomes(so_far), segments)
        assert found == {tuple(r) for r in want.collect()}
    assert found == run()  # nothing new
    assert {row[0] for row in found} == {"0", "1", "2", "none"}


def test_offers_are_settled_without_a_python_call_each(spark, scratch, capsys):
    stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/offers/source/*")
    offers.offer_changes(stream, 7).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
