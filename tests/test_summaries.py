"""Estimates from daily summaries against exact figures."""

import datetime as dt
import random

from kirana.operators.summaries import daily_summaries, rolling_figures


def test_rolling_figures(spark):
    rng = random.Random(1)
    first = dt.date(2024, 1, 1)
    rows = [(first + dt.timedelta(days=int(rng.triangular(0, 90, 80))), rng.randrange(3000), float(rng.randrange(10**5)))
            for _ in range(20_000)]
    rows += [(None, 1, 5.0), (first + dt.timedelta(days=200), None, None)]
    df = spark.createDataFrame(rows, "order_date date, customer_id long, total_amount double")
    got = {r.day: r for r in rolling_figures(daily_summaries(df)).collect()}
    assert set(got) == {r[0] for r in rows if r[0]}
    for day, r in got.items():
        own = [x for x in rows if x[0] and 0 <= (day - x[0]).days < 30]
        buyers, amounts = {x[1] for x in own} - {None}, [x[2] for x in own if x[2] is not None]
        assert r.order_rows == len(own) and abs(r.active_buyers - len(buyers)) <= max(1, 0.05 * len(buyers))
        for value, share in ((r.q1, 0.25), (r["median"], 0.5), (r.q3, 0.75)):
            assert (value is None) == (not amounts)
            if amounts:
                assert sum(x < value for x in amounts) <= (share + 0.02) * len(amounts)
                assert sum(x <= value for x in amounts) >= (share - 0.02) * len(amounts)
