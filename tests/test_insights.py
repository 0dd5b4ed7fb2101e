"""Customer histories and forecasts against plain readings of small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from shoplens.plans.insights import customer_history, demand_forecast

DAY = dt.date(2031, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_history_has_a_period_for_each_change(spark):
    draw = random.Random(3)
    feed = [(draw.randrange(6), draw.choice(["Ann", "Bo", None]), draw.choice(["X", "x"]), "Gold", day(draw.randrange(40))) for _ in range(120)]
    sales = [(draw.choice([*range(8), None]), draw.choice([day(draw.randrange(-5, 50)), None]), draw.choice([5, None])) for _ in range(400)]
    want = []
    for c in range(6):
        latest = {}
        for _, name, city, membership, d in (r for r in feed if r[0] == c):
            latest[d] = max(latest.get(d, ("", "", "")), (name or "", city, membership))
        starts = [(d, v) for i, (d, v) in enumerate(sorted(latest.items())) if i == 0 or sorted(latest.items())[i - 1][1] != v]
        for (start, v), end in zip(starts, [*(d - dt.timedelta(days=1) for d, _ in starts[1:]), None]):
            own = [a for i, d, a in sales if i == c and d and start <= d <= (end or d)]
            amounts = [a for a in own if a is not None]
            want.append((c, v[0] or None, v[1], v[2], start, end, len(own), sum(amounts) if amounts else None))
    found = customer_history(
        spark.createDataFrame(feed + feed[:20], "customer_id long, customer_name string, city string, membership string, feed_date date"),
        spark.createDataFrame(sales, "customer_id long, sale_date date, total_amount int").selectExpr(
            "customer_id", "sale_date", "cast(total_amount as decimal(12,2)) as total_amount"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(*w[:7], w[7] and Decimal(f"{w[7]}.00")) for w in want], key=repr)


def test_forecasts_learn_only_from_earlier_days(spark, tmp_path):
    draw = random.Random(4)
    rows = [(p, day(d), draw.randrange(0, 9)) for p in range(5) for d in range(200) if draw.random() < 0.8] + [(None, day(3), 1), (1, None, 9), (9, day(199), 4)]
    schema = "product_id long, sale_date date, quantity long"
    found = demand_forecast(spark.createDataFrame(rows, schema), str(tmp_path / "a")).collect()
    assert len(found) == 5 * 28 and {r.sale_date for r in found} == {day(d) for d in range(172, 200)}
    for r in found:
        assert r.actual_units == sum(q for p, d, q in rows if (p, d) == (r.product_id, r.sale_date))
        assert abs(r.forecast_units - sum(q for p, d, q in rows if p == r.product_id and d and day(88) <= d < day(172)) / 84) < 1e-9
    error = spark.read.parquet(str(tmp_path / "a/error")).first()
    assert error.error <= 0.75 * error.plain_error
    ahead = spark.read.parquet(str(tmp_path / "a/forecast")).collect()
    assert len(ahead) == 6 * 28 and {r.sale_date for r in ahead} == {day(d) for d in range(200, 228)}
