"""Slices of streamed totals: few of them, and always the latest total of each key."""

from __future__ import annotations

import random

from shoplens.streaming.totals import KEPT, CurrentTotals, merged_slots, slot_of


def test_slots_stay_few_and_hold_every_batch():
    slots = {}
    for number in range(1, 1001):
        covered = {number}.union(*(slots[slot] for slot in merged_slots(number)))
        assert covered == set(range(number - (number & -number) + 1, number + 1))
        slots[slot_of(number)] = covered
        assert set().union(*slots.values()) == set(range(1, number + 1))
    assert len(slots) <= 10 * KEPT


def test_merged_slices_equal_the_latest_totals(spark, tmp_path):
    rnd = random.Random(5)
    totals = CurrentTotals(spark, str(tmp_path), ["k"], "k BIGINT, total BIGINT")
    want = {}
    for batch_id in range(21):
        # Some batches are empty, some come again after a failure, and a key may be null.
        touched = {rnd.choice([None, *range(9)]): rnd.randint(-99, 99) for _ in range(rnd.choice([0, 1, 3]))}
        want |= touched
        for _ in range(rnd.choice([1, 1, 2])):
            totals._write_batch(spark.createDataFrame(list(touched.items()), "k BIGINT, total BIGINT").coalesce(1), batch_id)
        if batch_id % 4 == 0 or batch_id > 17:
            assert dict(map(tuple, totals.current().collect())) == want
