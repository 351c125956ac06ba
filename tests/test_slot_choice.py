"""The largest set of slots without overlaps per instructor, against a serial choice of the next slot to end."""

from __future__ import annotations

import datetime as dt
import random

from lessonlake.operators.scheduling import _first_to_end


def test_choice_equals_serial_choice(spark):
    """One instructor with a long chain of slots, one with many overlaps, some slots without length, one with a single slot."""
    draw, start = random.Random(2), dt.datetime(2025, 7, 1)
    rows = [(i, 1, 30 * i, 30 * i + 30) for i in range(150)]
    rows += [(1000 + i, 2, at := 5 * draw.randrange(300), at + draw.choice([0, 20, 45, 60])) for i in range(200)] + [(5000, 3, 7, 9)]
    slots = spark.createDataFrame([(s, i, start + dt.timedelta(minutes=a), start + dt.timedelta(minutes=b)) for s, i, a, b in rows],
                                  "seq long, instructor_id long, slot_start timestamp_ntz, slot_end timestamp_ntz")
    want, last = set(), {}
    for seq, who, lo, hi in sorted(rows, key=lambda r: (r[3], r[2], r[0])):
        if who not in last or (lo >= last[who][1] and lo > last[who][0]):
            want.add(seq)
            last[who] = (lo, hi)
    found = [r["seq"] for r in _first_to_end(slots).collect()]
    assert len(found) == len(set(found)) and set(found) == want
