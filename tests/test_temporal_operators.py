"""Tests for temporal operators against row-by-row reference implementations, using data skewed by one hot key."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reelmart.operators.temporal import (
    asof_join,
    merge_spans,
    preaggregate_sessions,
    validity_periods,
)
from reelmart.runtime.frames import create_local_df
from tests.samples import timestamp_at_hour
from tests.support import to_multiset

DAY = timedelta(hours=24)


def generate_keyed_timestamps(rng: Random, count: int, hours: int = 400) -> list[tuple]:
    keys = ["hot", "hot", "a", "b", "c"]
    return [
        (rng.choice(keys), timestamp_at_hour(3 * rng.randrange(hours // 3)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, as_if_large, groups_either_way, forward):
    rng = Random(1)
    probes = [
        *generate_keyed_timestamps(rng, 300),
        (None, timestamp_at_hour(9)),
        ("unread", timestamp_at_hour(9)),
    ]
    readings = [
        (*event, seq)
        for seq, event in enumerate(
            [*generate_keyed_timestamps(rng, 60), (None, timestamp_at_hour(9))]
        )
    ]

    def find_match(key, time):
        candidates = [
            (ts, n)
            for k, ts, n in readings
            if key and k == key and (ts >= time if forward else ts <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    joined_df = asof_join(
        create_local_df(spark, probes, "key string, asked timestamp_ntz"),
        create_local_df(
            spark, readings * 2, "key string, at timestamp_ntz, number int"
        ),
        "key",
        ["at", "number"],
        {"now": col("asked"), "later": col("asked") + lit(DAY)},
        forward=forward,
    )
    expected = Counter(
        (key, time, find_match(key, time), find_match(key, time + DAY))
        for key, time in probes
    )
    assert (
        to_multiset(joined_df, "key", "asked", "now.number", "later.number") == expected
    )


def test_validity_periods(spark, as_if_large, groups_either_way):
    rng = Random(2)
    events = [("hot", None, "x")]
    events += [
        (*event, rng.choice(["x", "x", None, "gone"]))
        for event in sorted(set(generate_keyed_timestamps(rng, 200)))
    ]
    periods: dict[str, list[list]] = {}
    for key, time, value in events:
        history = periods.setdefault(key, [])
        if history and history[-1][-1] is None:
            if history[-1][2] == value:
                continue
            history[-1][-1] = time
        if value != "gone":
            history.append([key, len(history) + 1, value, time, None])

    events_df = create_local_df(
        spark, events, "key string, at timestamp_ntz, value string"
    )
    events_df = events_df.selectExpr(
        "key", "at", "if(value <=> 'gone', NULL, struct(value)) AS state"
    )
    assert to_multiset(validity_periods(events_df, "key", "at", "state")) == Counter(
        tuple(p) for h in periods.values() for p in h
    )


def test_session_gap_boundary_is_inclusive(spark):
    events = [
        *generate_keyed_timestamps(Random(3), 250, hours=3000),
        ("edge", timestamp_at_hour(12)),
        ("edge", timestamp_at_hour(36)),
        ("edge", timestamp_at_hour(60.001)),
    ]
    sessions: list[list] = []
    for key, time in sorted(events):
        if sessions and sessions[-1][0] == key and time - sessions[-1][2] <= DAY:
            sessions[-1][2:] = time, sessions[-1][3] + 1
        else:
            sessions.append([key, time, time, 1])

    events_df = create_local_df(spark, events, "key string, at timestamp_ntz")
    partial_sessions_df = preaggregate_sessions(
        events_df, "key", "at", DAY, expr("count(*) AS n")
    )
    assert to_multiset(
        merge_spans(partial_sessions_df, "key", DAY, F.sum("n"))
    ) == Counter(map(tuple, sessions))
