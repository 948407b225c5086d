"""A replica from several channels: complete up to its frontier, whatever the order, batches and restarts."""

import random

from vecframe.runtime import run_path
from vecframe.streaming.channels import replica_state, replica_stream
from vecframe.streaming.jobs import file_stream

_SCHEMA = "channel string, seq long, ts long, op string, id long, title string"


def _messages(rng, channel, n, ticks_until):
    out, ts = [], 0
    for seq in range(n):
        ts += rng.randint(0, 3)
        op = "tick" if seq % 5 == 4 and seq < ticks_until else rng.choice(["insert", "insert", "delete", "noise"])
        key = None if op == "tick" else rng.randint(0, 12)
        out.append((channel, seq, ts, op, key, f"{channel}{seq}" if op == "insert" else None))
    return out


def _expected(rows):
    ticks = {c: max((r[2] for r in rows if r[0] == c and r[3] == "tick"), default=None) for c in {r[0] for r in rows}}
    if None in ticks.values():
        return []
    as_of, last = min(ticks.values()), {}
    for c, seq, ts, op, key, title in rows:
        if op in ("insert", "delete") and key is not None and ts <= as_of:
            last[key] = max(last.get(key, ()), (ts, seq, c, op, title or ""))
    return sorted((k, w[0], w[4], as_of) for k, w in last.items() if w[3] == "insert")


def _state(spark, sink):
    return sorted((r.id, r.ts, r.title, r.as_of) for r in replica_state(spark, "id", sink).collect())


def test_replica_is_the_same_in_any_order_and_after_a_restart(spark):
    # made-up messages: channel c falls silent early and holds the others back
    rng = random.Random(2)
    rows = _messages(rng, "a", 60, 60) + _messages(rng, "b", 60, 60) + _messages(rng, "c", 60, 20)
    sent = rows + rng.sample(rows, 20)
    rng.shuffle(sent)
    base = run_path(spark, "replica-test")
    names = spark.createDataFrame([("a",), ("b",), ("c",)], "channel string")
    states = []
    for part in (sent[:70], sent[70:], [("c", 99, 500, "tick", None, None)]):
        spark.createDataFrame(part, _SCHEMA).repartition(3).write.mode("append").parquet(f"{base}/in")
        replica_stream(file_stream(spark, f"{base}/in", 2), names, "id", f"{base}/sink", f"{base}/checkpoint")
        states.append(_state(spark, f"{base}/sink"))
    assert len(states[1]) > 3 and states[1] == _expected(rows)
    assert states[2] == _expected(rows + [("c", 99, 500, "tick", None, None)]) != states[1]


def test_a_channel_without_ticks_holds_everything_back(spark):
    base = run_path(spark, "replica-test")
    spark.createDataFrame([("a", 0, 1, "insert", 1, "x"), ("a", 1, 2, "tick", None, None)], _SCHEMA).write.parquet(f"{base}/in")
    names = spark.createDataFrame([("a",), ("b",)], "channel string")
    replica_stream(file_stream(spark, f"{base}/in"), names, "id", f"{base}/sink", f"{base}/checkpoint")
    assert _state(spark, f"{base}/sink") == []
