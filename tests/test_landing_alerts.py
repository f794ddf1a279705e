"""Alerts on stale landings, across a stop in mid-stream."""

from __future__ import annotations

import datetime as dt
import os

from trustscore.streaming import landing

SCHEMA = "transaction_date string, received_at timestamp_ntz"


def test_alerts_while_landing_and_after_a_stop(spark, scratch):
    day = lambda s: dt.date.fromisoformat(s)

    def land(*rows):
        df = spark.createDataFrame([(t, dt.datetime.fromisoformat(r)) for t, r in rows], SCHEMA)
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def run():
        got = landing.stale_alerts(spark, f"{scratch}/in", f"{scratch}/cp", f"{scratch}/out", schema=spark.createDataFrame([], SCHEMA).schema)
        return sorted(map(tuple, got.collect()))

    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/in")
    assert run() == []
    land(("2024-01-01", "2024-01-31 23:00:00"), ("2024-01-01", "2024-02-01 00:00:00"), ("junk", "2024-02-01 01:00:00"), (None, "2024-02-01 01:00:00"))
    first = [(day("2024-02-01"), 1, 31, day("2024-01-01"))]
    assert run() == first
    assert run() == first  # nothing new has landed
    # A batch that was written but not committed is written again after a restart.
    land(("2023-12-01", "2024-02-01 05:00:00"), ("2023-12-01", "2024-02-01 05:00:00"), ("2024-02-30", "2024-05-01 00:00:00"), ("2024-03-01", "2024-05-01 00:00:00"))
    both = [(day("2024-02-01"), 3, 62, day("2023-12-01")), (day("2024-05-01"), 1, 61, day("2024-03-01"))]
    assert run() == both
    commits = sorted((f for f in os.listdir(f"{scratch}/cp/commits") if f.isdigit()), key=int)
    for name in (commits[-1], f".{commits[-1]}.crc"):  # a made-up stop between the write and its commit
        os.remove(f"{scratch}/cp/commits/{name}")
    assert run() == both
