"""Streaming jobs: restart and late data, stream equals batch, idempotent batches."""

import json
import os
from murmuration.sources.lexicon import Lexicon
from murmuration.streaming import jobs, sinks
from tests.posts import at

LEX = Lexicon.of(stop=["not"], positive=["good"], negative=["bad", "awful"])
NOW = {"availableNow": True}
BASE = 1704067200


def _write_json_posts(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as out:
        for pid, sec, lang, text in rows:
            ts = at(sec).strftime("%Y-%m-%dT%H:%M:%S.%f")
            out.write(json.dumps({"post_id": pid, "created_at": ts + "Z", "received_at": ts + "Z",
                                  "text": text, "lang": lang, "user": {"id": 1, "screen_name": "u"}}) + "\n")


def _counts(spark, path):
    if not os.path.exists(path):
        return {}
    return {(int(r.window_start.timestamp()) - BASE, r.label): r.n for r in spark.read.parquet(path).collect()}


def test_retried_batch_replaces_its_rows(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    for _ in range(2):
        sinks.write_batch(df, f"{scratch}/t", 7)
    sinks.write_batch(df.limit(1), f"{scratch}/t", 8)
    got = spark.read.parquet(f"{scratch}/t")
    assert got.count() == 3
    assert sorted(r.batch_id for r in got.collect()) == [7, 7, 8]
