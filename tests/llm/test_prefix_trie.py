"""The trie of conversation prefixes against one that is built in memory, on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from lessonlake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def _in_memory(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, below, sums, rows = defaultdict(list), defaultdict(set), {}, []
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            below[prefix[:-1]].add(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        sums[prefix] = (sum(sums[p][0] for p in below[prefix]) or 1, own + sum(sums[p][1] for p in below[prefix]))
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(conversations[c]) == len(prefix))
        rows.append((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]),
                     len(below[prefix]), *sums[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: (r[1], r[0], r[3:]))


def test_trie_equals_one_built_in_memory(spark):
    """Many branches, copies over several ranges of ids, a long thread, empty turns and conversations without any."""
    draw = random.Random(5)
    chats = {c: [(draw.choice(["user", "bot"]), draw.choice(["a", "é", ""])) for _ in range(draw.randrange(7))]
             for c in range(-20, 400)}
    chats |= {c * 5000: [("user", "hello"), ("bot", "x" * 50)] for c in range(1, 40)}
    chats |= {7_000_001: [("user", str(i // 3)) for i in range(500)], 7_000_002: [("user", str(i // 3)) for i in range(499)]}
    rows = [(c, i, r or None, t or None, "clash") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 0, "user", "nobody's", "clash")]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*chats, *list(chats)[:5], None]], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                             "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[1], r[0], r[3:])) == _in_memory(chats)


def test_trie_of_little(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    only = prefix_trie(none, spark.range(3).select(F.col("id").alias("conv_id"))).first()
    assert tuple(only) == (0, 0, None, 3, 0, 1, 0, hashlib.sha256(b"0,1,2").hexdigest())
    first = spark.createDataFrame([(1, 0, "a", "late", ""), (1, None, "a", "early", ""), (2, 9, "a", "early", "")], SCHEMA)
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in prefix_trie(first).collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
