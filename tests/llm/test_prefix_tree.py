"""The prefix tree against a brute-force version. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from candlelake.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, conversation string"


def _brute_force(rows, ids):
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    told = {i: tuple(t[2:] for t in sorted(turns[i])) for i in ids}
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for i, sequence in told.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(i)
    for prefix in filter(None, members):
        children[prefix[:-1]] += 1
    for prefix, m in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(m) - 1) * len(prefix[-1][1]) if prefix else 0
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(str(i) for i in sorted(m) if len(told[i]) == len(p)).encode()).hexdigest())
        for p, m in members.items()
    }


def _turns():
    """Conversations that often begin alike, with copies, NULLs, an early end, a long text and one of 300 turns."""
    rng = random.Random(3)
    told = [[(rng.choice(["user", None]), rng.choice(["hi", "", None, "wörld 日本"])) for _ in range(rng.randint(1, 5))] for _ in range(150)]
    told += [told[0]] * 40 + [told[1][:1]] + [[("user", str(i)) for i in range(300)], [("user", "x" * 100_000)], [("user", "a"), ("userа", "")]]
    return [(7 * i - 300, None if n == 0 and i % 3 else n, role, text, "other") for i, turns in enumerate(told) for n, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("part_bits", [16, 4])
def test_nodes_match_brute_force(spark, monkeypatch, part_bits):
    monkeypatch.setattr(prefix_tree, "PART_BITS", part_bits)
    rows = _turns()
    ids = {r[0] for r in rows} | {-5, 99_999_999}
    conversations = spark.createDataFrame([(i,) for i in [*ids, -5, None]], "conv_id long")
    frame = spark.createDataFrame([*rows, (None, 0, "user", "nobody's", "")], SCHEMA).repartition(3)
    got = prefix_tree.prefix_nodes(frame, conversations, shard_turns=50).collect()
    want = _brute_force(rows, ids)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_conversations_and_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree.prefix_nodes(none).count() == 0
    silent = prefix_tree.prefix_nodes(none, spark.createDataFrame([(4,), (11,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,11").hexdigest())]


def test_median_order_halves_every_range():
    assert list(prefix_tree.median_order(7)) == [3, 1, 5, 0, 2, 4, 6]
    assert sorted(prefix_tree.median_order(1000)) == list(range(1000))
