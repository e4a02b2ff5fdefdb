"""Toxicity by held-out accuracy; repeated runs and the prefix trie against brute force."""

import random
import time
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from texts import ODD_TEXTS, documents, sentence

from cardsentry.llm import conversations, repeats, toxicity


# ---------------------------------------------------------------- toxicity

def toxic_corpus(spark, count=900):
    """Invented texts, of which every eighth holds words from a short list that stands for insults."""
    draw = random.Random(3)
    rows, labels = [], []
    for i in range(count):
        words = sentence(draw, draw.choice(["aa", "bb"]), draw.randint(30, 120)).split()
        toxic = i % 8 == 0
        if toxic:
            for _ in range(3):
                words[draw.randrange(len(words))] = draw.choice(["grobnik", "zwackel", "mufflor"])
        rows.append((i, " ".join(words)))
        if i % 2 == 0:
            labels.append((i, int(toxic)))
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxicity_is_learned_from_toxic_and_unlabelled_texts(spark):
    docs, labels = toxic_corpus(spark)
    held = toxicity.held_out()
    model = toxicity.learn_toxicity(docs.filter(~held), labels.filter(~held))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs.filter(held), model).collect()}
    right = [(score >= 0.5) == (i % 8 == 0) for i, score in scores.items()]
    assert len(right) > 250 and sum(right) / len(right) > 0.97
    # The same with nothing but toxic examples among the labels.
    only_toxic = toxicity.learn_toxicity(docs.filter(~held), labels.filter(~held & (labels.toxic == 1)), prior=0.125)
    found = [only_toxic.probability(r["text"]) >= 0.5 for r in docs.filter(held & (docs.doc_id % 8 == 0)).collect()]
    assert sum(found) / len(found) > 0.9


def test_toxicity_of_odd_rows(spark):
    docs, labels = toxic_corpus(spark, 200)
    model = toxicity.learn_toxicity(docs, labels)
    odd = documents(spark, [(None, "grobnik"), *enumerate(ODD_TEXTS), (1, ""), (99, "zwackel mufflor " * 100_000)])
    rows = toxicity.score_toxicity(odd, model).collect()
    assert len(rows) == len(ODD_TEXTS) + 3 and all(0 <= r["score"] <= 1 for r in rows)
    scores = {r["doc_id"]: r["score"] for r in rows}
    assert scores[99] > scores[0] == scores[1]  # null and empty texts say nothing
    assert toxicity.score_toxicity(odd.limit(0), model).collect() == []
    assert toxicity.learn_toxicity(docs, labels.filter("toxic = 0")) is None
    assert toxicity.learn_toxicity(docs.limit(0), labels) is None
    assert {r["score"] for r in toxicity.score_toxicity(odd, None).collect()} == {0.0}


def test_every_document_gets_a_toxicity(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    found = toxicity.score_document_toxicity(spark, odd)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in docs.select("doc_id").collect())
    assert all(r["predicted"] == int(r["score"] >= 0.7) for r in rows)


# ----------------------------------------------------------------- repeats

def runs_at_every_lag(words, least=12):
    """All runs by comparing the whole text with itself at every lag, smallest lag first."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > start and end - start + lag >= max(least, 2 * lag):
                found.setdefault((start, end - start + lag), lag)
            start = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def test_runs_equal_brute_force():
    draw, total = random.Random(5), 0
    for _ in range(600):
        count, kinds, least = draw.randint(0, 80), draw.choice([1, 2, 2, 3, 5, 20]), draw.choice([2, 5, 12])
        words = [draw.randrange(kinds) for _ in range(count)]
        if count > 10 and draw.random() < 0.5:
            first = draw.randrange(count)
            period = 1 + draw.randrange(max(1, (count - first) // 2))
            words = [words[i if i < first else first + (i - first) % period] for i in range(count)]
        found = [tuple(map(int, run)) for run in repeats.repeated_runs(words, least)]
        assert sorted(found) == runs_at_every_lag(words, least)
        assert found == sorted(found, key=lambda run: (run[0], run[2]))
        total += len(found)
    assert total > 500


@pytest.mark.parametrize("words, runs", [
    ([7] * 100_000, 1),
    (list(range(1_000)) * 100, 1),
    ([x for i in range(50_000) for x in (i + 2, i)], 0),  # one word after another turns out to be alone
    (list(np.random.default_rng(1).zipf(1.5, 100_000)), None),
])
def test_long_texts_take_seconds(words, runs):
    started = time.time()
    found = repeats.repeated_runs(words)
    assert time.time() - started < 20 and (runs is None or len(found) == runs)


def test_repeats_of_odd_rows(spark):
    loop = "a b c " * 5 + "end"
    docs = documents(spark, [(None, loop), (1, loop), (1, loop), *((i + 2, t) for i, t in enumerate(ODD_TEXTS))])
    found = repeats.find_repeats(docs).collect()
    assert len(found) == len(ODD_TEXTS) + 3
    for row in found:
        if row["doc_id"] in (None, 1):
            assert row["runs"] == [(0, 15, 3)] and row["collapsed"] == "a b c end" and row["n_words"] == 16
        else:
            words = (ODD_TEXTS[row["doc_id"] - 2] or "").encode().split()
            assert row["runs"] == [] and row["collapsed"] == b" ".join(words).decode()
    digests = {r["doc_id"]: r for r in repeats.repeat_digests(repeats.find_repeats(docs)).collect()}
    assert digests[1]["runs_sha256"] == sha256(b"0,15,3\n").hexdigest() and digests[1]["exponent_milli"] == 5000
    assert digests[2]["runs_sha256"] == digests[2]["collapsed_sha256"] == sha256(b"").hexdigest()
    assert digests[2]["start"] is None and digests[2]["exponent_milli"] is None
    assert repeats.find_repeats(docs.limit(0)).collect() == []


# ------------------------------------------------------------- conversations

def brute_trie(turns, ids=()):
    """Nodes and endings from dictionaries of whole beginnings; ``turns`` are (conv, role, text) in order."""
    said = {i: [] for i in ids}
    for conv, role, text in turns:
        said.setdefault(conv, []).append((role or "", text or ""))
    members, children, totals, nodes = defaultdict(list), defaultdict(list), {}, {}
    for conv, whole in said.items():
        for depth in range(len(whole) + 1):
            members[tuple(whole[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        totals[path] = (sum(totals[c][0] for c in children[path]) or 1, own + sum(totals[c][1] for c in children[path]))
        nodes[min(members[path]), len(path)] = (
            min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]), *totals[path])
    return nodes, {conv: (min(members[tuple(whole)]), len(whole)) for conv, whole in said.items()}


def turn_table(spark, turns):
    """Turns numbered as they come, with further columns whose names occur inside the computation."""
    rows = [(conv, i, role, text, 0, "x") for i, (conv, role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, conv string")


@pytest.mark.parametrize("crowd", [1, 7, 1 << 16])
def test_prefix_trie_equals_brute_force(spark, crowd):
    """Made-up chats of few different turns, a third of them equal, one very long."""
    draw = random.Random(crowd)
    turns = [(conv, role, text) for conv in range(200) for role, text in (
        [("user", "hi"), ("bot", "hello")] if conv % 3 == 0 else
        [(draw.choice(["user", None]), draw.choice(["é", "b", "", None])) for _ in range(draw.randint(1, 9))])]
    turns += [(777, "user", str(i % 7)) for i in range(3_000)] + [(778, "user", str(i % 7)) for i in range(2_000)]
    ids = spark.createDataFrame([(900,), (901,), (5,), (None,)], "conv_id long")
    trie = conversations.prefix_trie(turn_table(spark, turns + [(None, "user", "lost")]), ids, crowd=crowd)
    nodes, endings = brute_trie(turns, (900, 901, 5))
    assert {(r["conv"], r["depth"]): tuple(r)[2:] for r in trie.nodes.collect()} == nodes
    assert {r["conv"]: (r["node"], r["depth"]) for r in trie.endings.collect()} == endings
    ends = defaultdict(list)
    for conv, node in endings.items():
        ends[node].append(conv)
    digests = {(r["node"], r["depth"]): r["digest"] for r in conversations.ending_digests(trie.endings).collect()}
    assert digests == {node: sha256(",".join(map(str, sorted(some))).encode()).hexdigest() for node, some in ends.items()}


def test_trie_without_turns_or_conversations(spark):
    none = turn_table(spark, [(1, "user", "a")]).limit(0)
    assert conversations.prefix_trie(none).nodes.collect() == []
    only = conversations.prefix_trie(none, spark.createDataFrame([(4,)], "conv_id long"))
    assert [tuple(r) for r in only.nodes.collect()] == [(4, 0, None, 1, 0, 1, 0)]


def test_ids_of_one_node_are_hashed_in_order_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "ID_BITS", 2)
    endings = spark.range(-9, 40).selectExpr("id AS conv", "0L AS node", "1L AS depth")
    expected = sha256(",".join(map(str, range(-9, 40))).encode()).hexdigest()
    assert [r["digest"] for r in conversations.ending_digests(endings).collect()] == [expected]


def test_queue_gives_items_in_order_after_spilling():
    draw, queue, expected = random.Random(1), conversations.SpillingQueue(50), []
    for _ in range(3_000):
        if expected and draw.random() < 0.3:
            assert queue.smallest() == min(expected)
            expected.remove(item := queue.pop())
            assert not expected or item <= min(expected)
        else:
            expected.append((draw.randrange(100), draw.randrange(5)))
            queue.push(expected[-1])
    assert [queue.pop() for _ in range(len(expected))] == sorted(expected) and queue.smallest() is None
