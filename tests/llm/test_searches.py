"""Vector search, ranked document search and periodic runs against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tidemart.llm import periodic_runs, ranked_search, vector_search
from tidemart.llm.tables import stored


def nearest_plainly(queries, vectors, k):
    usable = lambda v: v and None not in v and np.isfinite(v).all()
    whole = lambda v: [math.floor(256 * x) for x in v]
    out = []
    for q, v in queries:
        if usable(v):
            scored = sorted((-sum(a * b for a, b in zip(whole(v), whole(w))), i) for i, w, *_ in vectors if i != q and usable(w) and len(w) == len(v))
            out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scored[:k])]
    return sorted(out)


def test_nearest_vectors_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=24).tolist() for _ in range(500)] + [[1.0, -0.5]] * 9 + [[0.0] * 24] * 3
    vectors += [vectors[7]] * 20 + [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1e3] * 24]
    rows = [(k, v, "x") for k, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    queries = df.where("vec_id % 7 = 0 or vec_id > 495")
    got = sorted(map(tuple, vector_search.nearest(queries, df).collect()))
    assert got == nearest_plainly([(k, v) for k, v, _ in rows if k % 7 == 0 or k > 495], rows, 5)
    assert vector_search.nearest(df.where("false"), df).count() == vector_search.nearest(df, df.where("false")).count() == 0
    assert vector_search.nearest(df.where("vec_id = 0"), df.where("vec_id < 3")).count() == 2


def test_queries_sent_to_all_blocks_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 20)
    plans = []
    monkeypatch.setattr(vector_search, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df, name))
    df = spark.range(200).selectExpr("id AS vec_id", "array(id / 200D, 1 - id / 200D) AS embedding")
    assert vector_search.nearest(df.where("vec_id % 50 = 0"), df).count() == 20
    assert len(plans) == 4 and not [p for p in plans if "Broadcast" in p]


def ranked_plainly(docs, items, k):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))
    docs = [(i, terms(text)) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in docs:
            m = 50 + (50 * sum(c.values()) * n_docs) // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
            scored.append((-sum(weight(t) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in terms(text) if t in c), i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k]) if score]
    return out


def test_ranked_documents_match_scores_of_all_documents(spark, monkeypatch):
    for name, value in (("DOCS_PER_TREE", 64), ("FANOUT", 4), ("ITEMS_PER_NODE", 2), ("ITEMS_PER_TREE", 7)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(2)
    word = lambda: rng.choice("aé Ök The the 42 zoo".split()) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.6)) % 400}"
    docs = [(k, " ".join(word() for _ in range(rng.choice([0, 3, 40, 300])))) for k in range(400)]
    docs += [(k + 400, docs[k % 3][1]) for k in range(30)] + [(430, None), (431, " ,;"), (432, "w1 " * 30_000)]
    items = [(k, ", ".join(word() for _ in range(rng.choice([1, 5, 30])))) for k in range(20)] + [(20, None), (21, "!"), (22, "nowhere-to-be-found")]
    df = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, rank string")
    wanted = spark.createDataFrame([(*r, 1) for r in items + items[:3]], "item_id long, text string, doc_id int")
    expected = ranked_plainly(docs, items, 6)
    for block_chars in 4_000_000, 300:
        got = sorted(map(tuple, ranked_search.ranked(df, wanted, k=6, block_chars=block_chars).collect()))
        assert got == sorted(expected)
    for a, b in ((df.where("false"), wanted), (df, wanted.where("false")), (df.where("text is null"), wanted)):
        assert ranked_search.ranked(a, b).count() == 0


def runs_plainly(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_a_search_of_all_periods(spark):
    rng = random.Random(1)
    fibonacci, longer = ["a"], ["a", "b"]
    while len(longer) < 500:
        fibonacci, longer = longer, longer + fibonacci
    texts = [["a"] * 100, longer, [str(bin(k).count("1") % 2) for k in range(1024)], ["a"] * 23, ["a"] * 24, ["a", "b"] * 11 + ["a"]]
    for _ in range(150):
        text = []
        while len(text) < 200:
            some = [rng.choice("abcdefgh"[: rng.choice([2, 8])]) for _ in range(rng.randrange(1, 25))]
            text += (some * 9)[: int(len(some) * rng.uniform(1, 9))]
        texts.append(text)
    rows = [(k, "  ".join(text)) for k, text in enumerate(texts)] + [(900, None), (901, ""), (None, "x " * 30)]
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        found = runs_plainly(text)
        assert [tuple(r) for r in got[k]["runs"]] == found
        assert got[k]["collapsed"] == " ".join(w for i, w in enumerate(text) if not any(a + p <= i < a + n for a, n, p in found))
    assert (got[900]["runs"], got[900]["collapsed"], got[901]["runs"], got[None]["collapsed"]) == ([], "", [], "x")
