"""Near copies by shingle sets, against all pairs compared one by one. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from usagemart.llm.minhash import find_near_copies, links_within, shingle_set, sketch


def components(texts, percent=85):
    """(n_shingles, smallest linked id) of each text, from all pairs."""
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, up = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((up[i], up[j]))
                up = [low if u == high else u for u in up]
    return [(len(s), u) for s, u in zip(sets, up)]


def near_copies(rng, text, share):
    words = text.split()
    for i in rng.sample(range(len(words)), int(share * len(words))):
        words[i] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark, documents, odd_texts):
    rng = random.Random(5)
    prose = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(rng.randint(30, 300))) for _ in range(12)]
    texts = [*odd_texts, *prose]
    for text in prose:
        texts += [near_copies(rng, text, share) for share in (0, 0.005, 0.01, 0.02, 0.03, 0.05)] + [text.upper()]
    texts += ["one two three four", "ONE  two\tthree four", "one two three four five"]
    want = [(i, n, u, i == u) for i, (n, u) in enumerate(components(texts))]
    for limits in ({}, {"block_docs": 2}, {"block_shingles": 300}):  # small blocks: buckets are cut into several
        assert sorted(map(tuple, find_near_copies(documents(texts), **limits).collect())) == want
    assert len({u for _, _, u, _ in want}) < len(texts) - 30


def test_no_documents(spark, documents):
    assert find_near_copies(documents([None])).collect() == [(0, 0, 0, True)]
    assert find_near_copies(documents([None]).where("false")).collect() == []


def test_sketches_are_full_and_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(3)
    for size in (1, 2, 50, 5000):
        assert sketch(rng.integers(0, 2 ** 63, size).astype("u8"), 125).all()
    agree = []
    for _ in range(200):
        x = rng.integers(0, 2 ** 63, 150).astype("u8")
        agree.append((sketch(x[:120], 125) == sketch(x[30:], 125)).mean())
    assert abs(np.mean(agree) - 90 / 150) < 0.01
    assert np.std(agree) < 1.3 * (0.6 * 0.4 / 125) ** 0.5


def test_links_connect_what_any_link_connects():
    sets = [shingle_set(" ".join(f"w{i}" for i in range(start, start + 100))) for start in (0, 3, 6, 9, 500, 503)]
    joined = links_within(list("abcdef"), sets, 85)
    groups = {x: {x} for x in "abcdef"}
    for a, b in joined:
        assert {a, b} != {"a", "d"}  # 87 of 105 shingles in common
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    assert set(map("".join, map(sorted, groups.values()))) == {"abcd", "ef"} and len(joined) == 4
