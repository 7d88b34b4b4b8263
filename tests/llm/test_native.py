"""Operators written in DataFrame functions, each against a plain Python version."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from usagemart.llm import exact_dedup, licenses, line_dedup, mixing, quality

BLANK = re.compile(r"[\x20\x09-\x0D]+")


def word_list(text):
    return [w for w in BLANK.split(text or "") if w]


def test_quality_counts(documents, odd_texts):
    for row in quality.judge(documents(odd_texts)).collect():
        text = odd_texts[row.doc_id] or ""
        words = word_list(text)
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if word_list(x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.kept and row.base_failed)


def test_quality_drops_a_bad_host_and_spares_a_small_one(documents):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "short" if i % 10 else good, "en", "bad.example", 0) for i in range(200)]
    rows += [(1000 + i, good, "en", f"good{i % 20}.example", 0) for i in range(400)]
    rows += [(2000, "short", "en", "small.example", 0), (2001, good, "en", "small.example", 0), (2002, good, None, None, 0)]
    kept = {r.doc_id for r in quality.judge(documents(rows)).where("kept").collect()}
    assert kept == {*range(1000, 1400), 2001, 2002}


def test_quality_prior_leaves_chance_out(documents):
    rng = random.Random(11)
    good = " ".join(f"w{i}" for i in range(60))
    sizes = {**{f"one{i}.example": 1 for i in range(600)}, **{f"three{i}.example": 3 for i in range(60)}, "big.example": 150}
    failures = {h: sum(rng.random() < (0.9 if h == "big.example" else 0.3) for _ in range(n)) for h, n in sizes.items()}
    rows = [(h, k < failures[h]) for h, n in sizes.items() for k in range(n)]
    table = [(i, "short" if bad else good, None, h, 0) for i, (h, bad) in enumerate(rows)]
    weight = {h: v / (v + 10) for h, v in sizes.items()}
    total = sum(weight.values())
    mean = sum(w * failures[h] / sizes[h] for h, w in weight.items()) / total
    apart = sum(w * (failures[h] / sizes[h] - mean) ** 2 for h, w in weight.items()) / (mean * (1 - mean))
    chance = sum(w * (1 - w / total) / sizes[h] for h, w in weight.items())
    strength = (sum(w * (1 - w / total) for w in weight.values()) - chance) / (apart - chance) - 1
    assert strength > 1
    got = {r.host: r.host_rate for r in quality.judge(documents(table)).select("host", "host_rate").distinct().collect()}
    assert got == pytest.approx({h: (failures[h] + mean * strength) / (v + strength) for h, v in sizes.items()})
    assert got["big.example"] > 0.5 > max(rate for h, rate in got.items() if h.startswith("one"))


def test_quality_of_no_documents(documents):
    assert quality.judge(documents([])).count() == 0


def test_exact_copies(documents, odd_texts):
    texts = [*odd_texts, "o ne", "on e ", *["common"] * 300, " common "]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[BLANK.sub("", t or "")].append((-len(t or ""), i))
    rows = exact_dedup.find_copies(documents(texts), fan_in=3).collect()
    assert len(rows) == len(texts)
    for r in rows:
        bare = BLANK.sub("", texts[r.doc_id] or "")
        assert r.keep_id == min(groups[bare])[1] and r.group_size == len(groups[bare])
        assert r.kept == (r.keep_id == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(bare.encode()).hexdigest()


def test_exact_copies_of_a_repeated_row_leave_one(documents):
    rows = exact_dedup.find_copies(documents([(7, "same", None, None, None)] * 3)).collect()
    assert sorted(r.kept for r in rows) == [False, False, True]


def _targets(sizes, most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    left, capped = sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in capped]
        level = left / max(1, sum(weight[s] for s in open_))
        over = [s for s in open_ if weight[s] * level > most * sizes[s]]
        if not over:
            return {s: capped.get(s, weight[s] * level) for s in order}
        for s in over:
            capped[s] = most * sizes[s]
            left -= capped[s]


def test_mix_meets_its_targets(documents):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), None, rng.choice(["a", "a", "a", "é", "z", None, "tiny"] if i % 40 else ["rare"]), 0)
            for i in range(3000)] + [(9000, None, None, "empty", 0), (9001, "", None, "a", 0)]
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(word_list(text))
    want, taken = _targets(sizes), Counter()
    got = mixing.mix(documents(rows)).selectExpr("doc.source", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
    for source, target in want.items():
        assert abs(taken[source] - target) <= 40
    again = mixing.mixed_documents(documents(rows).repartition(5))
    assert again.columns == documents([]).columns
    assert again.count() == sum(r.copies for r in got)


def test_mix_of_no_documents(documents):
    assert mixing.mix(documents([])).count() == 0


def _cut(texts, least=50):
    """Deletes every run of lines with enough words that equals an earlier run."""
    lines = {(d, i): x for d, t in enumerate(texts) for i, x in enumerate((t or "").split("\n")) if word_list(x)}
    by_doc = {d: [i for (e, i) in lines if e == d] for d in range(len(texts))}
    cut = set()
    for d in by_doc:
        for e in range(d + 1):
            a, b = by_doc[d], by_doc[e]
            for shift in range(-len(b), len(a)):
                if e == d and shift <= 0:
                    continue
                run = []
                for k in range(len(a) + 1):
                    if k < len(a) and 0 <= k - shift < len(b) and lines[d, a[k]] == lines[e, b[k - shift]]:
                        run.append(a[k])
                        continue
                    if run and sum(len(word_list(lines[d, i])) for i in run) >= least:
                        cut.update((d, i) for i in range(run[0], run[-1] + 1))
                    run = []
    return [t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in cut) for d, t in enumerate(texts)]


def test_repeated_passages_go_and_the_first_stays(documents, odd_texts):
    rng = random.Random(5)
    pool = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.choice([1, 4, 12, 30, 60]))) for _ in range(60)]
    texts = [*odd_texts]
    for _ in range(60):
        at = rng.randint(0, 50)
        texts.append("\n".join([rng.choice(pool), "", *pool[at:at + rng.randint(1, 9)], rng.choice(pool)]))
    got = {r.doc_id: r.clean_text for r in line_dedup.cut_repeated_lines(documents(texts)).selectExpr("doc.doc_id", "clean_text").collect()}
    want = _cut(texts)
    assert [got[i] for i in range(len(texts))] == want
    # Texts of several blocks, of at least a window each.
    joined = ["\n \n".join(t or "" for t in texts[i::4]) for i in range(4)]
    got = {r.doc_id: r.clean_text for r in line_dedup.cut_repeated_lines(documents(joined), block_lines=1).selectExpr("doc.doc_id", "clean_text").collect()}
    assert [got[i] for i in range(4)] == _cut(joined)


def test_blocks_of_lines_overlap_by_a_window(documents):
    text = "\n".join(["", "a b", " \r", *[f"{i} c" for i in range(25)], "", "last", " ", ""])
    rows = line_dedup._places(documents([text, None, " \n"]), 4, 10).collect()
    numbers = [i for i, x in enumerate(text.split("\n")) if word_list(x)]
    rows.sort(key=lambda r: r.places[r.skip].line)
    assert [p.line for r in rows for p in r.places[r.skip:r.skip + r.own]] == numbers
    assert [(r.skip, r.own, len(r.places)) for r in rows] == [(0, 10, 14), (4, 10, 18), (4, 7, 11)]


def test_line_dedup_of_no_documents(documents):
    assert line_dedup.cut_repeated_lines(documents([])).count() == 0


def test_license_notices(documents, odd_texts):
    texts = ["intro\nReleased under the MIT License.\nmore", "LICENSED under the apache license version 2.0",
             "Released under the MIT License, see file", "We discuss the MIT entrance exam.", *odd_texts]
    got = {r.doc_id: (r.licenses, r.best_dice) for r in licenses.find_notices(documents(texts)).collect()}
    assert got[0] == (["MIT"], 1.0) and got[1] == (["Apache-2.0"], 1.0)
    assert got[2][0] == ["MIT"] or got[2][1] == 0
    assert all(got[i] == ([], 0.0) for i in range(3, len(texts)))


def test_license_notices_that_share_their_line(documents):
    # Made-up sentences around notices.
    texts = ["Copyright 2024 Foo Inc. All rights reserved.", "This package is released under the MIT License. See LICENSE for details.",
             "This project is licensed under CC BY 4.0 unless noted otherwise.",
             "Foo is released under the\nMIT License. Copyright Foo, all rights reserved, since 2024.\nThe end.",
             "She kept all rights of way. They reserved a table under the old licence."]
    got = {r.doc_id: r for r in licenses.find_notices(documents(texts)).collect()}
    assert [got[i].licenses for i in range(5)] == [["All-rights-reserved"], ["MIT"], ["CC-BY-4.0"], ["All-rights-reserved", "MIT"], []]
    assert [n.passage for n in got[3].notices] == ["released under the\nMIT License.", "all rights reserved,"]
    assert all(got[i].best_dice == 1 for i in range(4))


def test_license_names_tell_like_notices_apart(documents):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by\n"
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n\n")
    source = "* Redistributions of source code must retain the above copyright notice, this\n  list of conditions and the following disclaimer.\n\n"
    binary = ("* Redistributions in binary form must reproduce the above copyright notice,\n  this list of conditions and the following disclaimer "
              "in the documentation\n  and/or other materials provided with the distribution.\n\n")
    names = ("* Neither the name of Foo nor the names of its\n  contributors may be used to endorse or promote products derived from\n"
             "  this software without specific prior written permission.\n")
    want = [(gnu.format("program", "General", "2"), "GPL-2.0"), (gnu.format("program", "General", "3"), "GPL-3.0"),
            (gnu.format("library", "Lesser General", "2.1"), "LGPL-2.1"), (gnu.format("library", "Lesser General", "3"), "LGPL-3.0"),
            (gnu.format("program", "Affero General", "3"), "AGPL-3.0"), ("Foo is licensed under the GNU General Public License.", "GPL"),
            (bsd, "BSD"), (bsd + source + binary, "BSD-2-Clause"), (bsd + source + binary + names, "BSD-3-Clause"),
            ("Our pictures are licensed under CC BY-NC-SA 3.0, our code is not.", "CC-BY-NC-SA-3.0")]
    want += [(f"Some words before. {notice} Some words after.", name) for name, notices in licenses.TEMPLATES.items() for notice in notices]
    got = {r.doc_id: r.licenses for r in licenses.find_notices(documents([text for text, _ in want])).collect()}
    assert [(text, got[i]) for i, (text, _) in enumerate(want)] == [(text, [name]) for text, name in want]


def test_license_dice_is_that_of_the_whole_pair_sets(documents):
    notice, passage = "a b c d e f g h", "a b c d e f g x"
    pairs = lambda s: set(zip(s.split(), s.split()[1:]))
    want = 2 * len(pairs(notice) & pairs(passage)) / (len(pairs(notice)) + len(pairs(passage)))
    row = licenses.find_notices(documents([passage]), least=0.8, templates={"T": [notice]}).first()
    assert row.best_dice == pytest.approx(want) and row.licenses == ["T"]
