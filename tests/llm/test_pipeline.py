"""The stages in a row, on a small corpus of made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, documents):
    rng = random.Random(12)
    words = {"en": "the and of to in that with from house river garden morning".split(),
             "de": "der die und das mit von haus fluss garten morgen nicht auch".split()}
    def text(lang, n):
        return " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "n", "e"]) for _ in range(n))
    passage = text("en", 70)
    rows = [(i, text(lang := ("en", "de")[i % 2], 150) + (f"\n{passage}" if i % 7 == 0 else ""), lang, f"s{i % 4}", 0) for i in range(120)]
    rows += [(200 + i, rows[5][1], "de", "s1", 0) for i in range(30)] + [(300, None, "en", "s0", 0), (301, "12 34", None, None, 0)]
    docs = documents(rows)
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        docs_next = stage(spark, docs, "").checkpoint()
        if name != "packing":
            assert docs_next.columns == docs.columns
        docs = docs_next
        seen.append(docs.select("doc_id", *(["text"] if "text" in docs.columns else [])).collect())
    languages, lines, near, mixed, packed = seen
    assert {r.doc_id for r in languages} == {*range(120), *range(200, 230)}
    assert [r.doc_id for r in lines if passage in r.text] == [0] and len(lines) == 150
    assert {*range(120)} <= {r.doc_id for r in near} and len(near) == 121  # one of the emptied copies stays
    assert {r.doc_id for r in packed} == {r.doc_id for r in mixed} <= {r.doc_id for r in near}
