"""Scoring documents for abusive language.

A lexicon is learnt from labelled documents: words, and stems that begin many
words, which occur in toxic documents far more often than in others. Words of a
text are looked up with room for a misspelling. Each word found counts by its
weight and its context: less within quotation marks or after a verb of saying,
as in a report about abuse, and more when others stand near it. A logistic
regression on these sums turns them into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.llm.lexicon import FuzzyLexicon
from usagemart.llm.text import hashed_sample, text_of, words

_EDGES = ".,;:!?()[]{}\"'“”„«»‘’*_~-|"
_QUOTES = "\"“”„«»"
#: Words that introduce what somebody else said.
_SAYING = frozenset("said says say wrote writes called calls quoted quote word term dit écrit sagte schrieb dijo escribió".split())
_NEAR = 8
_SHORTEST_STEM, _LONGEST_STEM = 4, 12
_KEPT_WORDS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    entries: tuple[str, ...]
    weights: tuple[float, ...]
    coefficients: tuple[float, ...]


def _entries(counts: dict[str, tuple[int, int]], toxic: int, clean: int, least_evidence: float = 20.0) -> dict[str, float]:
    """Lexicon entries with their weights, from the numbers of toxic and clean documents that have each beginning."""
    def weight(t: int, c: int) -> float:
        return math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))

    def evidence(t: int, c: int) -> float:
        """The log-likelihood ratio against toxic and clean documents having it alike."""
        share = toxic / max(1, toxic + clean)
        return 2 * sum(n * math.log(n / ((t + c) * p)) for n, p in ((t, share), (c, 1 - share)) if n and p)

    longer: dict[str, list[str]] = {}
    for stem in counts:
        longer.setdefault(stem[:-1], []).append(stem)
    chosen: dict[str, float] = {}
    for stem in sorted(counts, key=lambda s: (len(s), s)):
        t, c = counts[stem]
        if weight(t, c) < 2.5 or evidence(t, c) < least_evidence or any(stem[:k] in chosen for k in range(1, len(stem))):
            continue
        while same := [s for s in longer.get(stem, ()) if counts[s][0] >= 0.9 * counts[stem][0]]:
            stem = same[0]  # nearly all words that begin so go on so
        chosen[stem] = weight(*counts[stem])
    return chosen


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = 4000) -> ToxicityModel:
    """Learn from the texts of ``docs`` and the ``toxic`` mark (1 or another value) that ``labels`` gives by ``doc_id``.

    At most ``sample_docs`` documents of each kind are used, chosen by a hash
    of ``doc_id``; in the regression they stand for all labelled documents of
    their kind, so scores keep to the true share of toxic ones. Without toxic
    documents the lexicon is empty. Rows that repeat a ``doc_id`` count as often
    as they occur.
    """
    marked = docs.select("doc_id").join(labels.where("toxic is not null").select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic")), "doc_id")
    chosen = hashed_sample(marked, "toxic", sample_docs).select("doc_id", "toxic")
    # At most 2 * sample_docs ids, so texts are picked where they lie.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
    totals = {bool(r.toxic): r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    if not toxic:
        return ToxicityModel((), (), (-3.0, 0.0, 0.0))
    of_doc = F.array_distinct(F.transform(words(F.lower(text_of())), lambda w: F.btrim(w, F.lit(_EDGES))))
    by_word = (sample.select("toxic", F.explode(of_doc).alias("word")).where(F.length("word") >= _SHORTEST_STEM)
                     .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") != 1).alias("c")))
    whole = F.concat("word", F.lit("$"))
    stems = F.transform(F.sequence(F.lit(_SHORTEST_STEM), F.least(F.length(whole), F.lit(_LONGEST_STEM))),
                        lambda n: F.substring(whole, F.lit(1), n))
    by_stem = (by_word.select(F.explode(F.array_distinct(F.array_append(stems, whole))).alias("stem"), "t", "c")
                      .groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
                      .where((F.col("t") >= 3) & (F.col("t") * clean > 5 * F.col("c") * toxic)))
    # The sample's size bounds how many stems three of its toxic documents can share.
    entries = _entries({r.stem: (r.t, r.c) for r in by_stem.toLocalIterator()}, toxic, clean)
    bare = ToxicityModel(tuple(entries), tuple(entries.values()), (0.0, 0.0, 0.0))
    seen = _evidence(sample, bare).join(sample.select("doc_id", "toxic"), "doc_id").select("exact", "fuzzy", "toxic").collect()
    x = np.array([[1.0, r.exact, r.fuzzy] for r in seen])
    labelled = {bool(r.toxic): r["count"] for r in marked.groupBy("toxic").count().collect()}
    stands_for = np.array([labelled[bool(r.toxic)] / totals[bool(r.toxic)] for r in seen])
    return ToxicityModel(bare.entries, bare.weights, tuple(_logistic(x, np.array([float(r.toxic == 1) for r in seen]), stands_for)))


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 0.05) -> list[float]:
    """Coefficients of a logistic regression on weighted rows, by Newton's method."""
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weights * (y - p)) - penalty @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


class Reader:
    """Sums what a text has of the lexicon."""

    def __init__(self, model: ToxicityModel):
        self.lexicon = FuzzyLexicon(model.entries)
        weights = dict(zip(model.entries, model.weights))
        self.weights = [weights[e] for e in self.lexicon.entries]
        self.kept: dict[str, tuple[int, int] | bool] = {}

    def read(self, text: str | None) -> tuple[float, float]:
        """Evidence from words spelt as in the lexicon, and from misspelt ones."""
        tokens = (text or "").lower().split()
        found = list(map(self.kept.get, tokens))
        if None in found:
            if len(self.kept) > _KEPT_WORDS:
                self.kept.clear()
            for i, known in enumerate(found):
                if known is None:
                    found[i] = self.lexicon.look_up(tokens[i].strip(_EDGES)) or False
                    self.kept[tokens[i]] = found[i]
        if not any(found):
            return 0.0, 0.0
        places = [i for i, hit in enumerate(found) if hit]
        sums = [0.0, 0.0]
        for k, i in enumerate(places):
            edits, entry = found[i]
            near = sum(1 for j in (k - 1, k + 1) if 0 <= j < len(places) and abs(places[j] - i) <= _NEAR)
            sums[edits > 0] += self.weights[entry] * (1 + 0.25 * near) * (0.2 if self._reported(tokens, i) else 1.0)
        return math.log1p(sums[0]), math.log1p(sums[1])

    @staticmethod
    def _reported(tokens: list[str], i: int) -> bool:
        """Whether the word stands in quotation marks, or soon after a verb of saying."""
        before, after = tokens[max(0, i - _NEAR):i + 1], tokens[i:i + _NEAR + 1]
        opened = any(t[0] in _QUOTES for t in before) and any(t.rstrip(".,;:!?")[-1:] in _QUOTES for t in after if t)
        return opened or not _SAYING.isdisjoint(t.strip(_EDGES) for t in before[-4:-1])


@lru_cache(maxsize=2)
def _reader(model: ToxicityModel) -> Reader:
    return Reader(model)


def _evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(model)
        for batch in batches:
            sums = np.array([reader.read(t.as_py()) for t in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                                             names=["doc_id", "exact", "fuzzy"])

    return docs.select("doc_id", "text").mapInArrow(of_batch, "doc_id bigint, exact double, fuzzy double")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on), one row per row of ``docs``.

    A null or empty text has no abusive words and gets the lowest score.
    """
    base, exact, fuzzy = model.coefficients
    found = _evidence(docs, model)
    value = 1 / (1 + F.exp(-(F.lit(base) + exact * F.col("exact") + fuzzy * F.col("fuzzy"))))
    return found.select("doc_id", value.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
