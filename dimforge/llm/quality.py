"""Text quality scores from a generalised additive model with pairwise interactions.

Each document is described by a few measures of its whole text. Every measure has a lookup
table of log-odds over its bins, and so have some pairs of measures; a score is the sum of
the looked-up values. The tables are learned by boosting very small trees on one measure at
a time, in turns, so that no measure takes the credit of another.

Defined cases: NULL and empty texts have all measures at 0 and get the score of that bin;
rows with NULL labels are not learned from; with labels of one kind only, every score is
their share; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.labelled import bounded_sample, held_out
from dimforge.llm.textbytes import WordHasher, document_groups, id_and_text

# The model learns from at most this many labelled documents.
MOST_LABELLED = 20_000
BINS = 32
PAIR_BINS = 8

MEASURES = [
    "length", "words", "word_length", "upper", "digit", "letter", "punctuation", "symbol", "exclaim", "bar",
    "line_length", "non_ascii", "repeated_lines", "distinct_words", "common_word",
]


def text_measures(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """One row of ``MEASURES`` for each document."""
    size = np.diff(offsets)
    is_of = np.zeros((256, 8), bool)
    for k, chars in enumerate([range(65, 91), range(48, 58), [*range(65, 91), *range(97, 123)], b".,;:'\"()?-", b"#$%&*+/<=>@[\\]^_`{}~", b"!", b"|", range(128, 256)]):
        is_of[list(chars), k] = True

    def per_document(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])

    upper, digit, letter, punctuation, symbol, exclaim, bar, non_ascii = (per_document(is_of[:, k][data]) for k in range(8))
    words, first = hasher.words(data, offsets)
    n_words = np.diff(first)
    ends = np.nonzero(data == 10)[0]
    lines = np.diff(np.searchsorted(ends, offsets)) + 1
    distinct, common, repeated = np.zeros(len(size)), np.zeros(len(size)), np.zeros(len(size))
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b > a:
            n = np.unique(words[a:b], return_counts=True)[1]
            distinct[i], common[i] = len(n) / (b - a), n.max() / (b - a)
        if lines[i] > 1:
            all_lines = data[offsets[i] : offsets[i + 1]].tobytes().split(b"\n")
            repeated[i] = 1 - len(set(all_lines)) / len(all_lines)
    part = np.maximum(size, 1)
    return np.c_[
        np.log1p(size), np.log1p(n_words), size / np.maximum(n_words, 1), upper / np.maximum(letter, 1), digit / part, letter / part, punctuation / part,
        symbol / part, exclaim / part, bar / part, np.log1p(size / lines), non_ascii / part, repeated, distinct, common,
    ]


@dataclass
class AdditiveModel:
    """Bin edges of every measure, its table of log-odds, and tables of pairs over coarser bins."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, j], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], side="right"), np.searchsorted(self.coarse[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -700, 700)))


def best_cut(slope: np.ndarray, weight: np.ndarray, least: float = 1.0) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins into two leaves."""
    s, w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = s**2 / (w + least) + (slope.sum() - s) ** 2 / (weight.sum() - w + least) - slope.sum() ** 2 / (weight.sum() + least)
    k = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[k]) if len(gain) else 0.0), k + 1


def small_tree(slope: np.ndarray, weight: np.ndarray, least: float = 1.0) -> np.ndarray:
    """Value of every bin under a tree of two levels of cuts."""
    out = np.zeros(len(slope))
    _, cut = best_cut(slope, weight, least)
    for a, b in ((0, cut), (cut, len(slope))):
        _, inner = best_cut(slope[a:b], weight[a:b], least)
        for c, d in ((a, a + inner), (a + inner, b)):
            if d > c:
                out[c:d] = slope[c:d].sum() / (weight[c:d].sum() + least)
    return out


def learn_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 6) -> AdditiveModel:
    """Boost the tables of all measures in turns, then those of the pairs that explain most of what is left."""
    share = min(max(y.mean(), 1e-4), 1 - 1e-4) if len(y) else 0.5
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model

    def edges(n: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(v, np.linspace(0, 1, n + 1)[1:-1])) for v in x.T]

    def placed(by: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, v, side="right") for e, v in zip(by, x.T)]

    model.edges, model.coarse = edges(BINS), edges(PAIR_BINS)
    bins, coarse = placed(model.edges), placed(model.coarse)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.intercept)
    for _ in range(rounds):
        for table, b in zip(model.tables, bins):
            p = 1 / (1 + np.exp(-total))
            step = rate * small_tree(np.bincount(b, y - p, len(table)), np.bincount(b, p * (1 - p), len(table)))
            table += step
            total += step[b]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        return cell, np.bincount(cell, y - p, shape[0] * shape[1]).reshape(shape), np.bincount(cell, p * (1 - p), shape[0] * shape[1]).reshape(shape)

    def gain(pair: tuple[int, int]) -> float:
        _, slope, weight = grid(*pair)
        return float((slope**2 / (weight + 1)).sum())

    for pair in sorted(combinations(range(x.shape[1]), 2), key=gain, reverse=True)[:n_pairs]:
        model.pairs[pair] = np.zeros((len(model.coarse[pair[0]]) + 1, len(model.coarse[pair[1]]) + 1))
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            cell, slope, weight = grid(*pair)
            _, cut = best_cut(slope.sum(1), weight.sum(1))
            step = np.zeros_like(table)
            for a, b in ((0, cut), (cut, len(table))):
                if b > a:
                    step[a:b] = rate * small_tree(slope[a:b].sum(0), weight[a:b].sum(0))
            table += step
            total += step.ravel()[cell]
    return model


def measured(docs: DataFrame, model: AdditiveModel | None = None) -> DataFrame:
    """``(doc_id, score)`` with a model, else ``(doc_id, measures)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, own = WordHasher(), model
        for batch in batches:
            for rows, data, offsets in document_groups(batch):
                x = text_measures(data, offsets, hasher)
                out = pa.array(own.score(x)) if own else pa.array(list(x), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], out], names=["doc_id", "score" if own else "measures"])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, " + ("score double" if model else "measures array<double>"))


def learn_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> AdditiveModel:
    """Learn from the labels outside the held-out fold."""
    marked = bounded_sample(labels.select("doc_id", "quality").where("quality IS NOT NULL").where(~held_out(folds, fold)), MOST_LABELLED)
    known = {r.doc_id: r.quality for r in marked.collect()}  # bounded by the sample size
    chosen = docs.join(F.broadcast(marked.select("doc_id")), "doc_id", "left_semi")
    rows = measured(chosen).collect()
    x = np.array([r.measures for r in rows]).reshape(-1, len(MEASURES))
    return learn_additive(x, np.array([float(known[r.doc_id]) for r in rows]))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``(doc_id, score)``: the chance that a text is of good quality, from its whole text."""
    return measured(docs, model)
