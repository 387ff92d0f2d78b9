"""Toxicity scores from a classifier learned from confirmed toxic documents and unlabelled text.

Only positive labels are trusted: everything else is unlabelled and may be toxic too. The
risk of calling unlabelled text clean is corrected by the share of toxic text in it (the
class prior) and never taken below zero, which keeps the model from memorising the
positives. The model is a logistic regression on the presence of words.

Defined cases: NULL and empty texts hold no words and score the intercept; rows with NULL
labels are unlabelled text; without any confirmed toxic document every score is 0; extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.labelled import bounded_sample, held_out
from dimforge.llm.textbytes import WordHasher, document_groups, id_and_text

# Words are hashed into this many slots.
SLOTS = 1 << 18
# The model learns from at most this many confirmed and this many unlabelled documents.
MOST_CONFIRMED = 4_000
MOST_UNLABELLED = 12_000
# Slots kept for learning: those whose presence differs most between the two samples.
KEPT_SLOTS = 512
# Punctuation is not part of a word here.
BREAKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass
class WordModel:
    """Weight of every slot and the intercept of the log-odds."""

    weights: np.ndarray
    intercept: float


def learn_nonnegative(confirmed: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1_500, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the non-negative positive-unlabelled logistic risk.

    The risk is ``prior * loss(confirmed as toxic)`` plus the clean part
    ``loss(unlabelled as clean) - prior * loss(confirmed as clean)``, which estimates the loss
    on clean text and can't be negative. Where a batch takes it below zero, the step goes
    against that part alone.
    """
    rng = np.random.default_rng(7)
    width = confirmed.shape[1]
    w, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    w[-1] = np.log(prior / (1 - prior))
    total = np.zeros(width + 1)
    for step in range(1, steps + 1):
        p = np.c_[confirmed[rng.integers(0, len(confirmed), 256)], np.ones(256, np.float32)]
        u = np.c_[unlabelled[rng.integers(0, len(unlabelled), 1024)], np.ones(1024, np.float32)]
        fp, fu = (p @ w.astype(np.float32)).astype(float), (u @ w.astype(np.float32)).astype(float)
        sp, su = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        clean = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        clean_slope = su.astype(np.float32) @ u / len(u) - prior * (sp.astype(np.float32) @ p) / len(p)
        slope = prior * ((sp - 1).astype(np.float32) @ p) / len(p) + clean_slope if clean >= 0 else -clean_slope
        slope[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        if step > steps // 2:
            total += w
    w = total / (steps - steps // 2)  # the mean of the later steps varies less than the last
    return w[:-1], float(w[-1])


def word_slots(docs: DataFrame) -> DataFrame:
    """``(confirmed, slots)``: the distinct hashed words of each text, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BREAKS)
        for batch in batches:
            out = []
            for _, data, offsets in document_groups(batch):
                words, first = hasher.words(data, offsets)
                slots = (words % np.uint64(SLOTS)).astype(np.int32)
                out += [np.unique(slots[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["confirmed", "slots"])

    return docs.select("confirmed", "text").mapInArrow(run, "confirmed boolean, slots binary")


def learn_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, cut: float = 0.3) -> WordModel:
    """Learn from the labels outside the held-out fold; texts scoring ``cut`` or more count as toxic."""
    marked = labels.select("doc_id", "toxic").where(~held_out(folds, fold)).where("toxic IS NOT NULL")
    stats = marked.agg(F.count(F.lit(1)), F.sum(F.expr("int(toxic = 1)"))).first()
    if not stats[1]:
        return WordModel(np.zeros(SLOTS), -np.inf)
    prior = min(max(stats[1] / stats[0], 0.001), 0.9)
    texts = id_and_text(docs).where(~held_out(folds, fold))
    confirmed = bounded_sample(marked.where("toxic = 1"), MOST_CONFIRMED)
    unlabelled = bounded_sample(marked, MOST_UNLABELLED)  # their labels are not looked at
    chosen = confirmed.select("doc_id", F.lit(True).alias("confirmed")).union(unlabelled.select("doc_id", F.lit(False)))
    rows = word_slots(texts.join(F.broadcast(chosen), "doc_id")).collect()  # bounded by the two sample sizes
    sets = {flag: [np.frombuffer(r.slots, np.int32) for r in rows if r.confirmed == flag] for flag in (True, False)}
    if not sets[True]:
        return WordModel(np.zeros(SLOTS), -np.inf)

    share = {k: np.bincount(np.concatenate(v), minlength=SLOTS) / len(v) for k, v in sets.items()}
    spread = np.sqrt((share[False] + 1 / len(sets[False])) * (1 / len(sets[True]) + 1 / len(sets[False])))
    kept = np.argsort(-np.abs(share[True] - share[False]) / spread, kind="stable")[:KEPT_SLOTS]
    column = np.full(SLOTS, -1)
    column[kept] = np.arange(len(kept))

    def table(of: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(of), len(kept)), np.float32)
        for row, slots in zip(out, of):
            found = column[slots]
            row[found[found >= 0]] = 1
        return out

    weights, unlabelled = np.zeros(SLOTS), table(sets[False])
    weights[kept], intercept = learn_nonnegative(table(sets[True]), unlabelled, prior)
    # Non-negative risks leave the odds timid. The class prior also says how much of the unlabelled
    # text is toxic, so the odds are shifted until that share of it, less a margin, reaches the cut.
    odds = unlabelled @ weights[kept]
    return WordModel(weights, float(np.log(cut / (1 - cut)) - np.quantile(odds, 1 - 0.95 * prior)) if len(odds) >= 20 else intercept)


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """``(doc_id, score)``: the chance that a text is toxic, from all of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, weights, intercept = WordHasher(BREAKS), model.weights, model.intercept
        for batch in batches:
            scores = []
            for _, data, offsets in document_groups(batch):
                words, first = hasher.words(data, offsets)
                slots = (words % np.uint64(SLOTS)).astype(np.int64)
                weighty = np.nonzero(weights[slots])[0]
                doc = np.searchsorted(first, weighty, side="right") - 1
                once = np.unique(doc * SLOTS + slots[weighty])
                scores.append(intercept + np.bincount(once // SLOTS, weights[once % SLOTS], minlength=len(offsets) - 1))
            odds = np.clip(np.concatenate(scores) if scores else np.zeros(0), -700, 700)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, score double")
