"""The word language model: plain counts, probabilities that add up, and held-out texts, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dimforge.llm.language_model import seat, score_texts

SCHEMA = "doc_id bigint, text string, chunk int, bucket string"
ODD = [None, "", " \n\t", "One", "é ☃", "the " * 30_000, "A b A b", "A b A b"]


def made_up(n, seed):
    """Texts in which the ending of a word says much about the next one."""
    rng = random.Random(seed)
    nouns, verbs = [f"n{k}us" for k in range(60)], [f"v{k}at" for k in range(60)]
    return [" ".join(w for _ in range(rng.randrange(5, 60)) for w in (rng.choice(nouns), rng.choice(verbs))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], SCHEMA)


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_counts_and_base_scores_equal_plain_ones(spark):
    texts = made_up(60, 1) + ODD
    got = {r.doc_id: r for r in score_texts(frame(spark, texts), F.col("doc_id") % 3 > 0).collect()}
    counts = Counter(w for k, t in enumerate(texts) if k % 3 for w in words(t))
    total = sum(counts.values())
    assert got.keys() == set(range(len(texts)))
    for k, text in enumerate(texts):
        own, r = words(text), got[k]
        assert (r.learn, r.n_tokens, r.n_known, r.train_tokens) == (k % 3 > 0, len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_next_words_depend_on_the_ending_before(spark):
    learned = made_up(80, 2)
    known = sorted({w for t in learned for w in t.split()})
    tests = [f"n1us {w}" for w in known]
    rows = {r.doc_id: r.score for r in score_texts(frame(spark, learned + tests), F.col("doc_id") < len(learned)).collect()}
    # Both kinds of text end alike, but for the ending before the end.
    verbs, nouns = ([rows[len(learned) + k] for k, w in enumerate(known) if w.endswith(e)] for e in ("at", "us"))
    assert np.median(verbs) > np.median(nouns) + 1


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    rows = score_texts(frame(spark, made_up(300, 3)), F.col("doc_id") % 4 > 0).where("not learn").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert rows[0] / rows[2] > rows[1] / rows[2] + 0.2  # nearly log10(2) for knowing nouns from verbs


def test_empty_table_and_no_training_texts(spark):
    assert score_texts(frame(spark, []), F.lit(True)).count() == 0
    rows = score_texts(frame(spark, ["a b", None]), F.lit(False)).collect()
    assert [(r.n_known, r.score, r.base_score) for r in rows] == [(0, 0.0, 0.0)] * 2


def test_tables_follow_the_restaurant_process():
    def one_by_one(customers, weight, discount, random):
        tables, seated = 1, 1
        while seated < customers:
            tables += random.random() < weight / (weight + seated - discount * tables)
            seated += 1
        return tables

    rng = np.random.default_rng(4)
    fast = seat(np.full(20_000, 30), np.full(20_000, 1.5), 0.6, rng)
    slow = [one_by_one(30, 1.5, 0.6, rng) for _ in range(20_000)]
    assert abs(fast.mean() - np.mean(slow)) < 0.1 and abs(fast.std() - np.std(slow)) < 0.1
    assert seat(np.array([0, 1, 2]), np.ones(3), 0.5, rng)[:2].tolist() == [0, 1]
