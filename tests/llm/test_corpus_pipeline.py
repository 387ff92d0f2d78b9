"""Every stage of the corpus pipeline on small tables: what goes, what stays, and odd rows. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = "A train leaves the town of Aberford at 9 with 120 passengers and reaches the coast after 3 hours of travel"


def words(n, seed, stock="river stone lamp cloud paper north salt glass seven quick table green"):
    rng = random.Random(seed)
    return " ".join(rng.choice(stock.split()) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled toxic and clean texts, near copies, a benchmark question, a credential and odd rows."""
    toxic = [f"{words(20, k)} you vile idiot scum {words(5, k + 1)}" for k in range(300)]
    clean = [words(60, 1000 + k) for k in range(600)]
    long = words(200, 5)
    special = [long, long + " tail", f"{words(30, 7)}. {QUESTION}.", f"{words(30, 8)} password=Zx81kfhw02mQ end", None, "", "é\n☃  x"]
    texts = toxic + clean + special
    path = tmp_path_factory.mktemp("corpus")
    rows = [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, int(k < len(toxic))) for k in range(len(toxic) + len(clean)) if k % 3]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), len(toxic), len(toxic) + len(clean)


def test_stages_keep_and_drop_what_they_should(spark, folder):
    path, n_toxic, special = folder
    docs = P.table(spark, path, "documents")
    stages = dict(P.STAGES)
    kept = {}
    for name, stage in P.STAGES[:-1]:
        out = stage(spark, docs, path)
        assert out.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in out.collect()}
    everything = set(range(special + 7))
    assert len(everything - kept["toxicity"].keys() - set(range(n_toxic))) == 0
    # With some hundred confirmed examples, the classifier finds most of the others, not all.
    assert len(kept["toxicity"].keys() & set(range(n_toxic))) < n_toxic / 5
    assert everything - kept["near_duplicates"].keys() == {special + 1}
    assert everything - kept["benchmark_leaks"].keys() == {special + 2}
    assert kept["secrets"].keys() == everything
    assert "Zx81" not in kept["secrets"][special + 3] and kept["secrets"][special] == docs.where(F.col("doc_id") == special).first().text
    pieces = {r.doc_id: r.pieces for r in stages["sentence_pieces"](spark, docs, path).collect()}
    assert pieces[special + 4] is None and pieces[special + 5] == [] and all(pieces[k] for k in range(special))


def test_whole_run_and_an_empty_table(spark, folder, tmp_path):
    path, n_toxic, special = folder
    left = {r.doc_id for r in P.run(spark, path).collect()}
    assert not left & {special + 1, special + 2} and {special, special + 3, special + 4, special + 5} <= left
    for name in ("documents", "labels", "benchmark"):
        P.table(spark, path, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
