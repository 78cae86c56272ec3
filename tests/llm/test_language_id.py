import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelrank.llm import language_id as L
from tests.conftest import data_root


def test_held_out_documents_are_recognised(spark):
    base = data_root() + "/sf0.01"
    langs = spark.read.parquet(base + "/documents.parquet").select("doc_id", "lang")
    rows = L.document_languages(spark, base).join(langs, "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.97


def test_words_are_labelled_where_the_language_switches(documents):
    texts = {lang: [r.text for r in documents.where(F.col("lang") == lang).orderBy("doc_id").limit(60).collect()]
             for lang in ("en", "de")}
    model = L.train(texts["en"][:50] + texts["de"][:50], ["en"] * 50 + ["de"] * 50)
    parts = {lang: " ".join(" ".join(texts[lang][50:]).split()[:60]) for lang in texts}
    at, first = L.label_words(model, pa.array([parts["en"] + " " + parts["de"]]))
    half = len(L.read_words(pa.array([parts["en"]])).hashes)
    truth = np.arange(first[1]) < half  # the languages are sorted: de, en
    assert ((at[:, 1] > 0.5) == truth).mean() > 0.9


def test_marginals_match_summing_over_all_paths():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    weight = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        p = np.exp(sum(scores[0, t, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, y in enumerate(path):
            weight[t, y] += p
    padded = np.concatenate((scores, np.zeros((1, 2, 3))), axis=1)
    at = L.marginals(padded, moves, np.array([4]))[0][0, :4]
    assert np.allclose(at, weight / weight.sum(axis=1, keepdims=True))


def test_odd_rows(odd_docs, make_docs):
    rows = L.predict_languages(odd_docs, L.fit(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    assert all((r.lang_pred, r.score) == ("und", 0) for r in rows if r.doc_id in (1, 2, 3, 8))
    assert all(0 <= r.score <= 1 for r in rows)
    assert L.fit(make_docs([])) is None
    assert L.predict_languages(make_docs([(1, "words", None, None)]), None).first().lang_pred == "und"
