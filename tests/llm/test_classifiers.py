"""Toxicity and language of documents that the models have not seen."""

from __future__ import annotations

import pyarrow.parquet as pq

from cratekit.llm import jobs, language_id, toxicity

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"


def _column(data_root, table, name):
    rows = pq.read_table(data_root / "sf0.01" / f"{table}.parquet", columns=["doc_id", name]).to_pylist()
    return {row["doc_id"]: row[name] for row in rows if row[name] is not None}


def test_held_out_toxicity(spark, data_root):
    toxic = _column(data_root, "labels", "toxic")
    scored = jobs.toxicity_scores_job(spark, str(data_root / "sf0.01")).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    unseen = [r for r in scored if r.held_out and r.doc_id in toxic]
    found = sum(r.predicted for r in unseen if toxic[r.doc_id])
    alarms = sum(r.predicted for r in unseen if not toxic[r.doc_id])
    assert found >= 0.6 * sum(toxic[r.doc_id] for r in unseen) > 0
    assert alarms <= 0.02 * len(unseen)


def test_toxicity_of_odd_rows(spark):
    texts = [None, "", " ", "good day " * 40_000, "vile scum " * 3, "vile scum again", "a good day", "good day"]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)] + [(None, "good", None)], DOCS)
    labels = spark.createDataFrame([(4, 1), (5, 1), (5, 0), (6, 0), (7, 0), (None, 1), (1, None)], LABELS)
    model = toxicity.learn_toxicity(docs, labels)
    score = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(docs["text"], model)).collect()}
    assert len(score) == 9 and all(0 <= s <= 1 for s in score.values())
    assert min(score[4], score[5]) > max(score[6], score[7])
    assert score[0] == score[1]
    assert toxicity.drop_toxic(docs.limit(0), toxicity.learn_toxicity(docs.limit(0), labels.limit(0))).isEmpty()


def test_held_out_languages(spark, data_root):
    lang = _column(data_root, "documents", "lang")
    found = jobs.languages_job(spark, str(data_root / "sf0.01")).collect()
    unseen = [r for r in found if r.held_out and r.doc_id in lang and r.lang_pred != "und"]
    assert sum(r.lang_pred == lang[r.doc_id] for r in unseen) >= 0.95 * len(unseen) > 0


def test_short_and_long_texts_teach_a_language_too(spark):
    french, german = "le chat est sur la table avec une pomme", "der Hund liegt unter dem Tisch und schläft"
    rows = [(i, french, "fr") for i in range(3)] + [(3, f"{german} " * 5_000, "de"), (4, "é", "xx"), (5, "12", "yy"), (6, None, "fr")]
    docs = spark.createDataFrame(rows, DOCS)
    model = language_id.learn_languages(docs)
    assert [lang for lang, _ in model.samples] == ["de", "fr", "xx"]
    asked = spark.createDataFrame([(1, "la pomme est sur la table", None), (2, "unter dem Tisch liegt der Hund", None), (3, "7 !", None), (4, None, None)], DOCS)
    assert {r.doc_id: r.lang_pred for r in language_id.with_language(asked, model).collect()} == {1: "fr", 2: "de", 3: "und", 4: "und"}
    assert not language_id.learn_languages(docs.limit(0)).samples
