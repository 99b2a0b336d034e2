"""Languages of texts that the model has not seen."""

from __future__ import annotations

from tripfold.llm.languages import fit_languages, identify_languages


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = fit_languages(docs.where("crc32(cast(doc_id AS string)) % 5 <> 0"))
    held_out = docs.where("crc32(cast(doc_id AS string)) % 5 = 0")
    rows = identify_languages(held_out, model).join(held_out.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_without_a_model(spark, documents):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("die Katze und der Hund", "de"), (None, "en"), ("x", None)], "text string, lang string")
    found = {r.doc_id: r for r in identify_languages(documents, fit_languages(labelled, least=1)).collect()}
    texts = {r.doc_id: r.text for r in documents.collect()}
    for doc_id, text in texts.items():
        assert (found[doc_id].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    nothing = identify_languages(documents, fit_languages(labelled.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}
