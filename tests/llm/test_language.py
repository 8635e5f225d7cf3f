"""Test the language identifier's held-out accuracy and edge-case handling."""

from zlib import crc32

import numpy as np

from salesprep.llm import LanguageIdentifier, jobs
from salesprep.llm.language import train_svm
from salesprep.llm.sampling import bounded_sample, bounded_sample_by_label
from tests.helpers import column, near
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    read_parquet_rows,
)

# Synthetic languages. The three Scandinavian ones share most of their syllables.
SYLLABLES = {
    "da": "sk or en ha vi øj",
    "no": "sk or en ha vi ei",
    "sv": "sk or en ha vi äx",
    "es": "la qu mi to ña",
    "pt": "la qu mi to ão",
    "xx": "ka zu wo ru",
}


def make_labelled_df(spark, languages, docs_per_lang=30):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for lang in languages
        for n in range(docs_per_lang)
    ]
    rows += [(0, None, languages[0]), (None, "no label", None)]
    return make_documents_df(spark, rows, ", lang string")


def test_held_out_accuracy(spark, medium_source):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(medium_source)
    }
    predictions = jobs.language_predictions(spark, medium_source).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_distinguishes_languages_within_a_family(spark):
    model = LanguageIdentifier.fit(make_labelled_df(spark, list(SYLLABLES)))
    assert list(model.families.values()) == [("da", "no", "sv"), ("es", "pt"), ("xx",)]
    assert len(model.machines) == 3 + 3 + 1
    mostly_swedish = generate_text(1, 120_000, SYLLABLES["es"]) + generate_text(
        2, 600_000, SYLLABLES["sv"]
    )
    texts = [
        *[generate_text(99, 40, syllables) for syllables in SYLLABLES.values()],
        mostly_swedish,
    ]
    predictions_df = model.predict(documents(spark, texts))
    assert column(predictions_df, "lang_pred", "doc_id") == [*SYLLABLES, "sv"]


def test_texts_without_letters_are_undetermined(spark, odd_docs):
    model = LanguageIdentifier.fit(make_labelled_df(spark, ["es"]))
    predictions = model.predict(
        odd_docs.unionByName(documents(spark, ["12 + 3 🍋"]), True)
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        assert row[1:3] == (("und", 0) if row.doc_id in (0, 1, 2, 3) else ("es", 1))


def test_ties_are_broken_alphabetically(spark):
    blank_docs_df = make_documents_df(
        spark, [(1, "", "sv"), (2, "", "da"), (3, "", "es")], ", lang string"
    )
    predictions_df = LanguageIdentifier.fit(blank_docs_df).predict(
        documents(spark, ["text"])
    )
    assert collect_sorted_rows(predictions_df) == [(0, "da", 0.25, "germanic")]


def test_empty_input(odd_docs, no_docs):
    model = LanguageIdentifier.fit(no_docs)
    assert model.predict(no_docs).collect() == []
    assert {row.lang_pred for row in model.predict(odd_docs).collect()} == {"und"}


def test_svm_maximises_margin():
    vectors = np.array([[2, 0], [5, 1], [-2, 0], [-4, 3]], np.float32)
    assert list(train_svm(vectors, np.array([1, 1, -1, -1]))) == near([0.5, 0])


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS id", "id < 6 AS label")
    sample_df, labels = bounded_sample_by_label(df, 100)
    assert sorted(labels) == [False, True]
    assert dict(sample_df.groupBy("label").count().collect()) == {False: 100, True: 5}
    sampled_rows = collect_sorted_rows(bounded_sample(df, 100))
    assert (
        len(set(sampled_rows)) == 100
        and collect_sorted_rows(bounded_sample(df.repartition(5), 100)) == sampled_rows
    )
