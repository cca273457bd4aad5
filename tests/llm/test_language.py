import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm.filters.language import NGrams, fit_language_model, filter_by_language
from riskloom.llm.queries import language_id
from riskloom.session import create_small_df
from tests.building import collect_sorted
from tests.comparing import data_folder
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

LATIN, GREEK = "abcdefgh", "αβγδεζηθ"


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "text string, lang string").repartition(2)
    )


def collect_predictions(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict(F.col("text"))
    )
    return [tuple(prediction) for _, prediction in collect_sorted(predictions_df)]


def test_scores_match_naive_bayes_without_hashing(spark):
    def extract_ngrams(text):
        return [
            f" {text} "[start : start + n]
            for n in (1, 2)
            for start in range(len(text) + 3 - n)
        ]

    rows = [("ab ab", "x"), ("abc", "x"), ("bca cb", "y")]
    joint_scores = {}
    for lang in "xy":
        texts = [text for text, label in rows if label == lang]
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        smoothed_total = counts.total() + 0.5 * (2**16 - 1)
        joint_scores[lang] = len(texts) * math.prod(
            (counts[ngram] + 0.5) / smoothed_total for ngram in extract_ngrams("cab")
        )
    model = fit_language_model(
        make_labelled_df(spark, rows), NGrams(longest=2, bits=16), smoothing=0.5
    )
    best_lang = max(joint_scores, key=joint_scores.get)
    assert collect_predictions(spark, model, ["CAB!"]) == [
        (
            best_lang,
            pytest.approx(
                joint_scores[best_lang] / sum(joint_scores.values()), abs=1e-5
            ),
        )
    ]


def test_handles_edge_cases(spark):
    rows = [
        (prose(1, 200, LATIN), "la"),
        (prose(2, 200, GREEK), "el"),
        (None, "xx"),
        ("text", None),
        ("", "la"),
    ]
    model = fit_language_model(make_labelled_df(spark, rows + rows))
    assert model.languages == ["el", "la"]

    greek_with_latin_prefix = f"{prose(3, 100_000, LATIN)} {prose(4, 300_000, GREEK)}"
    texts = [
        prose(5, 5, LATIN),
        prose(6, 5, GREEK).upper(),
        greek_with_latin_prefix,
        None,
        "",
        "12 + 3 €\0",
    ]
    assert [lang for lang, _ in collect_predictions(spark, model, texts)] == [
        "la",
        "el",
        "el",
        "und",
        "und",
        "und",
    ]

    docs_df = documents(
        spark, [*enumerate(texts[:2] + texts[3:]), (None, texts[0]), (1, texts[1])]
    )
    assert collect_sorted(filter_by_language(docs_df, model).select("doc_id")) == [
        (0,),
        (1,),
        (1,),
        (None,),
    ]
    assert collect_sorted(
        filter_by_language(docs_df, model, wanted=["el"]).select("doc_id")
    ) == [(1,), (1,)]
    assert_conflicting_columns_preserved(filter_by_language(docs_df, model))


def test_tie_predicts_first_language_and_is_rejected(spark):
    model = fit_language_model(make_labelled_df(spark, [("same", "b"), ("same", "a")]))
    assert collect_predictions(spark, model, ["same"]) == [("a", 0.5)]
    assert filter_by_language(documents(spark, [(1, "same")]), model).collect() == []


def test_rejects_unseen_languages_and_gibberish(spark):
    model = fit_language_model(
        make_labelled_df(
            spark, [(prose(1, 3000, LATIN), "la"), (prose(2, 3000, GREEK), "el")]
        )
    )
    known_texts = [
        prose(3, 2, LATIN),
        prose(4, 5000, GREEK),
        f"{prose(5, 1100, LATIN)} {prose(6, 900, GREEK)}",
    ]
    # Synthetic inputs: an unseen script, an alphabet that half overlaps a training alphabet, and random letters.
    unknown_texts = [prose(7, 40, "абвгдежз"), prose(8, 40, "abcdwxyz"), prose(9, 40)]
    filtered_df = filter_by_language(
        documents(spark, enumerate(known_texts + unknown_texts)), model
    )
    assert collect_sorted(filtered_df.select("doc_id")) == [(0,), (1,), (2,)]


def test_keeps_sample_documents_unless_language_is_unseen(spark):
    docs_df = spark.read.parquet(f"{data_folder('sf0.01')}/documents.parquet")
    assert (
        filter_by_language(docs_df, fit_language_model(docs_df)).count()
        == docs_df.count()
    )
    spanish_df = docs_df.filter("lang = 'es'")
    assert (
        filter_by_language(
            spanish_df, fit_language_model(docs_df.filter("lang != 'es'"))
        ).count()
        < 0.05 * spanish_df.count()
    )


def test_empty_input_and_max_languages_limit(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert collect_predictions(spark, model, ["words"]) == [("und", 0.0)]
    assert collect_predictions(spark, model, []) == []
    assert (
        filter_by_language(
            documents(spark, [(1, "words"), (2, "1"), (3, None)]), model
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            make_labelled_df(spark, [("a", "a"), ("b", "b")]), max_languages=1
        )


def test_held_out_accuracy_on_sample_documents(spark):
    true_labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    rows = language_id(spark, data_folder("sf0.01")).collect()
    held_out_matches = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and len(held_out_matches) > 200
    assert sum(held_out_matches) >= 0.98 * len(held_out_matches)
