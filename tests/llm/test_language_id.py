import random
import zlib

import pytest
from pyspark.sql.functions import col, when

from loadcast.llm.language_id import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from loadcast.llm.queries import language_id, read_documents
from tests.helpers import collect_sorted, to_pandas
from tests.llm.corpora import make_documents_df

# Synthetic languages. The first is written in two scripts.
SYLLABLES = {
    "latin": "ka lo mi nu pe ra",
    "greek": "κα λο μι νυ πε ρα",
    "other": "sch ung ver ich ein ter",
}


def generate_text(variant: str, seed: int, word_count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[variant].split(), k=rng.randint(1, 3)))
        for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = (
        [("latin", "aa")] * 60
        + [("greek", "aa")] * 15
        + [("other", "bb")] * 60
        + [("other", "aa")] * 5
    )
    rows = [
        (doc_id, generate_text(variant, doc_id), lang)
        for doc_id, (variant, lang) in enumerate(labels)
    ]
    edge_case_rows = [
        rows[0],
        (None, generate_text("latin", 1), "aa"),
        (-1, None, "cc"),
        (-2, "123", "cc"),
        (-3, "zzz", None),
    ]
    return fit_language_model(
        make_documents_df(spark, rows + edge_case_rows, ", lang string")
    )


def test_held_out_documents_are_predicted_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir)
    predictions = (
        to_pandas(language_id(spark, sample_dir).join(docs, "doc_id"))
        .set_index("doc_id")
        .sort_index()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.index
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.score.between(0, 1).all() and predictions.rejected.mean() < 0.01

    masked_lang = when(
        col("doc_id").isin(predictions.index[predictions.held_out].tolist()), "wrong"
    ).otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    masked_predictions = (
        to_pandas(language_id(spark, str(tmp_path))).set_index("doc_id").sort_index()
    )
    assert masked_predictions.equals(predictions[masked_predictions.columns])


def test_model_learns_centroid_per_script_and_ignores_label_noise(spark, model):
    texts = [
        generate_text("latin", -1),
        generate_text("greek", -2).upper(),
        generate_text("other", -3),
        generate_text("other", -4, 200_000),
    ]
    predictions = collect_sorted(
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
    )
    assert set(model.languages) == {"aa", "bb"}
    assert [lang for _, lang, _, _ in predictions] == ["aa", "aa", "bb", "bb"]
    assert all(score > 0.85 and not rejected for _, _, score, rejected in predictions)


def test_rejects_unknown_language_and_non_alphabetic_texts_but_keeps_short_texts(
    spark, model
):
    rows = [
        (None, "kalo"),
        (1, "kalo"),
        (1, "kalo"),
        (2, "совсем другой язык " * 9),
        (3, None),
        (4, ""),
        (5, "1 + 2"),
    ]
    docs = make_documents_df(spark, rows)
    predictions = collect_sorted(identify_languages(docs, model))
    assert predictions[3][1] in model.languages and predictions[4:] == [
        (doc_id, "und", 0, True) for doc_id in (3, 4, 5)
    ]
    accepted_docs = drop_rejected(docs, model)
    assert accepted_docs.columns == docs.columns and collect_sorted(
        accepted_docs, "doc_id"
    ) == [(None,), (1,), (1,)]


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], ", lang string"
    )
    assert (
        collect_sorted(identify_languages(docs, fit_language_model(docs)), "lang_pred")
        == [("yy",)] * 2
    )


def test_empty_model_predicts_undetermined_without_rejecting_words(spark):
    empty_docs = make_documents_df(spark, [], ", lang string")
    empty_model = fit_language_model(empty_docs)
    assert collect_sorted(identify_languages(empty_docs, empty_model)) == []
    assert collect_sorted(
        identify_languages(make_documents_df(spark, [(1, "word")]), empty_model)
    ) == [(1, "und", 0, False)]
