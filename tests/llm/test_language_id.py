"""Test language identification on held-out and ambiguous texts. The toy languages defined here are synthetic."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerpost.llm.language_id import (
    identify_languages,
    drop_ambiguous_docs,
    train_language_model,
)
from ledgerpost.llm.output_codes import OutputCode, design_codewords, fit_output_code
from ledgerpost.llm.queries import document_languages
from tests.llm.corpus import make_documents, words
from tests.support import make_df, get_physical_plan, values

ALPHABETS = {"north": "aeknrst", "south": "aeilmou", "east": "абвгдеж"}


def random_sentence(rng, language, num_words=40):
    return " ".join(words(rng, num_words, ALPHABETS.get(language, language)))


def make_labelled_df(spark, rows):
    return make_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (language, random_sentence(rng, language))
        for language in ALPHABETS
        for _ in range(40)
    ]
    invalid_rows = [(None, "unlabelled"), ("west", None), ("west", "123 !")]
    return train_language_model(
        make_labelled_df(spark, rows + rows[:1] * 100 + invalid_rows),
        docs_per_language=30,
    )


@pytest.mark.parametrize("classes", [2, 4, 6, 7, 40])
def test_codewords_meet_minimum_hamming_distance(classes):
    codewords = design_codewords(classes)
    assert (
        min(np.mean(left != right) for left, right in combinations(codewords, 2)) >= 0.3
    )


def test_corrects_single_bit_errors():
    codewords = design_codewords(4)
    code = OutputCode(codewords, weights=np.eye(7), trust=np.ones((4, 7)))
    for language, codeword in enumerate(codewords):
        assert (
            code.decode(3.0 * codeword * (1 - 2 * np.eye(7))).argmax(axis=1) == language
        ).all()


def test_downweights_unreliable_bits_per_class():
    labels = np.arange(600) % 3
    features = np.array([[4, 0], [-4, 0.1], [-4, -0.1]])[
        labels
    ] + np.random.default_rng(0).normal(size=(600, 2))
    code = fit_output_code(features, labels, 3)
    separates_similar_classes = code.codewords[1] != code.codewords[2]
    assert (
        code.trust[1:, separates_similar_classes].mean()
        < 0.7 * code.trust[1:, ~separates_similar_classes].mean()
    )


def test_identifies_many_languages_with_overlapping_alphabets(spark):
    rng = Random(2)
    languages = list(
        map("".join, rng.sample(list(combinations("abcdefghijkl", 8)), 12))
    )
    train_rows, test_rows = (
        [(lang, random_sentence(rng, lang)) for lang in languages for _ in range(count)]
        for count in (30, 5)
    )
    predictions_df = identify_languages(
        make_labelled_df(spark, test_rows),
        train_language_model(make_labelled_df(spark, train_rows)),
    )
    assert all(
        expected == predicted
        for expected, predicted in values(predictions_df, "lang", "lang_pred")
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_ambiguous(
    spark, model
):
    predictions = sorted(
        identify_languages(
            make_documents(spark, [None, "", "12 ½ … 😀", "東京は晴れ"]), model
        ).collect()
    )
    assert [row[2:] for row in predictions[:3]] == [("und", 0.0, True)] * 3
    assert (
        predictions[3].lang_pred in ALPHABETS
        and predictions[3].ambiguous
        and model.languages == sorted(ALPHABETS)
    )


def test_prediction_uses_full_text_and_is_case_insensitive(spark, model):
    rng = Random(3)
    text = (
        f"{random_sentence(rng, 'north', 5000)} {random_sentence(rng, 'east', 20_000)}"
    )
    lower_row, upper_row = sorted(
        identify_languages(make_documents(spark, [text, text.upper()]), model).collect()
    )
    assert (
        lower_row[2:] == upper_row[2:]
        and lower_row.lang_pred == "east"
        and 0.9 < lower_row.score <= 1
    )


def test_filtering_preserves_duplicate_rows_and_colliding_columns(spark, model):
    text = random_sentence(Random(4), "south")
    docs_df = make_documents(spark, [text, text, None, "?"], ids=[None, None, 2, 3])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["score", "ambiguous", "row", "lang_pred", "a.b"], F.lit("x"))
    )
    assert drop_ambiguous_docs(docs_df, model).collect() == docs_df.take(2)
    assert values(identify_languages(docs_df, model), "lang_pred") == [
        "south",
        "south",
        "und",
        "und",
    ]
    assert drop_ambiguous_docs(docs_df.limit(0), model).collect() == []


def test_trains_on_empty_or_single_language_input(spark):
    docs_df = make_documents(spark, ["word"])
    assert identify_languages(
        docs_df, train_language_model(make_labelled_df(spark, []))
    ).first()[2:] == ("und", 0.0, True)
    single_language_model = train_language_model(
        make_labelled_df(spark, [("north", "any text")])
    )
    assert identify_languages(docs_df, single_language_model).first()[2:] == (
        "north",
        1.0,
        False,
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    predictions_df = document_languages(spark, sample_tables)
    assert (
        "Exchange" not in get_physical_plan(predictions_df)
        and get_physical_plan(predictions_df).count("identify(") == 1
    )
    joined_df = docs_df.join(predictions_df, "doc_id")
    assert (
        np.mean(
            [
                expected == predicted
                for expected, predicted in values(
                    joined_df.where("held_out"), "lang", "lang_pred"
                )
            ]
        )
        >= 0.98
    )

    mislabelled_df = joined_df.withColumn(
        "lang", F.expr("if(held_out, 'wrong', lang)")
    ).select(*docs_df.columns)
    mislabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(document_languages(spark, str(tmp_path)).collect()) == sorted(
        predictions_df.collect()
    )
