import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterflow.llm import crf, queries
from meterflow.llm.arrays import split_words
from meterflow.llm.documents import read_documents
from meterflow.llm.language_id import (
    detect_language,
    fit_language_model,
    filter_by_language,
    label_words,
)
from tests.llm.corpus import ROWS, make_documents_from_texts, generate_text


@pytest.fixture(scope="module")
def model(odd_docs):
    return fit_language_model(odd_docs)


@pytest.fixture
def field() -> crf.Crf:
    rng = np.random.default_rng(0)
    return crf.Crf(
        rng.normal(scale=0.1, size=(1 << crf._TABLE_BITS, 3)),
        rng.normal(size=(3, 3)) + 3 * np.eye(3),
    )


def compute_path_probabilities(crf_model: crf.Crf, text: str) -> dict[tuple, float]:
    """Return the probability of every label sequence. An isolated word's marginals are proportional to its potentials."""
    emissions = crf_model.marginals(split_words(pa.array(text.split())))
    transitions = np.exp(crf_model.transitions)
    weights = {
        path: emissions[range(len(path)), path].prod()
        * np.prod([transitions[step] for step in pairwise(path)])
        for path in product(range(3), repeat=len(emissions))
    }
    total = sum(weights.values())
    return {path: weight / total for path, weight in weights.items()}


def has_letter(row: dict) -> bool:
    return any(map(str.isalpha, row.get("text") or ""))


@pytest.mark.parametrize("lane_words", [2, 64])
def test_forward_backward_matches_brute_force_marginals(field, monkeypatch, lane_words):
    monkeypatch.setattr(crf, "_LANE_WORDS", lane_words)
    texts = ["a rather long text of seven words", "one", "and äöü three"]
    expected = [
        sum(
            p * np.eye(3)[list(path)]
            for path, p in compute_path_probabilities(field, text).items()
        )
        for text in texts
    ]
    assert field.marginals(split_words(pa.array(["", *texts, None]))) == pytest.approx(
        np.vstack(expected), abs=1e-5
    )


def test_gradient_matches_finite_differences(field):
    text, labels = "two words two more", (0, 0, 2, 1)
    direction = [np.random.default_rng(1).normal(size=param.shape) for param in field]

    def log_likelihood(step: float) -> float:
        perturbed = crf.Crf(
            *(
                param + step * delta
                for param, delta in zip(field, direction, strict=True)
            )
        )
        return np.log(compute_path_probabilities(perturbed, text)[labels])

    gradient = field.gradient(split_words(pa.array([text])), np.array(labels))
    slope = sum(
        (grad * delta).sum() for grad, delta in zip(gradient, direction, strict=True)
    )
    assert slope == pytest.approx(
        (log_likelihood(1e-5) - log_likelihood(-1e-5)) / 2e-5, rel=1e-4
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, small_dir, sample_rows, tmp_path
):
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, small_dir).collect()
    }
    held_out = [
        row for row in sample_rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    held_out_ids = [row["doc_id"] for row in held_out]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == set(
        held_out_ids
    )
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.95
    )
    assert len(predictions) == len(sample_rows) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )

    mislabelled = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    read_documents(spark, small_dir).withColumn("lang", mislabelled).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row.doc_id: row for row in queries.document_languages(spark, tmp_path).collect()
    } == predictions


def test_mixed_language_text_is_labelled_per_word(spark, model):
    rng = random.Random(1)
    expected_langs = ["en"] * 40 + ["fi"] * 25 + ["ru"] * 30 + ["fi"] * 5
    docs = make_documents_from_texts(
        spark,
        {1: " ".join(generate_text(rng, 1, lang) for lang in expected_langs), 2: None},
    )
    text = F.col("text")
    (words, doc_lang), (null_words, null_lang) = docs.select(
        label_words(text, model), detect_language(text, model)
    ).collect()
    assert (
        np.mean(
            [
                word.lang == lang
                for word, lang in zip(words, expected_langs, strict=True)
            ]
        )
        >= 0.97
    )
    assert doc_lang == ("en", pytest.approx(0.4, abs=0.03)) and (
        null_words,
        null_lang,
    ) == ([], ("und", 0))
    assert filter_by_language(docs, model).isEmpty()
    assert (model.field.value.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_filter_drops_only_rows_without_letters_or_in_excluded_languages(
    odd_docs, model
):
    input_df = odd_docs.filter(
        "length(text) > 200 OR NOT coalesce(text, '') RLIKE '[a-zA-Z]'"
    )
    filtered_df = filter_by_language(input_df, model)
    assert filtered_df.columns == odd_docs.columns
    assert filtered_df.count() == sum(
        has_letter(row.asDict()) for row in input_df.collect()
    )
    finnish_rows = input_df.filter("lang = 'fi' AND text != '!'").collect()
    assert filter_by_language(input_df, model, wanted=["fi"]).collect() == finnish_rows


def test_untrained_model_predicts_undetermined_and_keeps_rows_with_letters(
    odd_docs, no_docs, model
):
    untrained_model = fit_language_model(no_docs)
    assert odd_docs.select(
        detect_language(F.col("text"), untrained_model)
    ).distinct().collect() == [(("und", 0),)]
    assert filter_by_language(odd_docs, untrained_model).count() == sum(
        map(has_letter, ROWS)
    )
    assert filter_by_language(no_docs, model).collect() == []
