"""Test language identification on held-out texts and gradients against finite differences."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, create_docs_df, with_conflicting_columns
from tickloom.llm.language import (
    ByteNetwork,
    split_into_windows,
    identify_languages,
    train_language_model,
)
from tickloom.llm.queries import document_languages, read_corpus_table

# Synthetic languages. The first two use the same letters in a different order.
LANGUAGES = {
    "forth": ["kal", "mir", "tos"],
    "back": ["lak", "rim", "sot"],
    "far": ["山", "川", "の"],
}


def create_labelled_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


def test_cross_entropy_gradient_matches_finite_differences(writer):
    network = ByteNetwork.untrained(("a", "b", "c"), filters=2)
    network = replace(network, parameters=network.parameters.astype(float))
    windows = split_into_windows(pa.array([writer.text(60)]))[0]
    labels = np.arange(len(windows)) % 3

    def loss(delta: np.ndarray) -> float:
        probs = replace(network, parameters=network.parameters + delta).probabilities(
            windows
        )
        return -np.log(probs[np.arange(len(labels)), labels]).mean()

    for step in np.random.default_rng(0).normal(0, 1e-8, (5, len(network.parameters))):
        expected = (loss(step) - loss(-step)) / 2
        assert network.gradient(windows, labels) @ step == pytest.approx(
            expected, rel=1e-3, abs=0
        )


def test_classifies_full_texts_and_handles_edge_cases(spark, writer):
    rows = [
        (writer.text(40, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for _ in range(40)
    ]
    rows += [(None, "null"), ("123", "digits"), ("kal", None), rows[0]]
    network = train_language_model(create_labelled_df(spark, rows), steps=200)
    assert network.languages == ("back", "far", "forth")

    long_text = f"{writer.text(2000, LANGUAGES['far'])} {writer.text(60_000, LANGUAGES['back'])}"
    cases = [(None, "und"), ("", "und"), ("12 + 3 !", "und"), (long_text, "back")]
    cases += [
        (writer.text(5, syllables), lang) for lang, syllables in LANGUAGES.items()
    ] * 2
    docs_df = create_docs_df(spark, [(None, text) for text, _ in cases])
    actual = identify_languages(docs_df, network).collect()
    assert [row.lang_pred for row in actual] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in actual
    )
    assert identify_languages(documents(spark, []), network).isEmpty()


def test_predicts_undetermined_without_training_labels(spark):
    network = train_language_model(create_labelled_df(spark, []))
    assert identify_languages(documents(spark, ["text"]), network).collect() == [
        (0, "und", 0)
    ]


def test_held_out_accuracy(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents").dropna(
        subset=["text", "lang"]
    )
    rows = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    )
