"""Test the ordinal model on held-out documents, and its gradient against finite differences."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, create_docs_df
from tickloom.llm.optimise import sigmoid
from tickloom.llm.quality import (
    GOOD,
    POOR,
    RIDGE,
    TOXIC,
    CumulativeLink,
    drop_low_quality,
    fit_ordinal_model,
    grades_from_labels,
    rate_documents,
)
from tickloom.llm.queries import quality_ratings, read_corpus_table


def create_ratings_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40, 3))
    ranks = np.arange(40) % 4
    link = CumulativeLink(ranks, *np.nonzero(features), features.ravel())

    def loss(parameters: np.ndarray) -> float:
        weights, thresholds = link.unpack(parameters)
        probs = -np.diff(
            sigmoid((features @ weights)[:, None] - thresholds), prepend=1, append=0
        )
        return RIDGE * weights @ weights / 2 - np.log(probs[np.arange(40), ranks]).sum()

    point = rng.normal(size=6)
    numerical_grad = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in np.eye(6) * 1e-6
    ]
    assert link.gradient(point) == pytest.approx(numerical_grad, rel=1e-4)


def test_learns_five_ordered_grades_and_rates_edge_case_rows(spark, writer):
    # Synthetic reviews: each additional "splendid" raises the grade by one level.
    texts = [f"{writer.text(30)}{' splendid' * (i % 5)}" for i in range(600)]
    ratings = [(i, 10 * (i % 5)) for i in range(500)] + [
        (None, 0),
        (1, None),
        (4, 40),
        (777, 0),
    ]
    model = fit_ordinal_model(
        documents(spark, texts), create_ratings_df(spark, ratings), max_examples=400
    )
    assert model.grades.tolist() == [0, 10, 20, 30, 40] and all(
        np.diff(model.thresholds) > 0
    )
    for row in (
        rate_documents(documents(spark, texts), model, 30)
        .filter("doc_id >= 500")
        .collect()
    ):
        assert row.expected_grade == pytest.approx(10 * (row.doc_id % 5), abs=4)
        assert row.keep == (row.doc_id % 5 >= 3)

    positive_suffix_text = writer.text(50_000) + " splendid" * 2000
    docs = create_docs_df(
        spark, [(1, None), (2, ""), (3, positive_suffix_text), *[(None, texts[4])] * 2]
    )
    null_row, empty_row, *others = rate_documents(docs, model, 30).collect()
    assert (
        null_row[1:] == empty_row[1:]
        and not null_row.keep
        and all(row.keep for row in others)
    )
    filtered_df = drop_low_quality(docs, model, 30)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.collect()] == [3, None, None]


def test_handles_insufficient_training_data(spark):
    docs = documents(spark, ["one", "two"])
    untrained_model = fit_ordinal_model(docs, create_ratings_df(spark, []))
    assert {row[1:] for row in rate_documents(docs, untrained_model).collect()} == {
        (None, None, True)
    }
    single_grade_model = fit_ordinal_model(docs, create_ratings_df(spark, [(0, GOOD)]))
    assert {row[1:] for row in rate_documents(docs, single_grade_model).collect()} == {
        (GOOD, 1, True)
    }
    assert rate_documents(documents(spark, []), single_grade_model).isEmpty()
    blank_docs = documents(spark, [None, ""])
    featureless_model = fit_ordinal_model(
        blank_docs, create_ratings_df(spark, [(0, GOOD), (1, POOR)])
    )
    assert rate_documents(
        blank_docs, featureless_model
    ).first().tail_probability == pytest.approx(0.5)


def test_maps_labels_to_grades(spark):
    rows = [(0, 1, 0), (1, 0, 0), (2, 1, 1), (3, None, 1), (4, None, 0), (5, 1, None)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    assert dict(grades_from_labels(labels).collect()) == {
        0: GOOD,
        1: POOR,
        2: TOXIC,
        3: TOXIC,
    }


def test_held_out_documents_are_filtered_by_grade(spark, data_root):
    docs = read_corpus_table(spark, data_root / "sf0.1", "documents")
    grades = grades_from_labels(read_corpus_table(spark, data_root / "sf0.1", "labels"))
    model = fit_ordinal_model(docs, grades.filter("doc_id % 4 != 0"))
    held_out = rate_documents(docs.filter("doc_id % 4 = 0"), model).join(
        grades, "doc_id"
    )
    keep_rates = dict(
        held_out.groupBy("grade").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert (
        keep_rates[GOOD] > 0.98 and keep_rates[POOR] < 0.05 and keep_rates[TOXIC] < 0.1
    )


def test_query_rates_every_document(spark, sample_dir, sample_texts):
    rows = quality_ratings(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 2 for row in rows
    )
