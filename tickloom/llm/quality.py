"""Score document quality with ordinal regression on hashed text features.

Implements the cumulative link model of McCullagh, "Regression Models for Ordinal Data" (1980). A
single weight vector scores a text, and ordered thresholds convert the score into the probability of
each grade or higher: ``P(grade >= k) = sigmoid(score - threshold[k])``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    count_pairs,
    mix64,
    offsets_to_parent_indices,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)
from tickloom.llm.optimise import adam, sigmoid
from tickloom.llm.steps import settle, text_digest, text_or_empty
from tickloom.llm.words import (
    BYTE_MASKS,
    SEPARATORS,
    SPLIT_AT_PUNCTUATION,
    Words,
    slice_batches,
)

TOXIC, POOR, GOOD = range(3)

HASH_BITS = 24

# Word prefix lengths in bytes. Prefixes act as stems, so inflected forms can share a weight.
STEM_BYTES = (4, 5, 6, 7)

# Byte classes whose ratios in a text are used as style features: uppercase, digits and symbols.
STYLE_BYTES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    SEPARATORS.translate(None, b" \t\r\n.,'"),
)

# A style ratio produces one binary feature for each of these thresholds that it exceeds.
STYLE_LEVELS = np.array([0.02, 0.04, 0.07, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8])

# L1 and L2 regularisation strengths, relative to the summed log loss.
LASSO, RIDGE = 0.1, 0.002


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Convert labels to ``doc_id`` and an ordinal ``grade``: toxic < poor < good.

    Rows are dropped if a null ``quality`` or ``toxic`` leaves the grade undetermined.
    """
    non_toxic_grade = F.when(F.col("quality") == 0, POOR).when(
        F.col("quality") == 1, GOOD
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    return labels.select("doc_id", grade.alias("grade")).dropna()


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature hash and value of each word, stem and style feature occurrence.

    Word values are scaled down by the square root of the text length, so a few informative words
    matter in a short text while noise does not accumulate in a long one.
    """
    words = Words.of(texts, SPLIT_AT_PUNCTUATION)
    text_idx = offsets_to_parent_indices(words.offsets)
    hashes = words.hashes()
    prefixes = words.prefixes(8)
    row_idx, features = [text_idx], [hashes]
    for stem_length in STEM_BYTES:
        word_idx = np.flatnonzero(words.lengths >= stem_length)
        row_idx.append(text_idx[word_idx])
        features.append(prefixes[word_idx] & BYTE_MASKS[stem_length])
    row_idx = np.concatenate(row_idx)
    word_counts = np.diff(words.offsets)

    raw_texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    sizes = np.diff(unpack_bytes(texts)[1])
    stripped_sizes = np.array(
        [
            [len(text.translate(None, chars)) for text in raw_texts]
            for chars in STYLE_BYTES
        ]
    )
    repeat_text_idx = text_idx[1:][
        (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    ]
    repeat_ratio = np.bincount(repeat_text_idx, minlength=len(raw_texts)) / np.maximum(
        word_counts, 1
    )
    ratios = np.vstack(
        [
            (sizes - stripped_sizes) / np.maximum(sizes, 1),
            repeat_ratio,
            1 / (word_counts + 1),
        ]
    )
    style_row_idx, style_ids = np.nonzero(
        (ratios.T[:, :, None] > STYLE_LEVELS).reshape(len(raw_texts), -1)
    )

    features = (
        mix64(np.concatenate([*features, style_ids.astype(np.uint64)]))
        >> 64 - HASH_BITS
    )
    values = np.append(
        (10 / np.sqrt(word_counts + 100))[row_idx], np.ones(len(style_ids))
    )
    return np.append(row_idx, style_row_idx), features.view(np.int64), values


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, thresholds between them, and feature ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def rating(self, min_grade: int) -> Column:
        """Return a struct of ``expected_grade`` and ``tail_probability`` for the ``text`` column.

        The tail probability is ``P(grade >= min_grade)``. Both fields are null if the model had no
        training examples.
        """
        schema = "expected_grade double, tail_probability double"
        if not len(self.grades):
            return F.lit(None).cast(f"struct<{schema}>")

        @F.arrow_udf(schema)
        def predict_rating(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_arrays:
                batches = slice_batches([pa.record_batch({"text": texts})])
                probs = np.vstack(
                    [self.probabilities(batch["text"]) for batch in batches]
                )
                tail_probs = probs[:, self.grades >= min_grade].sum(axis=1)
                field_names = ["expected_grade", "tail_probability"]
                yield pa.StructArray.from_arrays(
                    [probs @ self.grades, tail_probs], field_names
                )

        return predict_rating(text_or_empty())

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per grade."""
        text_idx, col_idx, values = _known_features(texts, self.features)
        scores = np.bincount(text_idx, values * self.weights[col_idx], len(texts))
        return -np.diff(sigmoid(scores[:, None] - self.thresholds), prepend=1, append=0)


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 1024,
) -> OrdinalModel:
    """Fit a model on the documents with an integer ``grade`` in ``ratings``, joined on ``doc_id``.

    Samples up to ``max_examples`` documents by id hash and selects the top ``max_features`` hashed
    features. These two limits bound the data collected to the driver. Duplicate texts count once, a
    document with multiple ratings takes its lowest grade, and ratings with nulls are dropped.
    """
    sample = (
        ratings.select("doc_id", F.col("grade").cast("long"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = settle(
        docs.select("doc_id", text_or_empty())
        .join(F.broadcast(sample), "doc_id")
        .select("grade", "text", text_digest())
        .dropDuplicates(["digest", "grade"])
    )
    grade_counts = dict(examples.groupBy("grade").count().collect())
    grades = np.array(sorted(grade_counts), np.int64)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(0))
    features, feature_scales = _select_features(examples, grade_counts, max_features)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            text_idx, col_idx, values = _known_features(batch["text"], features)
            cell_keys, cell_idx = np.unique(
                text_idx << 32 | col_idx, return_inverse=True
            )
            offsets = np.searchsorted(cell_keys >> 32, np.arange(len(batch) + 1))
            sums = np.bincount(cell_idx, values).astype(np.float32)
            yield (
                batch.drop_columns("text")
                .append_column(
                    "columns", pack_lists(cell_keys.astype(np.int32), offsets)
                )
                .append_column("values", pack_lists(sums, offsets))
            )

    schema = "grade long, digest binary, columns array<int>, values array<float>"
    matrix = examples.mapInArrow(vectorise, schema).toArrow()
    matrix = matrix.sort_by([("digest", "ascending"), ("grade", "ascending")])
    ranks = np.searchsorted(grades, matrix["grade"].to_numpy())
    columns, offsets = unpack_lists(matrix["columns"])
    values = unpack_lists(matrix["values"])[0] * feature_scales[columns]
    likelihood = CumulativeLink(
        ranks, offsets_to_parent_indices(offsets), columns.astype(np.int64), values
    )
    weights, thresholds = likelihood.fit(len(features))
    return OrdinalModel(grades, thresholds, features, weights * feature_scales)


def rate_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and a ``keep`` flag for each row.

    ``keep`` is true if ``P(grade >= min_grade)`` is at least ``min_probability``. Each row is scored
    only on its full text, so duplicate rows get the same result and null ids pass through. Null text
    is treated as empty. A model with no training examples keeps all rows. Other columns are ignored.
    """
    rated = docs.select("doc_id", model.rating(min_grade).alias("rating"))
    return rated.select(
        "doc_id",
        "rating.*",
        _should_keep(F.col("rating"), min_probability).alias("keep"),
    )


def drop_low_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows ``rate_documents`` keeps. Preserves all columns and needs no shuffle."""
    return docs.filter(_should_keep(model.rating(min_grade), min_probability))


@dataclass(frozen=True)
class CumulativeLink:
    """Cumulative link likelihood of the grade ``ranks``, given a sparse (COO) feature matrix.

    The parameter vector holds the weights, the first threshold, and the log of each increment
    between consecutive thresholds, which keeps the thresholds ordered.
    """

    ranks: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert the parameter vector into weights and thresholds."""
        weights, threshold_params = np.split(
            parameters, [len(parameters) - self.ranks.max()]
        )
        return weights, np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the gradient of the L2-regularised negative log-likelihood."""
        weights, thresholds = self.unpack(parameters)
        scores = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.ranks)
        )
        bounds = np.array([-np.inf, *thresholds, np.inf])
        # A grade's probability is sigmoid(score - low) * sigmoid(high - score) * (1 - e^-width).
        prob_below = sigmoid(bounds[self.ranks] - scores)
        prob_above = sigmoid(scores - bounds[self.ranks + 1])
        width_term = (1 / np.expm1(np.minimum(np.diff(bounds), 500)))[self.ranks]
        weight_grad = np.bincount(
            self.columns,
            self.values * (prob_above - prob_below)[self.rows],
            len(weights),
        )
        threshold_grad = (
            np.bincount(self.ranks, prob_below + width_term)[1:]
            - np.bincount(self.ranks, prob_above + width_term)[:-1]
        )
        threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return np.append(weight_grad + RIDGE * weights, threshold_param_grad)

    def fit(
        self, num_features: int, num_steps: int = 300
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit ``num_features`` weights and the thresholds by penalised maximum likelihood."""
        cumulative_probs = np.cumsum(np.bincount(self.ranks))[:-1] / len(self.ranks)
        thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
        initial_params = np.concatenate(
            [np.zeros(num_features), thresholds[:1], np.log(np.diff(thresholds))]
        )
        lasso = LASSO * (np.arange(len(initial_params)) < num_features)
        return self.unpack(
            adam(self.gradient, initial_params, num_steps, rate=0.3, lasso=lasso)
        )


def _should_keep(rating: Column, min_probability: float) -> Column:
    return F.coalesce(rating["tail_probability"] >= min_probability, F.lit(True))


def _known_features(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Filter ``hashed_features`` to the sorted ``vocabulary`` and map each hash to its index."""
    text_idx, features, values = hashed_features(texts)
    # A lookup table of hash prefixes filters out most features before the binary search.
    prefix_filter = np.zeros(1 << 18, bool)
    prefix_filter[vocabulary >> HASH_BITS - 18] = True
    candidates = np.flatnonzero(prefix_filter[features >> HASH_BITS - 18])
    col_idx = np.searchsorted(vocabulary, features[candidates])
    is_match = vocabulary.take(col_idx, mode="clip") == features[candidates]
    return (
        text_idx[candidates[is_match]],
        col_idx[is_match],
        values[candidates[is_match]],
    )


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by a chi-squared test against the grade, and their scale factors.

    Scale factors lie between 0 and 1, and cause weaker features to be regularised more strongly.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=1 << 22):
            text_idx, features, _ = count_pairs(*hashed_features(batch["text"])[:2])
            grade, feature, doc_counts = count_pairs(
                batch["grade"].to_numpy()[text_idx], features
            )
            yield pa.record_batch(
                {"grade": grade, "feature": feature, "texts": doc_counts}
            )

    num_examples = sum(grade_counts.values())
    doc_frequency = F.sum("texts")
    expected = {
        grade: doc_frequency * (count / num_examples)
        for grade, count in grade_counts.items()
    }
    observed = {
        grade: F.sum(F.expr(f"IF(grade = {grade}, texts, 0)")) for grade in grade_counts
    }
    # Add one to the denominator so that very rare features do not get inflated scores.
    chi_squared = sum(
        (observed[g] - expected[g]) ** 2 / (expected[g] + 1)
        for g in sorted(grade_counts)
    )
    top_features = (
        examples.mapInArrow(
            count_doc_frequencies, "grade long, feature long, texts long"
        )
        .groupBy("feature")
        .agg(chi_squared.alias("statistic"))
        .orderBy(F.desc("statistic"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    scores = top_features["statistic"].to_numpy()
    return top_features["feature"].to_numpy(), scores / (scores + 10 * scores.min() + 1)
