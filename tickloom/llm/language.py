"""Identify languages with a byte-level convolutional neural network.

Filters of several widths are convolved over a fixed-length byte window, max-pooled and fed to a
softmax layer, as in Kim, "Convolutional Neural Networks for Sentence Classification" (2014).
Each text is split into windows, and the per-window probabilities are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    unpack_bytes,
)
from tickloom.llm.optimise import adam, softmax
from tickloom.llm.steps import text_or_empty
from tickloom.llm.words import slice_batches

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

WINDOW = 128
WIDTHS = (2, 3, 5)

# Pads the last window of a text. This byte never occurs in UTF-8.
PADDING = 0xFF

WINDOWS_PER_STEP = 64
WINDOWS_PER_TEXT = 4


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN: its ``languages``, number of ``filters`` per width and flat weights."""

    languages: tuple[str, ...]
    filters: int
    parameters: np.ndarray

    @classmethod
    def untrained(cls, languages: tuple[str, ...], filters: int) -> "ByteNetwork":
        """Initialise a network with small random weights from a fixed seed."""
        size = sum(WIDTHS) * 256 * filters + (len(WIDTHS) * filters + 1) * len(
            languages
        )
        return cls(
            languages,
            filters,
            np.random.default_rng(0).normal(0, 0.05, size).astype("f4"),
        )

    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the convolution kernels, the softmax weights and the softmax bias.

        The kernels have shape (taps, 256, filters). The input is one-hot, so each filter tap is a
        lookup table with one weight per byte value.
        """
        taps, dense = np.split(self.parameters, [sum(WIDTHS) * 256 * self.filters])
        dense = dense.reshape(len(WIDTHS) * self.filters + 1, len(self.languages))
        return taps.reshape(-1, 256, self.filters), dense[:-1], dense[-1]

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a feature map of shape (positions, windows, filters) for each filter width."""
        taps = iter(self.layers()[0])
        columns = np.ascontiguousarray(windows.T, np.intp)
        for width in WIDTHS:
            num_positions = len(columns) - width + 1
            feature_map = next(taps).take(columns[:num_positions], axis=0)
            for shift in range(1, width):
                feature_map += next(taps).take(
                    columns[shift : shift + num_positions], axis=0
                )
            yield feature_map

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the predicted probabilities, with shape (windows, languages)."""
        _, weights, bias = self.layers()
        pooled = [
            np.hstack([fmap.max(axis=0) for fmap in self.responses(batch)])
            for batch in np.split(
                windows, range(WINDOWS_PER_STEP, len(windows), WINDOWS_PER_STEP)
            )
        ]
        return softmax(np.maximum(np.vstack(pooled), 0) @ weights.astype(float) + bias)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss.

        Max pooling backpropagates only through each filter's argmax position.
        """
        _, weights, bias = self.layers()
        feature_maps = list(self.responses(windows))
        hidden = np.maximum(np.hstack([fmap.max(axis=0) for fmap in feature_maps]), 0)
        logit_grads = softmax(hidden @ weights + bias)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.split(
            (logit_grads @ weights.T) * (hidden > 0), len(WIDTHS), axis=1
        )
        tap_grads = []
        for width, fmap, grad in zip(WIDTHS, feature_maps, pooled_grads, strict=True):
            max_indices = fmap.argmax(axis=0)
            for shift in range(width):
                inputs = np.take_along_axis(
                    windows, max_indices + shift, axis=1
                ).astype(np.intp)
                indices = inputs * self.filters + np.arange(self.filters)
                tap_grads.append(
                    np.bincount(indices.ravel(), grad.ravel(), 256 * self.filters)
                )
        grads = [*tap_grads, (hidden.T @ logit_grads).ravel(), logit_grads.sum(axis=0)]
        return np.concatenate(grads, dtype=self.parameters.dtype)


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded byte windows (A-Z lower-cased) and each text's window offsets."""
    data, offsets = unpack_bytes(texts)
    sizes = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-sizes // WINDOW))
    windows = np.full(window_offsets[-1] * WINDOW, PADDING, np.uint8)
    lowered = np.frombuffer(data.tobytes().lower(), np.uint8)
    windows[ranges(window_offsets[:-1] * WINDOW, sizes)] = lowered
    return windows.reshape(-1, WINDOW), window_offsets


def train_language_model(
    labelled_docs: DataFrame,
    max_windows: int = 60_000,
    max_languages: int = 1000,
    filters: int = 16,
    steps: int = 1000,
) -> ByteNetwork:
    """Train a network on ``text`` and ``lang``, skipping rows with a null or with no letters.

    Training uses a sample of at most ``max_windows`` windows, balanced across the ``max_languages``
    most frequent languages. No other text is collected to the driver. Windows are sampled from
    anywhere in a text, based on its hash. Increase ``filters`` and ``steps`` for many languages.
    """
    rows = labelled_docs.select(text_or_empty(), F.col("lang").cast("string"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN))
    top_langs = (
        rows.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages)
    )
    counts = dict(top_langs.collect())
    network = ByteNetwork.untrained(tuple(sorted(counts)), filters)
    if not counts:
        return network

    quota = max_windows / WINDOWS_PER_TEXT / len(counts)
    rates = F.map_from_arrays(
        F.lit(list(counts)), F.lit([quota / n for n in counts.values()])
    )
    # A window may extend past the end of the text, as the last window does during inference.
    max_start = F.greatest(F.octet_length("text") - WINDOW // 4, F.lit(1))
    start = F.pmod("draw", max_start).cast("int") + 1
    window_hashes = F.array(
        *(F.xxhash64("hash", F.lit(i)) for i in range(WINDOWS_PER_TEXT))
    )
    sample = (
        rows.withColumn("hash", F.xxhash64("text"))
        .filter(F.pmod("hash", 1 << 32) < rates[F.col("lang")] * (1 << 32))
        .withColumn("draw", F.explode(window_hashes))
        .select(
            "draw", "lang", F.substring(F.col("text").cast("binary"), start, WINDOW)
        )
        .toDF("draw", "lang", "window")
        .distinct()
        .orderBy("draw", "lang")
        .limit(max_windows)
        .toArrow()
    )
    if not len(sample):
        return network
    windows = split_into_windows(sample["window"])[0]
    labels = pc.index_in(sample["lang"], pa.array(network.languages)).to_numpy()
    rng = np.random.default_rng(1)

    def grad_fn(parameters: np.ndarray) -> np.ndarray:
        indices = rng.integers(len(labels), size=WINDOWS_PER_STEP)
        # Randomly truncate some windows so the network also learns to classify short texts.
        lengths = rng.integers(WINDOW // 16, 3 * WINDOW, size=(WINDOWS_PER_STEP, 1))
        batch = np.where(np.arange(WINDOW) < lengths, windows[indices], PADDING)
        return replace(network, parameters=parameters).gradient(batch, labels[indices])

    return replace(
        network, parameters=adam(grad_fn, network.parameters, steps, rate=0.02)
    )


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and its probability ``score``.

    Probabilities are averaged over all windows of a text, without truncation, weighted by byte
    count. Texts that are null or have no letters get ``und`` and 0, as do all texts if the network
    has no languages. Ties are broken alphabetically. Predictions depend only on the text, so
    duplicate rows get the same result and null ids are passed through. Other columns are ignored.
    """
    languages = pa.array([UNDETERMINED, *network.languages])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores = np.zeros((len(batch), len(languages)))
            has_letters = np.asarray(
                pc.match_substring_regex(batch["text"], LETTER_PATTERN)
            )
            if network.languages and has_letters.any():
                windows, offsets = split_into_windows(batch["text"].filter(has_letters))
                sizes = (windows != PADDING).sum(axis=1)
                weights = (
                    sizes
                    / np.add.reduceat(sizes, offsets[:-1])[
                        offsets_to_parent_indices(offsets)
                    ]
                )
                weighted_probs = network.probabilities(windows) * weights[:, None]
                scores[has_letters, 1:] = np.add.reduceat(weighted_probs, offsets[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": languages.take(scores.argmax(axis=1)),
                    "score": scores.max(axis=1).round(9),
                }
            )

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    return rows.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )
