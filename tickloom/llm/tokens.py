"""Batch tokenization using a Hugging Face ``tokenizers`` definition file."""

import json
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.arrays import lengths_to_offsets, pack_bytes, ranges, unpack_bytes
from tickloom.llm.words import SPACE

# ASCII letters and digits, plus UTF-8 lead bytes that never start a whitespace character.
WORD_START = np.array([bytes([code]).isalnum() for code in range(256)])
WORD_START[0xC3:0xE1] = WORD_START[0xE4:] = True

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BatchTokenizer:
    """A much faster batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    Plain byte-level BPE never merges across the space before a word, so texts are split there and
    each distinct chunk is encoded once. Chunks of one- and two-byte characters that cannot contain
    an added token are encoded by ``tiktoken`` with the same vocabulary. Other tokenizer types
    encode each text without splitting it.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Broadcast the file so executors need no local copy. Its size bounds the broadcast."""
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        # Workers reuse broadcast values across tasks, so this dict also caches the encoders.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, offsets = unpack_bytes(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[:-2] = self._word_starts(data)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        chunks = pack_bytes(data, boundaries).dictionary_encode()

        data, dict_offsets = unpack_bytes(chunks.dictionary)
        fast_path = np.append(self._word_starts(data), False)[dict_offsets[:-1]] & (
            np.diff(dict_offsets) > 1
        )
        fallback_positions = np.flatnonzero((data >= 0xE0) | (data == ord("<")))
        fast_path[np.searchsorted(dict_offsets, fallback_positions, "right") - 1] = (
            False
        )
        encoded = (
            self._encode_words(chunks.dictionary.filter(fast_path)),
            self._encode_any(chunks.dictionary.filter(~fast_path)),
        )
        ids, sizes = map(np.concatenate, zip(*encoded, strict=True))
        index_map = (
            np.where(
                fast_path, np.cumsum(fast_path), fast_path.sum() + np.cumsum(~fast_path)
            )
            - 1
        )
        chunk_indices = index_map[chunks.indices.to_numpy()]
        token_counts = sizes[chunk_indices]
        ids = ids[ranges(lengths_to_offsets(sizes)[chunk_indices], token_counts)]
        return (
            ids,
            lengths_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)],
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        return (data[:-1] == SPACE) & WORD_START.take(data[1:]) & self._by_word

    def _encode_any(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode arbitrary chunks, returning the token ids and the token count per chunk."""
        cache = self._shared.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = Tokenizer.from_str(cache["definition"])
            cache["tokenizer"].no_truncation()
            cache["tokenizer"].no_padding()
        texts = [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
        encoding = cache["tokenizer"].encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        chunk_indices = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, "<u4"), np.bincount(
            chunk_indices, minlength=len(texts)
        )

    def _encode_words(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks that each start a word as one text. The result matches ``_encode_any``."""
        if not len(chunks):
            return self._encode_any(chunks)
        cache = self._shared.value
        if "words" not in cache:
            cache["words"] = _word_encoder(json.loads(cache["definition"]))
        (encoder, token_lengths), (data, offsets) = cache["words"], unpack_bytes(chunks)
        ids = encoder.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )


def _word_encoder(definition: dict) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Return a ``tiktoken`` encoder for the vocabulary and each token's byte length by id."""
    non_printable = (code for code in range(256) if code not in PRINTABLE)
    to_latin1 = dict(enumerate(non_printable, 256))
    vocabulary = definition["model"]["vocab"].items()
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank for token, rank in vocabulary
    }
    token_lengths = np.bincount(list(ranks.values()), list(map(len, ranks))).astype(
        np.int64
    )
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoder, token_lengths


def _is_plain_byte_level(definition: dict) -> bool:
    """Check whether a tokenizer only splits by ``SPLIT_PATTERN`` and merges in token id order."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added = definition.get("added_tokens", [])
    if (
        definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    unsupported_options = "dropout", "continuing_subword_prefix", "end_of_word_suffix"
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(model.get, unsupported_options))
        and merge_ids == sorted(set(merge_ids))
        and len(model["vocab"].keys() - {token["content"] for token in added})
        == 256 + len(merge_ids)
        and all(re.fullmatch(r"<\S+", token["content"]) for token in added)
        and not any(token["lstrip"] or token["rstrip"] for token in added)
    )
