"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import hashlib
import json
import os
from array import array
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coinassay.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from coinassay.llm.word_cache import TRAILING_PUNCTUATION, WordCache

# Operators output token ids as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_TEXTS_PER_CALL = 256
_WORDS_PER_LINE = 64

# Normalizers and initial pre-tokenizers for which a word's ids never depend on its neighbours.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class Encoder:
    """Encodes full texts without the tokenizer's special tokens and appends `end_id` to each.

    The file is read on the driver, so executors need no copy. If the tokenizer discards whitespace,
    texts are encoded word by word and the ids of common words are cached.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self.end_id = end_id
        self.id_count = 1 + max(end_id, *_get_all_token_ids(definition))
        self._by_word = _supports_per_word_encoding(definition)
        self._ends_word = np.isin(
            np.arange(self.id_count), _get_word_end_ids(definition)
        )
        self.dtype = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        self.sha256 = hashlib.sha256(self._definition.encode()).hexdigest()

    def __getstate__(self) -> dict:
        """Exclude the word cache and the loaded tokenizer from the state sent to executors."""
        return {
            k: value
            for k, value in vars(self).items()
            if k not in ("_cache", "_tokenizer")
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of `dtype` token ids."""
        if self._by_word:
            ids, offsets = self._cache.encode(texts, self._tokenize_words)
        else:
            ids, offsets = self._tokenize(texts)
        terminated_ids = np.insert(ids, offsets[1:], self.end_id)
        return pack_token_ids(
            terminated_ids, offsets + np.arange(len(offsets)), self.dtype
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self.dtype)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                offsets.append(len(ids))
        return np.array(ids, self.dtype), np.array(offsets)

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize like `_tokenize`, at half the cost if the vocabulary has end-of-word markers.

        Alphabetic words are joined into lines and encoded together. Each produces at least one
        end-of-word token, so if there are as many such tokens as words, they mark the boundaries.
        """
        is_alpha = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        alpha_words = words.filter(is_alpha).cast(pa.string())
        lines = to_list_array(
            alpha_words,
            np.append(
                np.arange(0, len(alpha_words), _WORDS_PER_LINE), len(alpha_words)
            ),
        )
        ids, _ = self._tokenize(pc.binary_join(lines, " "))
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(alpha_words):
            return self._tokenize(words)
        other_ids, other_offsets = self._tokenize(words.filter(~is_alpha))
        offsets = np.concatenate([[0], word_ends, len(ids) + other_offsets[1:]])
        inverse_order = np.argsort(np.argsort(~is_alpha, kind="stable"))
        sizes = np.diff(offsets)[inverse_order]
        return np.concatenate([ids, other_ids])[
            concat_ranges(offsets[inverse_order], sizes)
        ], sizes_to_offsets(sizes)


def unpack_token_ids(
    encoded: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values of `dtype` token ids into a flat id array and its offsets."""
    data, byte_offsets = flatten_bytes(encoded)
    return data.view(dtype), byte_offsets // dtype.itemsize


def pack_token_ids(
    ids: np.ndarray, offsets: np.ndarray, dtype: np.dtype = ID_TYPE
) -> pa.Array:
    """Pack each segment of token ids into one binary value of `dtype` integers."""
    offsets_buffer = pa.array(offsets * dtype.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(ids.astype(dtype, copy=False))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _get_all_token_ids(definition: dict) -> list[int]:
    vocabulary = definition["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return [*ids, *(token["id"] for token in definition["added_tokens"])]


def _supports_per_word_encoding(definition: dict) -> bool:
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"]
    if not pre_tokenizer or definition["model"].get("dropout"):
        return False
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    added_token_chars = "".join(
        token["content"] for token in definition["added_tokens"]
    )
    return (
        all(step in _WORDWISE_STEPS for step in [*normalizers, first_step])
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            character.isspace() or character in TRAILING_PUNCTUATION
            for character in added_token_chars
        )
    )


def _get_word_end_ids(definition: dict) -> list[int]:
    """Return the end-of-word token ids, or an empty list if a word might not produce one."""
    suffix = definition["model"].get("end_of_word_suffix")
    if not suffix or "ByteLevel" not in json.dumps(definition["pre_tokenizer"]):
        return []
    suffixed_ids = [
        token_id
        for token, token_id in definition["model"]["vocab"].items()
        if token.endswith(suffix)
    ]
    return suffixed_ids + [token["id"] for token in definition["added_tokens"]]
