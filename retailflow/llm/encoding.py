"""Batch encoding of texts into packed token ids with a `tokenizers` vocabulary."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 * 2**20
_MAX_BATCH_BYTES = 5 * 2**20
_WORDS_AT_ONCE, _TEXTS_AT_ONCE = 256, 64
_SEPARATOR = "^"


class WordEncodingCache:
    """Encodes texts word by word, using a size-limited cache of previously encoded words.

    `split_words` splits texts into words, and `encode_words` returns the packed ids of each word.
    """

    def __init__(
        self,
        split_words: Callable[[pa.Array], pa.ListArray],
        encode_words: Callable[[list[str]], pa.Array],
        max_bytes: int,
    ):
        self._split = split_words
        self._encode_each = encode_words
        self._max_bytes = max_bytes
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text."""
        sizes = pc.binary_length(texts).to_numpy()
        batch_starts = np.unique(
            (sizes.cumsum() - sizes) // _MAX_BATCH_BYTES, return_index=True
        )[1]
        for start, end in pairwise([*batch_starts, len(texts)]):
            yield from self._by_words(texts[start:end])
            pa.default_memory_pool().release_unused()

    def _by_words(self, texts: pa.Array) -> Iterator[bytes]:
        words, offsets = _dictionary_encode_words(self._split(texts))
        ids_by_word = self._look_up(words.dictionary.cast(pa.string()))
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            batch_offsets = offsets[start : start + _TEXTS_AT_ONCE + 1]
            batch_ids = ids_by_word.take(
                words.indices[batch_offsets[0] : batch_offsets[-1]]
            )
            ids_by_text = pa.ListArray.from_arrays(
                batch_offsets - batch_offsets[0], batch_ids
            )
            yield from pc.binary_join(ids_by_text, b"").to_pylist()

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        # This argument order makes Arrow build its hash table from the smaller array.
        input_indices = pc.index_in(self._known["word"], distinct_words)
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        pa.default_memory_pool().release_unused()
        starts = range(0, len(new_words) + 1, _WORDS_AT_ONCE)
        # Convert via NumPy to avoid creating an Arrow scalar for each string.
        batches = (
            new_words[start : start + _WORDS_AT_ONCE].to_numpy(zero_copy_only=False)
            for start in starts
        )
        new_ids = pa.concat_arrays(
            self._encode_each(batch.tolist()) for batch in batches
        )
        all_ids = pa.concat_arrays(
            [*self._known["ids"].filter(input_indices.is_valid()).chunks, new_ids]
        )
        if (
            len(new_words)
            and self._known.nbytes + new_words.nbytes + new_ids.nbytes
            <= self._max_bytes
        ):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


class Encoder:
    """A lazily loaded tokenizer."""

    def __init__(self, definition: str):
        self._definition = definition
        self._kept_sizes: dict[str, bool] = {" ": True}
        self._words = WordEncodingCache(
            pc.ascii_split_whitespace, self._encode_each, _MAX_CACHE_BYTES
        )

    def whole(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode each full text into packed token ids, without special tokens."""
        return (self._encode(text.as_py()).tobytes() for text in texts)

    def by_words(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode texts word by word, for tokenizers that drop whitespace and never merge across it."""
        return self._words.encode(texts)

    def _encode_each(self, words: list[str]) -> pa.Array:
        """Return each word's packed ids, using the cheapest strategy that finds word boundaries."""
        for strategy in (self._parted_by_size, self._parted_at_separator):
            if (encoded := strategy(words)) is not None:
                return encoded
        return pa.array([self._encode(word).tobytes() for word in words], pa.binary())

    def _parted_by_size(self, words: list[str]) -> pa.Array | None:
        """Encode words in one call and split by byte length, or return None if lengths differ."""
        text = " ".join(words)
        if not (
            unicodedata.is_normalized("NFC", text)
            and all(map(self._keeps_size, set(text)))
        ):
            return None
        ids = self._encode(text)
        token_offsets = np.append(0, self._token_sizes[ids].cumsum())
        word_offsets = np.cumsum([0, *map(len, map(str.encode, words))])
        split_indices = token_offsets.searchsorted(word_offsets)
        if (
            token_offsets[-1] != word_offsets[-1]
            or (token_offsets[split_indices] != word_offsets).any()
        ):
            return None
        return _pack_ids(ids, split_indices)

    def _parted_at_separator(self, words: list[str]) -> pa.Array | None:
        """Encode words in one call and split on a separator token.

        Returns None if the separator is not a single token or a word also contains that token.
        """
        separator_ids = self._encode(_SEPARATOR)
        ids = self._encode("".join(f"{word} {_SEPARATOR} " for word in words))
        word_ends = (
            np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else ()
        )
        if len(word_ends) != len(words):
            return None
        return _pack_ids(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _keeps_size(self, character: str) -> bool:
        """Return whether tokenization preserves the character's byte length."""
        if character not in self._kept_sizes:
            token_bytes = self._token_sizes[self._encode(character)].sum()
            self._kept_sizes[character] = token_bytes == len(character.encode())
        return self._kept_sizes[character]

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. All 0 unless the vocabulary is byte-level."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        if vocabulary.keys() >= set(ByteLevel.alphabet()):
            sizes[list(vocabulary.values())] = [
                len(t.removesuffix(suffix)) for t in vocabulary
            ]
        return sizes

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark gives each task one core, so a thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Sharing the system allocator lets Arrow reuse and release memory from vocabulary parsing.
        pa.set_memory_pool(pa.system_memory_pool())
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    byte_offsets = (offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _dictionary_encode_words(
    word_lists: pa.ListArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded words and the offsets that delimit each text."""
    return word_lists.flatten().dictionary_encode(), word_lists.offsets.to_numpy()
