"""Encode text with two tokenizers and align the two encodings by byte offset."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retailflow.llm.encoding import WordEncodingCache

# Storage format of an alignment: both token id arrays, plus two bits per link.
PACKED_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, a binary, b binary, ends binary"
)
ID_BITS = 32

# Bytes that byte-level vocabularies map to themselves. The rest map, in order, to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SPACE_MARKER = "▁"
_SPACE_IN_WORD_PATTERN = re.compile(r" (?:(?<!\S )|\Z)")
_MAX_CACHE_BYTES = 96 * 2**20
_CODE_DTYPE = np.dtype(np.uint32)
# Sentinel code for a word that does not round-trip byte for byte through both tokenizers.
_ALTERED_SENTINEL = np.uint32(2**32 - 1)


class Alignment(NamedTuple):
    """A text's token ids `a` and `b`, with `ends` flagging which tokens end at each link.

    A link is a pair of an A token and a B token whose byte ranges overlap. Links are stored in text
    order, and a link that ends both tokens also ends a group.
    """

    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray

    def packed(self) -> tuple:
        """Serialize the alignment to the fields of `PACKED_ALIGNMENT_SCHEMA`."""
        n_groups = np.count_nonzero(self.ends[0] & self.ends[1])
        arrays = (self.a, self.b, np.packbits(self.ends))
        return (
            len(self.a),
            len(self.b),
            n_groups,
            self.ends.shape[1],
            *(x.tobytes() for x in arrays),
        )

    @classmethod
    def unpacked(cls, n_a, n_b, _n_groups, n_links, a, b, ends) -> Alignment:
        """Deserialize an alignment from the fields of `PACKED_ALIGNMENT_SCHEMA`."""
        id_dtype = f"<u{len(a) // n_a if n_a else 1}"
        bits = np.unpackbits(np.frombuffer(ends, np.uint8), count=2 * n_links).view(
            bool
        )
        return cls(
            np.frombuffer(a, id_dtype),
            np.frombuffer(b, id_dtype),
            bits.reshape(2, n_links),
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct id pairs, as `a << ID_BITS | b`, and their link counts."""
        a_indices, b_indices = self.ends.cumsum(axis=1) - self.ends
        pair_keys = self.a[a_indices].astype(np.int64) << ID_BITS | self.b[b_indices]
        return np.unique(pair_keys, return_counts=True)

    def listing(self, id_strings: np.ndarray) -> bytes:
        """Format the groups as `a1,a2|b1;a3|b2,b3`.

        `id_strings` maps each id to its decimal digits, null-padded to leave room for a delimiter.
        """
        group_ends = self.ends.cumsum(axis=1)[:, self.ends[0] & self.ends[1]]
        run_lengths = np.diff(group_ends, prepend=0).T.ravel()
        is_b = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        ids = np.empty(len(is_b), np.intp)
        ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = self.a, self.b
        chars = id_strings[ids].view(np.uint8).reshape(len(ids), id_strings.itemsize)
        delimiters = chars[:, -1]
        run_ends = run_lengths.cumsum() - 1
        delimiters[:], delimiters[run_ends[::2]], delimiters[run_ends[1::2]] = b",|;"
        return chars.tobytes().translate(None, b"\0")[:-1]


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level `tokenizers` vocabulary (A) and a SentencePiece model (B) that prepends a space.

    With `word_by_word`, a task encodes each word once and caches the result. This is several times
    faster, and exact as long as no token in either vocabulary has a space after another character.
    """

    a_definition: str
    b_model: bytes
    word_by_word: bool = False

    @classmethod
    def from_files(
        cls, a_path: str, b_path: str, word_by_word: bool = False
    ) -> TokenizerPair:
        """Load both tokenizer files on the driver; executors do not need access to them."""
        definition = Path(a_path).read_text(encoding="utf-8")
        return cls(definition, Path(b_path).read_bytes(), word_by_word)


class Aligner:
    """Loads a tokenizer pair inside a task and aligns texts with it."""

    def __init__(self, tokenizers: TokenizerPair):
        # Spark allocates one core per task, so a tokenizer thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(tokenizers.a_definition)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=tokenizers.b_model)
        # Both vocabularies share one code space: a B token's code is its id offset by `_first_b`.
        self._first_b = self._a.get_vocab_size()
        self._spellings = _decode_byte_level_vocab(
            self._a
        ) + _decode_sentencepiece_vocab(self._b)
        self._sizes = np.array([len(token_bytes) for token_bytes in self._spellings])
        self._id_type = np.min_scalar_type(
            max(self._first_b, len(self._b))
        ).newbyteorder("<")
        self._words = WordEncodingCache(_words, self._encode_each, _MAX_CACHE_BYTES)
        self._word_by_word = tokenizers.word_by_word

    def align(self, texts: pa.Array) -> Iterator[Alignment]:
        """Align each text with a space prepended. The alignment is empty unless both round-trip."""
        if self._word_by_word:
            return map(self._aligned, self._words.encode(texts))
        return (self._aligned(*self._codes([text.as_py()])) for text in texts)

    def _aligned(self, packed: bytes) -> Alignment:
        codes = np.frombuffer(packed, _CODE_DTYPE)
        if codes.max(initial=0) == _ALTERED_SENTINEL:
            codes = codes[:0]
        a = codes.compress(codes < self._first_b)
        b = codes.compress(codes >= self._first_b)
        a_ends = self._sizes.take(a).cumsum()
        b_ends = self._sizes.take(b).cumsum()
        ends = np.zeros((2, a_ends.max(initial=0) + 1), bool)
        ends[0][a_ends] = ends[1][b_ends] = True
        ids = a.astype(self._id_type), (b - self._first_b).astype(self._id_type)
        return Alignment(*ids, ends.compress(ends[0] | ends[1], axis=1))

    def _encode_each(self, words: list[str]) -> pa.Array:
        # Trailing whitespace on a text's last word could merge with the next word in the batch.
        words = [word.replace(_SPACE_MARKER, " ") for word in words]
        boundaries = {0, len(words)} | {
            end for end, word in enumerate(words, 1) if not word[-1:].strip()
        }
        batches = (words[start:end] for start, end in pairwise(sorted(boundaries)))
        return pa.array(
            [codes for batch in batches for codes in self._codes(batch)], pa.binary()
        )

    def _codes(self, words: list[str]) -> list[bytes]:
        """Return each word's packed codes, batching the words into one call per tokenizer.

        A word that does not round-trip is encoded as `_ALTERED_SENTINEL`.
        """
        text = " ".join(words)
        a = self._a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = [self._first_b + token_id for token_id in self._b.encode(text)]
        decode_token = self._spellings.__getitem__
        if (
            not b"".join(map(decode_token, a))
            == b" " + text.encode()
            == b"".join(map(decode_token, b))
        ):
            if len(words) == 1:
                return [_ALTERED_SENTINEL.tobytes()]
            return [codes for word in words for codes in self._codes([word])]
        codes = np.array(a + b, _CODE_DTYPE)
        token_ends = self._sizes.take(codes).cumsum()
        token_ends[len(a) :] -= token_ends[len(a) - 1]
        order = np.argsort(token_ends, kind="stable")
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        split_offsets = (
            np.searchsorted(token_ends[order], word_ends, side="right")
            * _CODE_DTYPE.itemsize
        )
        packed = codes[order].tobytes()
        return [
            packed[start:end] for start, end in pairwise([0, *split_offsets.tolist()])
        ]


def _words(texts: pa.Array) -> pa.ListArray:
    """Split texts on the spaces between words, replacing other spaces with B's space marker.

    A text that already contains the marker cannot round-trip through B, so it yields no words, as
    does an empty text.
    """
    strings = (text.as_py() for text in texts)
    escaped = [
        (
            _SPACE_IN_WORD_PATTERN.sub(_SPACE_MARKER, text)
            if text and _SPACE_MARKER not in text
            else None
        )
        for text in strings
    ]
    return pc.split_pattern(pa.array(escaped, pa.string()), " ")


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable)
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    def decode_piece(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:-1])
        return piece.replace(_SPACE_MARKER, " ").encode()

    return [decode_piece(token_id) for token_id in range(len(model))]
