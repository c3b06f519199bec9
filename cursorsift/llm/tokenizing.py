"""Tokenization by pre-tokens: text spans whose boundaries subword merges never cross.

A pre-token is a word with its leading whitespace. A text's token ids are the concatenated ids of
its pre-tokens, so the slow subword search runs once per distinct pre-token instead of per word.
"""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from cursorsift.llm.batches import (
    list_array,
    lengths_to_offsets,
    release_memory,
    segment_sums,
)

# Non-ASCII Unicode whitespace, and the metaspace symbol that SentencePiece uses for a space.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_METASPACE = 0x2581
_UNICODE_SPACE_UTF8_CODES = [
    int.from_bytes(chr(c).encode()) for c in (*_UNICODE_SPACES, _METASPACE)
]

# Short pre-tokens with a leading but no trailing separator never merge when joined in any order.
_SEPARATOR_CHARS = r"\x00-\x20" + "".join(map(chr, (*_UNICODE_SPACES, _METASPACE)))
_JOINABLE_PATTERN = rf"(?s)\A[ \n].*[^{_SEPARATOR_CHARS}]\z"
_MAX_JOINABLE_BYTES = 64
_PRETOKENS_PER_CALL = 256

_TokenizerBackend = tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor

# Synthetic text covering each separator type, used to detect merges across pre-token boundaries.
_PROBE_TEXT = (
    "  One of the  best,  isn't it?\n\n    x = 12;\r\n\tÉté ▁ ﬁn 日本。\nend \n "
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to vocabulary file ``name`` in ``directory`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _split_before_separators(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]

    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = ((raw[1:] == ord(" ")) | (raw[1:] == ord("\n"))) & (
        raw[:-1] > ord(" ")
    )
    char_ends = np.flatnonzero(is_boundary[1:-1] & (raw[:-1] > 127))
    two_bytes = raw[char_ends - 1].astype(np.int32) << 8 | raw[char_ends]
    three_bytes = raw[char_ends - 2].astype(np.int32) << 16 | two_bytes
    is_separator = np.isin(two_bytes, _UNICODE_SPACE_UTF8_CODES) | np.isin(
        three_bytes, _UNICODE_SPACE_UTF8_CODES
    )
    is_boundary[char_ends[is_separator] + 1] = False
    is_boundary[text_offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    pretokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw)
    )
    return pretokens, np.searchsorted(boundaries, text_offsets)


class Tokenizer:
    """Wrap a ``tokenizers`` file (.json) or SentencePiece model (.model), adding no special tokens.

    The file is read on the driver and serialized with the object. Tokenizers that merge across
    whitespace are rejected. ``encode`` caches up to ``cache_size`` pre-tokens.
    """

    def __init__(self, path: str, cache_size: int = 1_500_000):
        self._model = Path(path).read_bytes()
        self._is_sentencepiece = path.endswith(".model")
        self._cache_size = cache_size
        self._forget()

        backend = self._load()
        pretokens, _ = self.split(pa.array([_PROBE_TEXT]))
        concatenated_ids = chain.from_iterable(
            self._encode_inner(backend, pretokens.to_pylist())
        )
        if list(concatenated_ids) != self._encode_whole(backend, [_PROBE_TEXT])[0]:
            raise ValueError(f"{path} does not encode a text word by word")
        self._joins = not self._is_sentencepiece and not any(
            token.rstrip for token in backend.get_added_tokens_decoder().values()
        )

    def _forget(self) -> None:
        self._known = pa.chunked_array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def _load(self) -> _TokenizerBackend:
        if self._is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(model_proto=self._model)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self._model)
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def _library(self) -> _TokenizerBackend:
        return self._load()

    def _encode_whole(
        self, backend: _TokenizerBackend, texts: list[str]
    ) -> list[list[int]]:
        if self._is_sentencepiece:
            return backend.encode(texts, num_threads=1)
        return [
            encoding.ids
            for encoding in backend.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _encode_inner(
        self, backend: _TokenizerBackend, pretokens: Sequence[str]
    ) -> list[list[int]]:
        if not self._is_sentencepiece:
            return self._encode_whole(backend, list(pretokens))
        # Prepend a newline: it never merges, and it absorbs SentencePiece's dummy prefix space.
        prefix_ids, *prefixed_ids = self._encode_whole(
            backend, [f"\n{pretoken}" for pretoken in ("", *pretokens)]
        )
        return [ids[len(prefix_ids) :] for ids in prefixed_ids]

    def _ids_of(self, pretokens: pa.Array) -> Iterator[list[list[int]]]:
        """Yield the token ids of each pre-token, in batches of ``_PRETOKENS_PER_CALL``."""
        batches = batched(pretokens.to_numpy(zero_copy_only=False), _PRETOKENS_PER_CALL)
        return (self._encode_inner(self._library, batch) for batch in batches)

    def _are_joinable(self, pretokens: pa.Array) -> np.ndarray:
        is_short = pc.binary_length(pretokens).to_numpy() <= _MAX_JOINABLE_BYTES
        matches_pattern = pc.match_substring_regex(
            pretokens, _JOINABLE_PATTERN
        ).to_numpy(zero_copy_only=False)
        return is_short & matches_pattern & self._joins

    def _ids_of_joined(self, pretokens: pa.Array) -> Iterator[pa.ListArray]:
        """Encode each batch of joinable pre-tokens as one string, then split the ids by offset.

        This amortizes the backend's per-text overhead, which is about the cost of encoding a word.
        """
        for batch in batched(
            pretokens.to_numpy(zero_copy_only=False), _PRETOKENS_PER_CALL
        ):
            encoding = self._library.encode("".join(batch), add_special_tokens=False)
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            offsets = np.searchsorted(
                token_starts, lengths_to_offsets(list(map(len, batch)))
            )
            yield list_array(np.array(encoding.ids, np.int32), offsets)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split non-null texts into a flat array of pre-tokens and each text's offset into it."""
        if self._is_sentencepiece:
            prefixed = pc.utf8_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        return _split_before_separators(texts.cast(pa.large_string()))

    def count_pieces(self, pretokens: pa.Array) -> np.ndarray:
        """Return the number of subword tokens in each pre-token."""
        return np.fromiter(
            map(len, chain.from_iterable(self._ids_of(pretokens))), np.int64
        )

    def _remember(self, unique_pretokens: pa.Array) -> np.ndarray:
        """Return the cache index of each pre-token, encoding and caching any misses."""
        if (
            len(self._known) > self._cache_size
            or self._known.nbytes > 32 * self._cache_size
        ):
            self._forget()
        # The hash table is built over the batch, which is much smaller than the cache.
        batch_indices = (
            pc.index_in(self._known, unique_pretokens).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(unique_pretokens), -1)
        cache_indices[batch_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        is_joinable = self._are_joinable(unique_pretokens.take(misses))
        misses = np.concatenate([misses[is_joinable], misses[~is_joinable]])
        num_joinable = is_joinable.sum()
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        uncached = unique_pretokens.take(misses)
        joinable_ids = self._ids_of_joined(uncached[:num_joinable])
        standalone_ids = (
            pa.array(ids, self._known_ids.type)
            for ids in self._ids_of(uncached[num_joinable:])
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *joinable_ids, *standalone_ids]
        )
        self._known = pa.chunked_array([*self._known.chunks, uncached])
        return cache_indices

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Encode each non-null text as token ids and append ``end_id``."""
        release_memory()
        pretokens, offsets = self.split(texts)
        dict_encoded = pretokens.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        piece_ids = self._known_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        lengths = segment_sums(piece_ids.value_lengths().to_numpy(), offsets)
        ids = np.insert(piece_ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
        return list_array(ids, lengths_to_offsets(lengths + 1))
