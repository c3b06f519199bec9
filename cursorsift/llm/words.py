"""Vectorized tokenization and word hashing for batches of texts."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from cursorsift.llm.batches import lengths_to_offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to mix the bits of unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def word_letter(character: str) -> int:
    """Return the lowercase code point of a letter, digit or combining mark, or 0 for delimiters."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LNM" else 0
    )


class Characters:
    """NFKC-normalized, newline-terminated texts stored as one array of code points."""

    def __init__(self, texts: Sequence[str]):
        normalized = [unicodedata.normalize("NFKC", text) + "\n" for text in texts]
        self.codes = code_points("".join(normalized)).astype(np.intp)
        self.offsets = lengths_to_offsets([len(text) for text in normalized])
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def map(self, func: Callable[[str], int], dtype: type = bool) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup_table.take(self.codes)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


class Words:
    """Word tokens, defined as runs of non-zero codes in ``letters`` (one code per character).

    ``offsets`` holds the index of each text's first word.
    """

    def __init__(self, characters: Characters, letters: np.ndarray | None = None):
        letters = characters.map(word_letter, np.uint32) if letters is None else letters
        is_word_char = letters != 0
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        self.offsets = np.searchsorted(boundaries[::2], characters.offsets)
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._starts = lengths_to_offsets(self._lengths)[:-1]

        # A word hash sums (position, letter) hashes, so the cumulative sum also gives prefix hashes.
        letters = letters[is_word_char].astype(np.int64)
        positions = np.arange(len(letters)) - np.repeat(self._starts, self._lengths)
        self._sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(
            mix64((positions << 21 | letters).view(np.uint64)), out=self._sums[1:]
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` letters."""
        lengths = (
            self._lengths
            if prefix_length is None
            else np.minimum(self._lengths, prefix_length)
        )
        return self._sums[self._starts + lengths] - self._sums[self._starts]

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1
