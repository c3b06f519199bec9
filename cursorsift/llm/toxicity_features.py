"""Dense toxicity features: lexicon matches, pronoun proximity, capitalization and obfuscation."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pandas as pd

from cursorsift.llm.words import Characters, Words, word_letter

# Common English insults, matched even if they never appear in the training data.
INSULTS = (
    "asshole bastard bitch cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron "
    "morons pathetic scum stupid worthless"
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch euer "
    "tu toi ton ta tes vous votre vos tú usted ustedes vosotros tus"
)
# Character substitutions commonly used to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

STEM_LENGTHS = (3, 4, 5, 6)
STRONG_WEIGHT = 0.5
PRONOUN_WINDOW_WORDS = 5

# These do not scale with text length, so spurious matches cannot accumulate in long texts.
_LEXICON_FEATURES = (
    "top_weight",
    "peak_weight",
    "density",
    "sure_density",
    "strong_density",
)
FEATURES = (
    *(f"{kind}_{name}" for kind in ("word", "stem") for name in _LEXICON_FEATURES),
    "insult_density",
    "second_person_density",
    "addressed_hit_share",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "look_alike_rate",
    "stretched_letter_rate",
    "log_words",
)


def _hash_words(text: str) -> np.ndarray:
    return Words(Characters([text])).hashes()


class TokenizedTexts:
    """A batch of tokenized texts, with leetspeak characters decoded when adjacent to a letter."""

    def __init__(self, texts: Sequence[str]):
        self.characters = Characters(texts)
        self.is_letter = self.characters.map(str.isalpha)
        decoded = self.characters.map(
            lambda char: ord(LEETSPEAK_MAP.get(char, "\0")), np.uint8
        )
        self.is_masked = (decoded != 0) & (
            np.roll(self.is_letter, 1) | np.roll(self.is_letter, -1)
        )
        letters = self.characters.map(word_letter, np.uint32)
        letters[self.is_masked] = decoded[self.is_masked]
        self.words = Words(self.characters, letters)

    def terms(self) -> list[np.ndarray]:
        """Return word hashes, then prefix hashes for each stem length to match inflected forms."""
        stems = (
            self.words.hashes(length) + np.uint64(length) for length in STEM_LENGTHS
        )
        return [hashes.view(np.int64) for hashes in (self.words.hashes(), *stems)]


class Lexicon:
    """Maps terms to weights in [0, 1] that measure how strongly each indicates toxicity."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        self._terms = pd.Index(terms[weights > 0])
        self._weights = np.append(weights[weights > 0], 0.0)

    def entries(self) -> list[tuple[int, float]]:
        """Return all (term, weight) pairs."""
        return list(zip(self._terms.tolist(), self._weights.tolist()))

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Look up the weight of each term, returning 0 for out-of-vocabulary terms."""
        return self._weights[self._terms.get_indexer(terms)]


def _lexicon_features(
    words: Words, weights: np.ndarray, n_words: np.ndarray
) -> list[np.ndarray]:
    hits = np.flatnonzero(weights)
    text_indices = words.owners(hits)
    weights = weights[hits][np.lexsort((-weights[hits], text_indices))]
    ranks = np.arange(len(hits)) - np.searchsorted(text_indices, text_indices)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(n_words))

    # Peak weight is the mean of a text's top k weights, where k is 1% of its words (at least 3).
    top_k = np.maximum(n_words // 100, 3)
    return [
        sum_per_text(weights * (ranks == 0)),
        sum_per_text(weights * (ranks < top_k[text_indices])) / top_k,
        sum_per_text(weights**2) / n_words,
        sum_per_text(weights**4) / (n_words + 100),
        sum_per_text(weights >= STRONG_WEIGHT) / n_words,
    ]


def _hits_near_pronouns(
    words: Words, hits: np.ndarray, pronouns: np.ndarray
) -> np.ndarray:
    """Return the hits within ``PRONOUN_WINDOW_WORDS`` words of a pronoun in the same text."""
    text_indices = words.owners(hits)
    start = np.maximum(hits - PRONOUN_WINDOW_WORDS, words.offsets[text_indices])
    end = np.minimum(hits + PRONOUN_WINDOW_WORDS + 1, words.offsets[text_indices + 1])
    return hits[np.searchsorted(pronouns, end) > np.searchsorted(pronouns, start)]


def dense_features(texts: Sequence[str], lexicon: Lexicon) -> np.ndarray:
    """Compute one row of ``FEATURES`` from each full text. Empty texts produce all zeros."""
    tokenized = TokenizedTexts(texts)
    characters = tokenized.characters
    words = tokenized.words
    n_words = np.maximum(np.diff(words.offsets), 1)

    def count_per_text(word_indices: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(word_indices, words.offsets))

    word_hashes, *stem_hashes = tokenized.terms()
    word_weights = lexicon.weigh(word_hashes)
    stem_weights = np.maximum.reduce([lexicon.weigh(terms) for terms in stem_hashes])
    is_insult = np.isin(word_hashes, _hash_words(INSULTS).view(np.int64))
    pronouns = np.flatnonzero(
        np.isin(word_hashes, _hash_words(SECOND_PERSON_PRONOUNS).view(np.int64))
    )
    hits = np.flatnonzero(
        is_insult | (np.maximum(word_weights, stem_weights) >= STRONG_WEIGHT)
    )

    is_repeat = characters.codes == np.roll(characters.codes, 1)
    is_punctuation = characters.map(
        lambda char: unicodedata.category(char).startswith("P")
    )
    n_letters = np.maximum(characters.count(tokenized.is_letter), 1)
    return np.column_stack(
        [
            *_lexicon_features(words, word_weights, n_words),
            *_lexicon_features(words, stem_weights, n_words),
            count_per_text(np.flatnonzero(is_insult)) / n_words,
            count_per_text(pronouns) / n_words,
            count_per_text(_hits_near_pronouns(words, hits, pronouns))
            / np.maximum(count_per_text(hits), 1),
            characters.count(characters.map(str.isupper)) / n_letters,
            characters.count(characters.map(lambda char: char in "!?")) / n_words,
            characters.count(is_punctuation) / n_words,
            characters.count(tokenized.is_masked) / n_words,
            characters.count(tokenized.is_letter & is_repeat & np.roll(is_repeat, 1))
            / n_words,
            np.log(n_words),
        ]
    )
