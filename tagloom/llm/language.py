"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram's vector is the product of its letter
vectors, each permuted by its position. A text's profile is the sum over its n-grams, and a
language's prototype is the sum over its texts. Vectors are bit-packed, so a product is an XOR.
"""

import functools
import hashlib
import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import batches
from tagloom.sources.storage import materialize
from tagloom.tasks import to_matrix

UNDETERMINED = "und"
# ISO 639 code for multiple languages.
MIXED = "mul"
DIMENSIONS = 1_024
MAX_LANGUAGES = 10_000

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_NGRAM_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in alphabetical order, each with a unit-norm row in ``prototypes``."""

    languages: list[str]
    prototypes: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        if not self.languages:
            raise ValueError("no language was learnt")
        table = pa.table({"lang": self.languages, "prototype": list(self.prototypes)})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageProfiles":
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        return cls(table["lang"].to_pylist(), to_matrix(table["prototype"]))


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Map each code point to its lowercase code point, or to 0 if it is not a letter."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.int32
    )


def _encode_ngrams(text: str | None) -> np.ndarray:
    """Encode a text's letter n-grams as integers, collapsing consecutive non-letters to a space."""
    padded = f" {unicodedata.normalize('NFC', text or '')} "
    letters = _build_lowercase_table().take(
        np.frombuffer(padded.encode("utf-32-le"), np.int32)
    )
    letters = letters[np.append(True, (letters[1:] | letters[:-1]) > 0)].astype(
        np.int64
    )
    ngrams = letters
    for position in range(1, _NGRAM_SIZE):
        ngrams = ngrams[:-1] << _LETTER_BITS | letters[position:]
    return ngrams


class _HypervectorSpace:
    """Letter vectors of a given dimension, seeded by code point so they match across tasks."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self._rows = np.full(2**_LETTER_BITS, -1, np.int32)
        self._permuted = np.empty((_NGRAM_SIZE, 0, dimensions // 8), np.uint8)

    def _rows_of(self, letters: np.ndarray) -> np.ndarray:
        if (unseen := self._rows[letters] < 0).any():
            new_letters = np.unique(letters[unseen])
            seeds = (hashlib.shake_128(b"%d" % letter) for letter in new_letters)
            random_bytes = b"".join(seed.digest(self.dimensions // 8) for seed in seeds)
            vectors = np.frombuffer(random_bytes, np.uint8).reshape(
                len(new_letters), -1
            )
            permuted = [
                np.roll(vectors, position, axis=1) for position in range(_NGRAM_SIZE)
            ]
            self._rows[new_letters] = self._permuted.shape[1] + np.arange(
                len(new_letters)
            )
            self._permuted = np.concatenate([self._permuted, permuted], axis=1)
        return self._rows[letters]

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        positions = np.arange(_NGRAM_SIZE)[:, None]
        rows = self._rows_of(ngrams >> positions * _LETTER_BITS & 2**_LETTER_BITS - 1)
        return np.bitwise_xor.reduce(self._permuted[positions, rows], axis=0)

    def bundle(self, ngrams: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors, using integer arithmetic so the result is order-independent."""
        distinct, counts = np.unique(ngrams, return_counts=True)
        negative_counts = np.zeros(self.dimensions, np.int64)
        for start in range(0, len(distinct), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            bits = np.unpackbits(self._bind(distinct[batch]), axis=1)
            negative_counts += np.einsum(
                "g,gd->d", counts[batch].astype(np.int32), bits
            )
        return len(ngrams) - 2 * negative_counts


@functools.lru_cache(maxsize=1)
def _get_space(dimensions: int) -> _HypervectorSpace:
    return _HypervectorSpace(dimensions)


def compute_profile(text: str | None, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Return the sum of a text's n-gram vectors, or all zeros if it contains no letters."""
    return _get_space(dimensions).bundle(_encode_ngrams(text))


def fit_profiles(
    docs: DataFrame, *, dimensions: int = DIMENSIONS, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Aggregate the ``text`` of all rows into one prototype per ``lang``.

    Tasks emit one partial sum per language and slice, so a dominant language does not cause skew.
    Rows with no language or no letters are ignored, duplicate rows count every time, and empty
    input gives no languages. Raises ValueError if ``lang`` has more than ``max_languages`` distinct
    values, since the column then probably does not hold language labels.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64")

    def bundle_by_language(languages: pa.Array, texts: pa.Array):
        ngrams_by_lang = defaultdict(list)
        for language, text in zip(languages.to_pylist(), texts.to_pylist()):
            if len(ngrams := _encode_ngrams(text)):
                ngrams_by_lang[language].append(ngrams)
        sums = [
            _get_space(dimensions).bundle(np.concatenate(ngrams))
            for ngrams in ngrams_by_lang.values()
        ]
        return list(ngrams_by_lang), sums

    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    sums = (
        batches.map_slices(
            labelled, bundle_by_language, "lang string, bundle array<long>"
        )
        .select("lang", F.posexplode("bundle").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    sums = materialize(sums, "prototypes")
    if sums.count() > max_languages * dimensions:
        raise ValueError(
            f"lang has over {max_languages} values; raise max_languages if it should"
        )
    table = sums.toArrow().sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = table["value"].to_numpy().reshape(-1, dimensions).astype(float)
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(table["lang"].to_pylist()[::dimensions], prototypes)


def fit_corpus_profiles(docs: DataFrame) -> LanguageProfiles:
    """Run `fit_profiles` on a corpus in which some or all rows may have no ``lang``.

    Unlabelled texts form a separate `MIXED` prototype, so a language that is common among them is
    recognized even if it never appears as a label.
    """
    label = (
        F.col("lang").cast("string")
        if "lang" in map(str.lower, docs.columns)
        else F.lit(None)
    )
    return fit_profiles(
        docs.select("text", F.coalesce(label, F.lit(MIXED)).alias("lang"))
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add each full ``text``'s nearest language as ``lang_pred`` and cosine similarity as ``score``.

    Negative similarities are clipped to 0, and ties are broken alphabetically. Texts that are null
    or contain no letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    All rows are returned. Existing ``lang_pred`` and ``score`` columns are replaced.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(text: str | None) -> tuple[str, float]:
        languages = profiles_bc.value.languages
        prototypes = profiles_bc.value.prototypes
        profile = compute_profile(text, prototypes.shape[1]).astype(float)
        if not languages or not profile.any():
            return UNDETERMINED, 0.0
        cosines = prototypes @ profile / np.linalg.norm(profile)
        return languages[cosines.argmax()], min(max(cosines.max(), 0.0), 1.0)

    def predict_batch(texts: pa.Array):
        return list(zip(*map(predict, texts.to_pylist())))

    return batches.add_columns(
        docs, ["text"], predict_batch, "lang_pred string, score double"
    )


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, min_score: float | None = None
) -> DataFrame:
    """Filter to rows that `identify_language` assigns a language and at least ``min_score``.

    The default threshold is three standard deviations of the cosine similarity of random vectors,
    which rejects texts that match no known language better than chance. Rows are not modified.
    """
    if min_score is None:
        min_score = 3 / profiles.prototypes.shape[1] ** 0.5
    scored = identify_language(batches.nest_other_columns(docs), profiles)
    filtered = scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return batches.unnest_other_columns(filtered)
