"""Detect periodic runs (consecutive repeats) in text and collapse each to a single period.

A square is a word sequence immediately followed by itself. Words are processed one at a time. Each
completed block of 2^k words registers a catcher at its end, which detects squares centred there
whose period is less than twice the block size. A run of three periods has more consecutive centres
than its period length, so at least one catcher detects it. Only about 2 log n catchers are active
at a time.

A detected square stays open while each new word equals the word one period earlier. Later squares
with the same period are merged into it, so it is a maximal run by the time it closes.
"""

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tagloom.llm import batches

MIN_WORDS = 24
MIN_REPEATS = 3

_HASH_MODULUS = 2**61 - 1
_HASH_BASE = 0x1F3D5B79A3C4E681
_RUNS_SCHEMA = (
    "runs array<struct<start long, length long, period long>>, collapsed string"
)


class PeriodicRun(NamedTuple):
    start: int
    length: int
    period: int


class SquareCatcher:
    """Online detector for runs of three or more periods. Words may arrive in chunks of any size."""

    def __init__(self, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS):
        self._min_words = min_words
        self._min_repeats = min_repeats
        # Even the shortest run has this many consecutive centres, so smaller blocks need no catcher.
        self._least_block = 1 << (min_words // 3 + 1).bit_length() - 1
        self._words: list[Hashable] = []
        # End positions of the blocks that have a catcher, keyed by the block's last word.
        self._catchers: dict[Hashable, list[int]] = {}
        # Start position of each open square, keyed by period.
        self._open: dict[int, int] = {}
        self._closed: list[PeriodicRun] = []
        self._prefixes, self._powers = [0], [1]

    def extend(self, new_words: Iterable[Hashable]) -> "SquareCatcher":
        words = self._words
        catchers = self._catchers
        block_mask = self._least_block - 1
        for n_words, word in enumerate(new_words, len(words) + 1):
            if self._open:
                self._advance(word)
            words.append(word)
            if word in catchers:
                self._wake(word)
            if not n_words & block_mask:
                catchers.setdefault(word, []).append(n_words)
        return self

    def _advance(self, word: Hashable) -> None:
        """Close the open squares that ``word`` does not extend."""
        words = self._words
        for period in [period for period in self._open if words[-period] != word]:
            start = self._open.pop(period)
            self._closed.append(PeriodicRun(start, len(words) - start, period))

    def _wake(self, word: Hashable) -> None:
        """Check each catcher whose block ends in ``word`` for a square, and drop expired ones."""
        words, active_centres = self._words, []
        for centre in reversed(self._catchers.pop(word)):
            period = len(words) - centre
            if period < 2 * (centre & -centre) and period <= centre:
                active_centres.append(centre)
                if words[centre] == words[centre - period]:
                    self._catch(centre, period)
        if active_centres:
            self._catchers[word] = active_centres[::-1]

    def _catch(self, centre: int, period: int) -> None:
        words, start = self._words, centre - period
        for open_period, open_start in self._open.items():
            if open_start <= centre and period % open_period == 0:
                return
        if (
            self._may_be_square(centre, period)
            and words[start:centre] == words[centre:]
        ):
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            self._open[period] = start

    def _may_be_square(self, centre: int, period: int) -> bool:
        """Compare the rolling hashes of the two halves to reject long near-matches cheaply."""
        prefixes, powers = self._prefixes, self._powers
        for word in self._words[len(prefixes) - 1 :]:
            prefixes.append((prefixes[-1] * _HASH_BASE + hash(word)) % _HASH_MODULUS)
            powers.append(powers[-1] * _HASH_BASE % _HASH_MODULUS)
        start_hash = prefixes[centre - period]
        centre_hash = prefixes[centre]
        end_hash = prefixes[-1]
        return (
            end_hash - centre_hash - (centre_hash - start_hash) * powers[period]
        ) % _HASH_MODULUS == 0

    def runs(self) -> list[PeriodicRun]:
        """Return the runs found so far, sorted by start and then period."""
        n_words, runs_by_span = len(self._words), {}
        open_runs = (
            PeriodicRun(start, n_words - start, period)
            for period, start in self._open.items()
        )
        for run in sorted(
            [*self._closed, *open_runs], key=lambda run: (run.start, run.period)
        ):
            if run.length >= max(self._min_words, self._min_repeats * run.period):
                # Deduplicate: the same span may also be detected at a multiple of its period.
                runs_by_span.setdefault((run.start, run.length), run)
        return list(runs_by_span.values())


def _collapse_runs(words: list[bytes], runs: Sequence[PeriodicRun]) -> list[bytes]:
    collapsed, position = [], 0
    for skip_start, skip_end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        collapsed += words[position:skip_start]
        position = max(position, skip_end)
    return collapsed + words[position:]


def find_periodic_runs(
    docs: DataFrame, *, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add the periodic ``runs`` found in each full ``text``, and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a
    ``start``, a ``length`` and its smallest ``period``. Runs are maximal and span at least
    ``min_words`` words and ``min_repeats`` periods. They may overlap or nest, and are sorted by
    start and then period. The collapsed text drops every word of a run after its first period and
    joins the remaining words with spaces.

    Requires no shuffle, and takes about n log n steps for n words in the worst case. A null or
    blank text has no runs and collapses to an empty string. All rows are returned, including
    duplicates, an empty table returns no rows, and existing columns with either name are replaced.
    """
    if min_words < 1 or min_repeats < 3:
        raise ValueError("min_words must be positive, and min_repeats at least 3")

    def process_batch(texts: pa.Array):
        runs_per_text, collapsed = [], []
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
            words = text.split()
            runs_per_text.append(
                SquareCatcher(min_words, min_repeats).extend(words).runs()
            )
            collapsed.append(b" ".join(_collapse_runs(words, runs_per_text[-1])))
        return runs_per_text, collapsed

    return batches.add_columns(docs, ["text"], process_batch, _RUNS_SCHEMA)
