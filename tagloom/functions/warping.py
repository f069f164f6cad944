"""Match the frames of an audio clip to word templates with dynamic time warping (DTW).

A frame is the unit-norm spectrum of a few milliseconds of audio. A template is a sequence of
`N_STATES` such vectors. A word matches by traversing all its states in order, with one or more
frames per state, which allows any speaking rate. The local cost is the cosine distance between
frame and state.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tagloom.functions.sound import AudioClip

N_STATES = 6
N_BANDS = 32

# Bands are evenly spaced on the mel scale over the telephone band, regardless of sample rate.
_LOWEST_HZ, _HIGHEST_HZ = 200, 3_800
# Cost of a frame that is not assigned to a word. Noise costs more than this against every state.
_UNMATCHED_FRAME_COST = 0.25
# Cost of starting a word. Without it, a long word would be decoded twice.
_WORD_INSERTION_PENALTY = 0.75
_MAX_BATCH_VALUES = 1_000_000


class SpectralFrames(NamedTuple):
    """A clip's per-frame ``spectra``, with the sample offset of each frame in ``starts``."""

    starts: np.ndarray
    spectra: np.ndarray


def _triangular_filterbank(n_samples: int, sample_rate: int) -> np.ndarray:
    """Return the weight of each FFT bin in each of the overlapping triangular mel bands."""

    def hz_to_mel(hertz):
        return np.log1p(hertz / 700)

    bin_mels = hz_to_mel(np.fft.rfftfreq(n_samples, 1 / sample_rate))
    centres, step = np.linspace(
        hz_to_mel(_LOWEST_HZ), hz_to_mel(_HIGHEST_HZ), N_BANDS, retstep=True
    )
    bin_mels = bin_mels[bin_mels < centres[-1] + step]
    return np.maximum(1 - np.abs(bin_mels[:, None] - centres) / step, 0)


@dataclass(frozen=True)
class FrameExtractor:
    """Split a clip into overlapping spectral frames. Durations are in seconds."""

    step: float = 0.0025
    window: float = 0.012
    # Frames below this fraction of the loudest frame's amplitude are dropped as silence.
    pause_level: float = 0.2

    def __post_init__(self):
        if not 0 < self.step <= self.window or not 0 <= self.pause_level < 1:
            raise ValueError(
                "step must be positive and at most window, and pause_level below 1"
            )

    def __call__(self, clip: AudioClip) -> SpectralFrames:
        """Extract volume-invariant frames from a clip. A constant signal yields no frames."""
        hop_length = max(1.0, self.step * clip.sample_rate)
        starts = (np.arange(int(clip.n_frames / hop_length)) * hop_length).astype(
            np.int64
        )
        if not len(starts):
            return SpectralFrames(starts, np.empty((0, N_BANDS), np.float32))
        width = max(1, round(self.window * clip.sample_rate))
        samples = clip.samples()
        padding = max(0, round((width - hop_length) / 2)), width
        samples = np.pad(samples - np.median(samples, axis=0), (padding, (0, 0)))
        windows = np.lib.stride_tricks.sliding_window_view(samples, width, axis=0)
        taper = np.hamming(width)
        filters = _triangular_filterbank(2 * width, clip.sample_rate)
        band_powers = []
        for batch in np.array_split(
            starts, len(starts) * windows[0].size // _MAX_BATCH_VALUES + 1
        ):
            bins = np.fft.rfft(windows[batch] * taper, 2 * width)[..., : len(filters)]
            band_powers.append((bins.real**2 + bins.imag**2).sum(axis=1) @ filters)
        band_powers = np.concatenate(band_powers)
        frame_powers = band_powers.sum(axis=1)
        is_active = frame_powers > self.pause_level**2 * frame_powers.max()
        spectra = np.sqrt(band_powers[is_active] / frame_powers[is_active, None])
        return SpectralFrames(starts[is_active], spectra.astype(np.float32))


def uniform_alignment(n_frames: int, n_states: int) -> np.ndarray:
    """Return the start frame of each state, assuming equal state durations."""
    return np.arange(n_states) * n_frames // n_states


def forced_alignment(spectra: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Return each state's start frame on the minimum-cost path, with at least one frame each."""
    n_frames = len(spectra)
    # path_costs[n] is the minimum cost of aligning the first n frames to the states seen so far.
    path_costs = np.append(0, np.full(n_frames, np.inf))
    backpointers = []
    for state in states:
        cumulative_costs = np.append(
            0, np.cumsum(1 - spectra @ state, dtype=np.float64)
        )
        entry_costs = (path_costs - cumulative_costs)[:-1]
        min_entry_costs = np.minimum.accumulate(entry_costs)
        backpointers.append(np.packbits(entry_costs == min_entry_costs))
        path_costs = np.append(np.inf, min_entry_costs + cumulative_costs[1:])
    start_frames = [n_frames]
    for entry_mask in reversed(backpointers):
        start_frames.append(
            np.flatnonzero(np.unpackbits(entry_mask, count=start_frames[-1]))[-1]
        )
    return np.array(start_frames[:0:-1])


def word_costs(spectra: np.ndarray, templates: np.ndarray) -> np.ndarray:
    """Return the minimum DTW cost of aligning the full frame sequence to each template."""
    costs = np.full((len(templates), N_STATES + 1), np.inf)
    costs[:, 0] = 0
    for spectrum in spectra:
        costs[:, 1:] = (
            np.minimum(costs[:, :-1], costs[:, 1:]) + 1 - templates @ spectrum
        )
        costs[:, 0] = np.inf
    return costs[:, -1]


class WordDecoder:
    """Connected-word decoder that tracks the best word sequence so far for each frame prefix."""

    def __init__(self, frames: SpectralFrames):
        self._frames = frames
        n_frames = len(frames.starts)
        self._costs = np.append(0, np.full(n_frames, np.inf))
        # Backpointers: (last word, start frame) per prefix. An empty word is an unmatched frame.
        self._last = [("", t - 1) for t in range(n_frames + 1)]

    def consider(self, words: Sequence[str], templates: np.ndarray) -> bool:
        """Run one-pass decoding (Ney, 1984) and return whether any prefix cost improved.

        Words can start at any frame and follow each other or words from earlier calls. A
        vocabulary can therefore be passed in batches, repeated until no batch improves a cost,
        with the same result as passing it all at once.
        """
        # Column 0 is the word's entry point, and the remaining columns are its states.
        costs = np.full((len(words), N_STATES + 1), np.inf)
        word_starts = np.zeros(costs.shape, np.int64)
        states = templates.reshape(-1, N_BANDS)
        improved = False
        for t, spectrum in enumerate(self._frames.spectra):
            costs[:, 0], word_starts[:, 0] = self._costs[t] + _WORD_INSERTION_PENALTY, t
            should_advance = costs[:, :-1] < costs[:, 1:]
            word_starts[:, 1:] = np.where(
                should_advance, word_starts[:, :-1], word_starts[:, 1:]
            )
            distances = 1 - (states @ spectrum).reshape(-1, N_STATES)
            costs[:, 1:] = np.minimum(costs[:, :-1], costs[:, 1:]) + distances
            best_idx = costs[:, -1].argmin()
            hypothesis = costs[best_idx, -1], words[best_idx], word_starts[best_idx, -1]
            cost, *backpointer = min(
                hypothesis, (self._costs[t] + _UNMATCHED_FRAME_COST, "", t)
            )
            if cost < self._costs[t + 1]:
                self._costs[t + 1], self._last[t + 1], improved = (
                    cost,
                    backpointer,
                    True,
                )
        return improved

    def _spans(self) -> list[tuple[str, int, int]]:
        spans, end = [], len(self._frames.starts)
        while end:
            word, start = self._last[end]
            if word:
                spans.append((word, start, end))
            end = start
        return spans[::-1]

    def words(self) -> list[tuple[str, int]]:
        """Return the decoded words of the whole clip as (word, start sample) pairs."""
        return [
            (word, int(self._frames.starts[start])) for word, start, _ in self._spans()
        ]

    def sounds(self) -> list[np.ndarray]:
        """Return the spectra aligned to each decoded word."""
        return [self._frames.spectra[start:end] for _, start, end in self._spans()]
