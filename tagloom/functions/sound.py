"""WAV decoding, word segmentation and spectral matching for a single audio clip."""

import io
import struct
import wave
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Frequencies in Hz at which spectra are sampled, log-spaced across the telephone band.
_BAND_CENTRES = np.geomspace(200, 3800, 64)

# Minimum cosine similarity for a segment to match a word's spectrum; noise scores well below it.
MIN_SIMILARITY = 0.8


class AudioClip(NamedTuple):
    sample_rate: int
    channels: int
    sample_width: int
    n_frames: int
    pcm: bytes

    def samples(self) -> np.ndarray:
        """Return the samples as a frames x channels array, normalised to the range -1 to 1."""
        raw = np.frombuffer(self.pcm, np.uint8).reshape(-1, self.sample_width)
        if self.sample_width == 1:
            values = raw / 128 - 1
        else:
            # Place the bytes in the high end of an int32, which works for any sample width.
            high_bytes = raw[:, -4:]
            values = (
                np.pad(high_bytes, ((0, 0), (4 - high_bytes.shape[1], 0)))
                .ravel()
                .view("<i4")
                / 2**31
            )
        return values.reshape(self.n_frames, self.channels)


def read_clip(content: bytes | None) -> AudioClip | None:
    """Decode a PCM WAV file. Return None if it is invalid or truncated."""
    try:
        with wave.open(io.BytesIO(content or b"")) as reader:
            channels, sample_width, sample_rate, n_frames, *_ = reader.getparams()
            pcm = reader.readframes(n_frames)
    except (wave.Error, EOFError, RuntimeError, struct.error):
        return None
    is_valid = sample_rate > 0 and len(pcm) == n_frames * channels * sample_width
    return (
        AudioClip(sample_rate, channels, sample_width, n_frames, pcm)
        if is_valid
        else None
    )


def _band_spectrum(samples: np.ndarray, sample_rate: int) -> np.ndarray:
    """Return band magnitudes as a unit vector, independent of volume, sample rate and duration."""
    n_fft = max(len(samples), sample_rate // 8)
    windowed = samples * np.hamming(len(samples))[:, None]
    power = (np.abs(np.fft.rfft(windowed, n_fft, axis=0)) ** 2).sum(axis=1)
    cumulative_power = np.interp(
        _BAND_CENTRES, np.fft.rfftfreq(n_fft, 1 / sample_rate), power.cumsum()
    )
    # Smooth across neighbouring bands so that matching tolerates small pitch differences.
    band_power = np.convolve(np.diff(cumulative_power), [1, 3, 3, 1]).clip(0) + 1e-30
    return np.sqrt(band_power / band_power.sum())


@dataclass(frozen=True)
class Segmenter:
    """Splits a clip into words at pauses. Durations are in seconds."""

    frame: float = 0.004
    min_pause: float = 0.004
    min_word: float = 0.016
    # Activity threshold for a frame, as a fraction of the range from noise floor to peak RMS.
    loudness: float = 0.4

    def word_spectra(self, clip: AudioClip) -> list[np.ndarray]:
        """Return the spectrum of each word in order, or an empty list for a constant signal."""
        frame_size = max(1, round(self.frame * clip.sample_rate))
        if clip.n_frames < frame_size:
            return []
        samples = clip.samples()
        samples = samples - np.median(samples, axis=0)
        frames = samples[: len(samples) // frame_size * frame_size].reshape(
            -1, frame_size * clip.channels
        )
        rms = np.sqrt((frames**2).mean(axis=1))
        # Cap the noise floor: in a clip with no pauses, even the quietest frame is signal.
        noise_floor = min(rms.min(), rms.max() / 4)
        active_frames = np.flatnonzero(
            rms > noise_floor + self.loudness * (rms.max() - noise_floor)
        )
        pauses = np.flatnonzero(
            np.diff(active_frames) > max(1, round(self.min_pause / self.frame))
        )
        return [
            _band_spectrum(
                samples[segment[0] * frame_size : (segment[-1] + 1) * frame_size],
                clip.sample_rate,
            )
            for segment in np.split(active_frames, pauses + 1)
            if len(segment) >= max(1, round(self.min_word / self.frame))
        ]


class WordMatcher:
    """A speech recogniser that matches each segment to the word with the most similar spectrum."""

    def __init__(
        self, spectra: Mapping[str, Sequence[float]], segmenter: Segmenter = Segmenter()
    ):
        self._words = sorted(spectra)
        self._spectra = np.array([spectra[word] for word in self._words])
        self.segmenter = segmenter

    def closest(self, spectra: Sequence[Sequence[float]]) -> list[tuple[float, str]]:
        """Return (cosine distance, word) for the nearest word to each spectrum."""
        if not self._words:
            return [(1.0, "")] * len(spectra)
        similarities = (self._spectra @ spectrum for spectrum in spectra)
        return [
            (1 - scores.max(), self._words[scores.argmax()]) for scores in similarities
        ]

    def __call__(self, clip: AudioClip) -> str:
        matches = self.closest(self.segmenter.word_spectra(clip))
        return " ".join(
            word for distance, word in matches if distance <= 1 - MIN_SIMILARITY
        )
