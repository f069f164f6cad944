"""Small synthetic image and audio files, and slow but simple reference image transforms."""

import io
import math
import struct
import wave
import zlib
from fractions import Fraction

import numpy as np


def random_rgb(width: int, height: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, (height, width, 3), np.uint8)


def exif(orientation: int, byte_order: str = "<") -> bytes:
    fields = struct.pack(f"{byte_order}HHII", 0x0100, 4, 1, 7)
    fields += struct.pack(f"{byte_order}HHIHH", 0x0112, 3, 1, orientation, 0)
    header = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        f"{byte_order}HIH", 42, 8, 2
    )
    return header + fields + bytes(4)


def png(
    values: np.ndarray, exif_block: bytes = b"", palette: np.ndarray | None = None
) -> bytes:
    """Encode greyscale, palette, RGB or RGBA values (8-bit or big-endian 16-bit) as a PNG."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            len(data).to_bytes(4)
            + chunk_type
            + data
            + zlib.crc32(chunk_type + data).to_bytes(4)
        )

    height, width, channels = np.atleast_3d(values).shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_chunk(
                b"IHDR",
                struct.pack(">IIBB3x", width, height, 8 * values.itemsize, colour_type),
            ),
            encode_chunk(b"eXIf", exif_block) if exif_block else b"",
            encode_chunk(b"PLTE", palette.tobytes()) if palette is not None else b"",
            encode_chunk(
                b"IDAT",
                zlib.compress(b"".join(b"\0" + row.tobytes() for row in values)),
            ),
            encode_chunk(b"IEND", b""),
        ]
    )


def bmp(rgb: np.ndarray) -> bytes:
    height, width, _ = rgb.shape
    data = b"".join(row.tobytes() + bytes(width % 4) for row in rgb[::-1, :, ::-1])
    header = struct.pack("<IIIIiiHH", 54 + len(data), 0, 54, 40, width, height, 1, 24)
    return b"BM" + header + bytes(24) + data


def grey_jpeg(blocks: list[list[int]], exif_block: bytes = b"") -> bytes:
    """Encode a baseline JPEG of uniform 8 x 8 blocks with the given greyscale values."""

    def encode_segment(marker: int, data: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data

    bits, previous = "", 128
    for value in np.ravel(blocks).tolist():
        delta, previous = value - previous, value
        size = abs(delta).bit_length()
        amplitude_bits = format(
            delta if delta > 0 else delta + 2**size - 1, f"0{size}b"
        )
        bits += format(size, "04b") + amplitude_bits[:size] + "0"
    bits += "1" * (-len(bits) % 8)
    size = struct.pack(">BHH", 8, 8 * len(blocks), 8 * len(blocks[0]))
    return b"".join(
        [
            b"\xff\xd8",
            encode_segment(0xE1, b"Exif\0\0" + exif_block) if exif_block else b"",
            encode_segment(0xDB, bytes([0] + [8] * 64)),
            encode_segment(0xC0, size + bytes([1, 1, 0x11, 0])),
            encode_segment(0xC4, bytes([0x00, 0, 0, 0, 9] + [0] * 12 + list(range(9)))),
            encode_segment(0xC4, bytes([0x10, 1] + [0] * 16)),
            encode_segment(0xDA, bytes([1, 1, 0, 0, 63, 0])),
            int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0"),
            b"\xff\xd9",
        ]
    )


def plain_upright(pixels: np.ndarray, orientation: int | None) -> np.ndarray:
    transposed = pixels.swapaxes(0, 1)
    by_orientation = {
        2: pixels[:, ::-1],
        3: pixels[::-1, ::-1],
        4: pixels[::-1],
        5: transposed,
        6: transposed[:, ::-1],
        7: transposed[::-1, ::-1],
        8: transposed[::-1],
    }
    return by_orientation.get(orientation, pixels)


def reference_resize(pixels: np.ndarray, width: int, height: int) -> np.ndarray:
    def compute_weights(src_size: int, dst_size: int) -> np.ndarray:
        matrix = np.zeros((dst_size, src_size))
        for i in range(dst_size):
            centre = min(
                max(Fraction(2 * i + 1, 2) * src_size / dst_size - Fraction(1, 2), 0),
                src_size - 1,
            )
            for j in {math.floor(centre), math.ceil(centre)}:
                matrix[i, j] = (1 - abs(centre - j)) * 2 * dst_size
        return matrix

    row_weights = compute_weights(pixels.shape[0], height)
    col_weights = compute_weights(pixels.shape[1], width)
    sums = np.dstack(
        [row_weights @ pixels[:, :, channel] @ col_weights.T for channel in range(3)]
    )
    return (
        (sums.astype(np.int64) + 2 * width * height) // (4 * width * height)
    ).astype(np.uint8)


def reference_cap_size(pixels: np.ndarray, max_side: int = 1600) -> np.ndarray:
    scale = min(Fraction(max_side, max(pixels.shape[:2])), 1)
    height, width = (max(1, int(side * scale)) for side in pixels.shape[:2])
    return reference_resize(pixels, width, height)


def reference_center_crop(pixels: np.ndarray) -> np.ndarray:
    offsets = np.arange(min(pixels.shape[:2])) - min(pixels.shape[:2]) // 2
    return pixels[
        np.ix_(pixels.shape[0] // 2 + offsets, pixels.shape[1] // 2 + offsets)
    ]


def plain_model_input(bgr: np.ndarray, orientation: int | None = None) -> np.ndarray:
    cropped = reference_center_crop(reference_cap_size(plain_upright(bgr, orientation)))
    return reference_resize(cropped, 256, 256)[15:242, 15:242]


def reference_cell_means(rgb: np.ndarray, orientation: int | None = None) -> np.ndarray:
    pixels = plain_model_input(rgb[:, :, ::-1], orientation)
    offsets = range(0, 224, 32)
    return np.array(
        [
            pixels[y : y + 32, x : x + 32, c].mean()
            for c in range(3)
            for y in offsets
            for x in offsets
        ]
    )


def wav(samples: np.ndarray, sample_rate: int = 8000, width: int = 2) -> bytes:
    """Encode samples between -1 and 1, one column per channel, as a PCM WAV file."""
    pcm = np.round(np.asarray(samples) * 2 ** (8 * width - 1)).astype("<i8") + 128 * (
        width == 1
    )
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams(
            (1 if pcm.ndim == 1 else pcm.shape[1], width, sample_rate, 0, "NONE", "")
        )
        writer.writeframes(
            pcm.ravel().view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
        )
    return buffer.getvalue()


WORD_FREQUENCIES = {
    "lamp": (400, 1500),
    "fan": (700, 1500),
    "on": (400, 2400),
    "off": (1000, 2900),
}


def synthesize_speech(
    text: str, sample_rate: int = 8000, pitch: float = 1.0, volume: float = 0.3
) -> np.ndarray:
    """Generate audio samples that encode each word as a pair of tones followed by a pause."""
    times = np.arange(int(0.06 * sample_rate)) / sample_rate
    pause = np.zeros(int(0.02 * sample_rate))
    waveforms = (
        sum(np.sin(2 * np.pi * pitch * freq * times) for freq in WORD_FREQUENCIES[word])
        * volume
        / 2
        for word in text.split()
    )
    return np.concatenate(
        [segment for waveform in waveforms for segment in (waveform, pause)]
    )
