"""Parse image headers to detect the file format, truncation and EXIF orientation."""

import struct
from typing import NamedTuple

_ORIENTATION_TAG = 0x0112
_TIFF_BYTE_ORDERS = {b"II": "<", b"MM": ">"}
# struct format codes for the TIFF field types BYTE, SHORT and LONG.
_TIFF_TYPE_FORMATS = {1: "B", 3: "H", 4: "i"}
_EXIF_PREFIX = b"Exif\0\0"
_BMP_HEADER_STRUCT = struct.Struct("<2xI4xIIii2xHI")
# BMP compression modes that store uncompressed rows: BI_RGB and BI_BITFIELDS.
_BMP_UNCOMPRESSED_MODES = (0, 3)


class ImageHeader(NamedTuple):
    file_format: str
    orientation: int | None


def _parse_exif_orientation(exif: bytes) -> int | None:
    """Return the orientation from an EXIF block, or None if it is missing or corrupt."""
    tiff = exif.removeprefix(_EXIF_PREFIX)
    try:
        byte_order = _TIFF_BYTE_ORDERS[tiff[:2]]
        (ifd_offset,) = struct.unpack_from(f"{byte_order}I", tiff, 4)
        (n_fields,) = struct.unpack_from(f"{byte_order}H", tiff, ifd_offset)
        for offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * n_fields, 12):
            tag, field_type = struct.unpack_from(f"{byte_order}HH", tiff, offset)
            if tag == _ORIENTATION_TAG:
                return struct.unpack_from(
                    byte_order + _TIFF_TYPE_FORMATS[field_type], tiff, offset + 8
                )[0]
    except (KeyError, struct.error):
        pass
    return None


def _parse_png_header(content: bytes) -> ImageHeader | None:
    offset, orientation = 8, None
    while offset + 12 <= len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        if chunk_type == b"IEND":
            return ImageHeader("png", orientation)
        if chunk_type == b"eXIf" and orientation is None:
            orientation = _parse_exif_orientation(
                content[offset + 8 : offset + 8 + length]
            )
        offset += length + 12
    return None


def _parse_jpeg_header(content: bytes) -> ImageHeader | None:
    offset, orientation = 2, None
    while offset + 4 <= len(content) and content[offset] == 0xFF:
        marker, length = struct.unpack_from(">BH", content, offset + 1)
        if marker == 0xDA:
            return (
                ImageHeader("jpeg", orientation)
                if content.rfind(b"\xff\xd9", offset) > 0
                else None
            )
        if (
            marker == 0xE1
            and orientation is None
            and content.startswith(_EXIF_PREFIX, offset + 4)
        ):
            orientation = _parse_exif_orientation(
                content[offset + 4 : offset + 2 + length]
            )
        offset += 1 if marker == 0xFF else length + 2
    return None


def _parse_bmp_header(content: bytes) -> ImageHeader | None:
    header = content[: _BMP_HEADER_STRUCT.size].ljust(_BMP_HEADER_STRUCT.size, b"\0")
    file_size, offset, dib_size, width, height, bit_depth, compression = (
        _BMP_HEADER_STRUCT.unpack(header)
    )
    if dib_size >= 40 and compression in _BMP_UNCOMPRESSED_MODES:
        # The declared size may be wrong, and decoding only a window does not detect missing rows.
        row_stride = (width * bit_depth + 31) // 32 * 4
        last_row_size = (width * bit_depth + 7) // 8
        file_size = max(
            file_size, offset + row_stride * (abs(height) - 1) + last_row_size
        )
    return ImageHeader("bmp", None) if file_size <= len(content) else None


def read_header(content: bytes | None) -> ImageHeader | None:
    """Return the header of a complete JPEG, PNG or BMP file, or None for any other input.

    Decoders silently pad truncated files, so completeness has to be checked here.
    """
    if not content:
        return None
    if content.startswith(b"\x89PNG\r\n\x1a\n"):
        return _parse_png_header(content)
    if content.startswith(b"\xff\xd8"):
        return _parse_jpeg_header(content)
    if content.startswith(b"BM"):
        return _parse_bmp_header(content)
    return None
