"""Detect and redact PII: email and IP addresses, card and phone numbers, even if obfuscated."""

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tagloom.llm import batches, transducers

KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring at the start of a run of local-part characters finds the same matches in linear time.
_NEXT_EMAIL = re.compile(rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL.pattern}")
# Obfuscated addresses also need a plausible top-level domain, or "2 (at) 3.50" would match.
_TOP_LEVEL_DOMAIN = re.compile("[A-Za-z]{2}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """The location of an identifier in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield match
        position = match.end()


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in candidate.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _extract_digits(candidate: str) -> list[int]:
    return [int(character) for character in candidate if character.isdigit()]


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _find_identifiers(text: str) -> dict[str, list[re.Match]]:
    """Return the valid leftmost matches of each kind. Invalid matches are not rescanned."""
    return {
        "email": list(_find_emails(text)),
        "ip": [match for match in _IP.finditer(text) if _is_ip(match[0])],
        "card": [match for match in _CARD.finditer(text) if _is_card(match[0])],
        "phone": [
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ],
    }


def find_spans(text: str) -> list[Span]:
    """Return the identifier spans in the raw text, plus those found only after normalisation."""
    normalised, to_source_span = transducers.normalise(text)
    normalised_matches = _find_identifiers(normalised) if normalised != text else {}
    spans = []
    for kind, matches in _find_identifiers(text).items():
        plain_spans = [Span(kind, *match.span()) for match in matches]
        spans += plain_spans
        for match in normalised_matches.get(kind, ()):
            if kind == "email" and not _TOP_LEVEL_DOMAIN.match(
                match[0].rpartition(".")[2]
            ):
                continue
            start, end = to_source_span(*match.span())
            n_preceding = bisect_right(plain_spans, start, key=lambda span: span.start)
            if not n_preceding or plain_spans[n_preceding - 1].end < end:
                spans.append(Span(kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def redact_text(text: str) -> str:
    """Replace each span with a placeholder such as ``<EMAIL>``, merging overlapping spans.

    Redacting one number can expose an adjacent one, so this repeats until no spans remain.
    """
    while spans := find_spans(text):
        parts, position = [], 0
        for kind, start, end, _ in sorted(
            spans, key=lambda span: (span.start, -span.end)
        ):
            if start >= position:
                parts += [text[position:start], f"<{kind.upper()}>"]
            position = max(position, end)
        text = "".join([*parts, text[position:]])
    return text


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[str | None, bool | None]]:
    """Pair each text with a flag indicating whether it could contain an identifier."""
    return zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, transducers.PREFILTER_PATTERN).to_pylist(),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the PII ``spans`` (``kind``, ``start``, ``end``, ``disguised``) of each full ``text``.

    Transducers normalise invisible characters, homoglyphs, spelled-out digits and substitutes for
    "@" and ".". Matches in the normalised text are mapped back to source offsets and added to the
    spans found in the raw text. Spans are sorted in `KINDS` order, then by start and end.

    Null and empty texts have no spans, and runtime is linear in text length. All rows are returned
    without a shuffle, an empty table returns no rows, and an existing ``spans`` column is replaced.
    """

    def detect_batch(texts: pa.Array):
        return (
            [
                find_spans(text) if is_candidate else []
                for text, is_candidate in _prefilter_texts(texts)
            ],
        )

    spans_schema = (
        "spans array<struct<kind string, start long, end long, disguised boolean>>"
    )
    return batches.add_columns(docs, ["text"], detect_batch, spans_schema)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Apply `redact_text` to each row's ``text``. Null texts and other columns are unchanged."""

    def redact_batch(texts: pa.Array):
        return (
            [
                redact_text(text) if is_candidate else text
                for text, is_candidate in _prefilter_texts(texts)
            ],
        )

    return batches.unnest_other_columns(
        batches.add_columns(
            batches.nest_other_columns(docs), ["text"], redact_batch, "text string"
        )
    )
