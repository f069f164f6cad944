"""Normalisation of obfuscated identifiers, with offset mapping back to the source text."""

import functools
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

import regex

# Cyrillic letters, Greek letters and punctuation, paired with their ASCII lookalikes.
_HOMOGLYPHS = (
    ("АВЕКМНОРСТХЅІЈаеорсухѕіјԁһӏԛԝ", "ABEKMHOPCTXSIJaeopcyxsijdhlqw"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu"),
    ("‐‑‒–−。", "-----."),
)
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGITS["oh"] = "0"
# Treated as digits only when adjacent to other spelled-out digits.
_AMBIGUOUS_DIGIT_NAMES = {"oh", "un"}
# TLDs used to recognise an email address around a bare "at".
_TOP_LEVEL_DOMAINS = (
    """at au be biz br ca ch cn co com de edu es eu example fr gov info io it jp mx net
    nl org pl ru se uk us""".split()
)

_AT = "(?:at|arobase|arroba)"
_DOT = "(?:dot|point|punkt|punto)"
_BRACKETED = r"[ ]?[\[({{<][ ]?(?:{})[ ]?[\])}}>][ ]?".format
_OBFUSCATED_DOT = rf"(?:{_BRACKETED(_DOT + '|[.]')}|[ ](?:{_DOT}|[.])[ ]|_{_DOT}_)"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
_DOMAIN = rf"(?:{_DOMAIN_LABEL}(?:[.]|{_OBFUSCATED_DOT})){{1,8}}(?:{'|'.join(_TOP_LEVEL_DOMAINS)})\b(?![\w.+-]*@)"
_DIGIT_NAME = "(?:" + "|".join(_DIGITS) + r")\b"

# RE2 syntax. A text that does not match contains no identifier, plain or obfuscated.
PREFILTER_PATTERN = "|".join(
    [
        r"(?i)[0-9@]|(?-i:[^\x00-\x7F\xC0-\x{17E}])",
        rf"\b(?:{'|'.join(sorted(set(_DIGITS) - _AMBIGUOUS_DIGIT_NAMES))})\b",
        rf"[\[({{<_] ?{_AT}|{_AT} [a-z0-9-]+(?:[.]\S| ?[\[({{<_]| [.] | {_DOT} )",
    ]
)


class Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class RewriteResult(NamedTuple):
    """A transducer's output text and the edits that changed its length."""

    text: str
    edits: list[Edit]

    def _source_of(self, position: int) -> tuple[int, int]:
        n_preceding = bisect_right(self.edits, position, key=lambda edit: edit.start)
        edit = self.edits[n_preceding - 1] if n_preceding else Edit(0, 0, 0, 0)
        if position < edit.end:
            return edit.source_start, edit.source_end
        source_position = position - edit.end + edit.source_end
        return source_position, source_position + 1

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._source_of(start)[0], self._source_of(end - 1)[1]


class Transducer(NamedTuple):
    """A rewrite rule that replaces each match of ``pattern`` with the result of ``replace``."""

    pattern: regex.Pattern
    replace: Callable[[str], str]

    def rewrite(self, text: str) -> RewriteResult:
        edits: list[Edit] = []

        def replace_match(match: regex.Match) -> str:
            replacement = self.replace(match[0])
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return RewriteResult(self.pattern.sub(replace_match, text), edits)


@functools.cache
def _fold_to_ascii(character: str) -> str:
    """Map a full-width, styled or homoglyph character to ASCII, or else return it unchanged."""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    folded = unicodedata.normalize("NFKC", character)
    for homoglyphs, ascii_chars in _HOMOGLYPHS:
        folded = folded.translate(str.maketrans(homoglyphs, ascii_chars))
    return folded if len(folded) == 1 and folded in string.printable else character


def _words_to_digits(names: str) -> str:
    words = regex.findall(r"\w+", names.lower())
    if _AMBIGUOUS_DIGIT_NAMES.issuperset(words):
        return names
    return "".join(_DIGITS.get(word, word) for word in words)


def _compile_transducer(pattern: str, replace: Callable[[str], str]) -> Transducer:
    return Transducer(regex.compile(pattern, regex.IGNORECASE | regex.VERBOSE), replace)


CASCADE = (
    _compile_transducer(r"\p{Cf}+", lambda _: ""),
    _compile_transducer(
        r"(?-i:[^\x00-\x7F\xC0-ž])+", lambda chars: "".join(map(_fold_to_ascii, chars))
    ),
    _compile_transducer(
        rf"\b{_DIGIT_NAME}(?:(?:,?[ ]|-){_DIGIT_NAME})*+", _words_to_digits
    ),
    _compile_transducer(r"\bplus[ ](?=[0-9])", lambda _: "+"),
    # A bare "at" needs a second signal to avoid false positives like "Find us at example.com".
    _compile_transducer(
        rf"""{_BRACKETED(_AT + "|@")} | _{_AT}_
        | [ ] (?: @ | (?-i:AT)
                | {_AT} (?=[ ](?!the[ ]|a[ ]|some[ ]|this[ ]) (?:{_DOMAIN_LABEL}[.]){{0,8}}
                            {_DOMAIN_LABEL}{_OBFUSCATED_DOT})
                | {_AT} (?<=(?:[a-z][0-9]{{1,8}}|[a-z][._][a-z0-9]{{1,32}})[ ]{_AT})
              ) [ ] (?={_DOMAIN})""",
        lambda _: "@",
    ),
    _compile_transducer(rf"(?<=[a-z0-9]){_OBFUSCATED_DOT}(?=[a-z0-9])", lambda _: "."),
)


def normalise(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Return the deobfuscated text and a function that maps its spans back to the source text."""
    rewrites = []
    for transducer in CASCADE:
        rewrites.append(transducer.rewrite(text))
        text = rewrites[-1].text

    def source_span(start: int, end: int) -> tuple[int, int]:
        for rewrite in reversed(rewrites):
            start, end = rewrite.source_span(start, end)
        return start, end

    return text, source_span
