"""Words and lines of text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LANGUAGE = "en"
WORD_CHARACTERS = r"\p{L}\p{N}"
_LINE_END = r"\r\n|\r|\n"


def words(text: Column | str) -> Column:
    """The lower-cased runs of letters and digits in a text; null for null text."""
    # Lower-casing comes second because it can add marks that would cut a word in two.
    spaced = F.regexp_replace(text, f"[^ {WORD_CHARACTERS}]+", " ")
    return F.array_remove(F.split(F.lower(spaced), " "), "")


def word_bigrams(tokens: Column) -> Column:
    """Each word joined to the next by a space. The last word has none and stays alone."""
    following = F.slice(tokens, 2, F.array_size(tokens))
    return F.zip_with(
        tokens, following, lambda word, next_word: F.concat_ws(" ", word, next_word)
    )


def language_or_default(language: Column | str) -> Column:
    return F.coalesce(language, F.lit(DEFAULT_LANGUAGE))


def split_stripped_lines(text: Column) -> Column:
    """The lines of a file without surrounding white space. A final line end adds no line."""
    lines = F.split(F.regexp_replace(text, rf"({_LINE_END})\z", ""), _LINE_END)
    stripped = F.transform(
        lines, lambda line: F.regexp_replace(line, r"(?U)^\s+|\s+\z", "")
    )
    return F.when(text == "", F.array()).otherwise(stripped)


def word_edit_distance(left: Column, right: Column) -> Column:
    """The fewest word insertions, deletions and substitutions that turn one list into another.

    Each word is spelled as one character, chosen by its first place in the left list, so that
    the built-in edit distance of strings does the work.
    """

    def character(word: Column) -> Column:
        code_point = F.array_position(left, word) + 0x10000
        return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")

    spelled = (F.array_join(F.transform(side, character), "") for side in (left, right))
    return F.levenshtein(*spelled)
