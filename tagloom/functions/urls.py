"""Column functions for building, rewriting and parsing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_url(base: Column | str, path: Column | str) -> Column:
    """Join a base URL and a path with exactly one slash."""
    slash = F.lit("/")
    return F.concat(F.rtrim(base, slash), slash, F.ltrim(path, slash))


def build_query_url(base: str, text: Column | str, encode: bool = False) -> Column:
    """Append text to ``base``, with spaces as plus signs or, if ``encode``, fully form-encoded."""
    query = F.url_encode(text) if encode else F.replace(text, F.lit(" "), F.lit("+"))
    return F.concat(F.lit(base), query)


def replace_domain(url: Column, old: Column, new: Column) -> Column:
    """Replace every literal occurrence of ``old``, unless ``old`` or ``new`` is null or empty."""
    return F.when((old != "") & (new != ""), F.replace(url, old, new)).otherwise(url)


def domain_suffixes(host: Column | str) -> Column:
    """Return the lowercase host and its parent domains, e.g. ``a.b.c``, ``b.c`` and ``c``."""
    return F.regexp_extract_all(F.lower(host), F.lit(r"(?s)(?:^|(?<=\.))(?=(.+))"), 1)


def split_url(url: Column | str) -> Column:
    """Parse ``SCHEME://HOST/REST`` into a struct of ``scheme``, ``host`` and ``path``.

    The parts are not normalized. Returns null if the URL does not match.
    """
    pattern = r"(?s)^([^/]+)://([^/]+)(/.*)"
    fields = enumerate(("scheme", "host", "path"), 1)
    parts = F.struct(
        *(F.regexp_extract(url, pattern, group).alias(name) for group, name in fields)
    )
    return F.when(F.regexp_like(url, F.lit(pattern)), parts)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase text from the first ``://`` to the next slash; empty if no ``://``."""
    return F.lower(F.regexp_extract(url, "://([^/]*)", 1))


def file_name(url: Column | str) -> Column:
    """Return the last path segment, excluding the query string and fragment."""
    return F.substring_index(F.regexp_extract(url, r"^[^?#]*", 0), "/", -1)


def parent_dir(path: Column | str) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)
