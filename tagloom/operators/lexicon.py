"""Matching document tokens against manually curated lexicons."""

import functools
import operator
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.tasks import prepare_lookup_table, collect_at_most

STOP = "stop"

# Lexicons up to this size are inlined in the query as literals; larger ones are joined.
MAX_INLINE_TERMS = 5_000


def can_inline(lexicon: DataFrame, kinds: Sequence[str]) -> bool:
    """Check whether `flag_lexicon_terms` can skip the join for these kinds, as streaming requires."""
    return (
        collect_at_most(lexicon.filter(F.col("kind").isin(*kinds)), MAX_INLINE_TERMS)
        is not None
    )


def flag_lexicon_terms(
    docs: DataFrame, key: str, lexicon: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Add a boolean array ``is_<kind>`` per kind, marking which ``tokens`` are terms of that kind.

    Terms are lowercased and only match documents in the same ``language``. Rows with the same
    key must be exact duplicates.
    """
    terms = lexicon.filter(F.col("kind").isin(*kinds)).select(
        "kind", "language", F.lower("term").alias("token")
    )
    inline_terms = collect_at_most(terms, MAX_INLINE_TERMS)
    if inline_terms is None:
        return _flag_by_join(docs, key, terms, kinds)

    terms_by_kind = {kind: defaultdict(set) for kind in kinds}
    for kind, language, token in inline_terms:
        terms_by_kind[kind][language].add(token)

    def is_in_lexicon(kind: str, token: Column) -> Column:
        conditions = (
            (F.col("language") == language) & token.isin(sorted(language_terms))
            for language, language_terms in sorted(terms_by_kind[kind].items())
        )
        return functools.reduce(operator.or_, conditions, F.lit(False))

    def flag_tokens(kind: str) -> Column:
        return F.transform("tokens", lambda token: is_in_lexicon(kind, token))

    return docs.withColumns({f"is_{kind}": flag_tokens(kind) for kind in kinds})


def _flag_by_join(
    docs: DataFrame, key: str, terms: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    kinds_by_term = terms.groupBy("language", "token").agg(
        F.collect_set("kind").alias("kinds")
    )
    flags = [
        F.array_contains("kinds", kind).eqNullSafe(True).alias(kind) for kind in kinds
    ]
    flagged = (
        docs.select(key, "language", F.posexplode("tokens").alias("pos", "token"))
        .join(prepare_lookup_table(kinds_by_term), ["language", "token"], "left")
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(F.struct("pos", *flags))).alias("flags"))
    )
    empty_flags = F.when(F.isnotnull("tokens"), F.array())
    return docs.join(prepare_lookup_table(flagged), key, "left").select(
        *docs.columns,
        *(
            F.coalesce(F.col("flags")[kind], empty_flags).alias(f"is_{kind}")
            for kind in kinds
        ),
    )
