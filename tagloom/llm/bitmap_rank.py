"""Rank ids within each group using a bitmap index, without sorting the rows.

Each group's ids form a sparse bitmap that stores only its non-zero 64-bit words. Tasks build
partial bitmaps, which are merged with bitwise OR. A rank directory of popcounts then stores the
number of rows before each word, so computing a rank takes one lookup and one more popcount.

The directory is a radix tree over the word indices. A node has at most 65,536 children, which
bounds each window partition regardless of group size or id skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.sources.storage import materialize, materialize_with_metrics

_NODE_BITS = 16
# Sentinel for null ids, lower than the word index of any non-null id.
_NULL_WORD_INDEX = -(2**58)


def word_index(id_col: str) -> Column:
    return F.coalesce(F.shiftright(id_col, 6), F.lit(_NULL_WORD_INDEX)).alias("word")


def _bit_mask(id_col: str) -> Column:
    bit_index = F.col(id_col).bitwiseAND(63).cast("int")
    return F.coalesce(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index), F.lit(0)
    )


def _with_prefix_sums(entries: DataFrame, key_bits: int) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``n_rows`` in ``key`` order within each group."""
    entries = entries.withColumn("parent", F.shiftright("key", _NODE_BITS))
    window = Window.partitionBy("group", "parent").orderBy("key")
    local_sums = entries.withColumn(
        "before", F.sum("n_rows").over(window) - F.col("n_rows")
    )
    if key_bits <= _NODE_BITS:
        return local_sums.drop("parent")
    parents = entries.groupBy("group", F.col("parent").alias("key")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    parents = _with_prefix_sums(parents, key_bits - _NODE_BITS)
    parents = parents.selectExpr("group", "key AS parent", "before AS before_parent")
    return (
        local_sums.join(materialize(parents, "directory"), ["group", "parent"])
        .withColumn("before", F.col("before") + F.col("before_parent"))
        .drop("parent", "before_parent")
    )


def build_index(df: DataFrame, id_col: str) -> DataFrame:
    """Build the rank index, with one row per non-null ``group`` and ``word``.

    Each row has the bitmap ``bits``, the row count ``n_rows`` and its prefix sum ``before``.
    ``is_crowded`` flags words with more rows than set bits, caused by duplicate or null ids.
    """
    words = df.groupBy("group", word_index(id_col)).agg(
        F.bit_or(_bit_mask(id_col)).alias("bits"), F.count("*").alias("n_rows")
    )
    words, min_word, max_word = materialize_with_metrics(
        words, "bitmaps", F.min("word"), F.max("word")
    )
    min_word, max_word = min_word or 0, max_word or 0
    keyed = words.withColumn("key", F.col("word") - min_word)
    directory = _with_prefix_sums(keyed, (max_word - min_word).bit_length()).drop("key")
    return directory.withColumn("is_crowded", F.col("n_rows") > F.bit_count("bits"))


def with_ranks(df: DataFrame, id_col: str, index: DataFrame) -> DataFrame:
    """Add each id's 0-based ``position``; null if it is not indexed or its word ``is_crowded``."""
    bit = _bit_mask(id_col)
    # Mask of all bits below the id's bit. Subtracting 1 from the sign bit would overflow.
    low_mask = F.when(bit < 0, F.bitwise_not(bit)).otherwise(bit - 1)
    is_ranked = ~F.col("is_crowded") & (F.col("bits").bitwiseAND(bit) != 0)
    position = F.when(
        is_ranked, F.col("before") + F.bit_count(F.col("bits").bitwiseAND(low_mask))
    )
    joined = df.select("*", word_index(id_col)).join(index, ["group", "word"], "left")
    return joined.select(*df.columns, position.alias("position"))


def find_missing_ids(df: DataFrame, id_col: str, index: DataFrame) -> DataFrame:
    """Return the indexed (``group``, id) pairs that are missing from ``df``, including null ids."""
    present = df.groupBy("group", word_index(id_col)).agg(
        F.bit_or(_bit_mask(id_col)).alias("present")
    )
    missing_bits = F.expr("bits & ~coalesce(present, 0)")
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(missing_bits, i) == 1
    )
    missing_ids = F.when(
        missing_bits != 0, F.transform(offsets, lambda i: 64 * F.col("word") + i)
    )
    # Only the null-id word can be absent without missing bits, because it has none set.
    missing_ids = missing_ids.when(F.isnull("present"), F.array(F.lit(None)))
    words = index.join(present, ["group", "word"], "left")
    return words.select("group", F.explode(missing_ids).alias(id_col))
