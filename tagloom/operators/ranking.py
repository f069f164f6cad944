"""Per-group ranking that tolerates heavily skewed group sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.sources.storage import materialize
from tagloom.tasks import get_parallelism

MAX_RANK = 2**31 - 1

_CORES_PER_SALT = 32
_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_window_group_limit(spark: SparkSession) -> int:
    """Return the largest ``n`` for which Spark pushes a top-n window limit down to each task."""
    return int(spark.conf.get(_GROUP_LIMIT_CONF))


def first_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1. Use only for small groups."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Like `first_n`, but for groups of any size. ``order_by`` must not produce ties.

    Spark's window group limit makes each task emit only its local top rows. On a large cluster
    even those are too many for one partition, so a salted partial ranking reduces them first.
    """
    parallelism = get_parallelism(df.sparkSession)
    has_limit_pushdown = n <= get_window_group_limit(df.sparkSession)
    n_salts = parallelism // _CORES_PER_SALT if has_limit_pushdown else parallelism
    if n_salts > 1:
        salted = df.withColumn("_salt", F.spark_partition_id() % n_salts)
        df = first_n(salted, [*keys, "_salt"], order_by, n, output_col).drop(
            "_salt", output_col
        )
    return first_n(df, keys, order_by, n, output_col)


def top_n_variable(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], max_depth: int
) -> DataFrame:
    """Like `top_n`, but with a per-group n in the ``depth`` column, at most ``max_depth``.

    Groups whose depth exceeds the window group limit are ranked separately, so that the others
    still benefit from limit pushdown.
    """
    pushdown_depth = min(max_depth, get_window_group_limit(df.sparkSession))
    ranked = top_n(
        df.filter(F.col("depth") <= pushdown_depth), keys, order_by, pushdown_depth
    )
    if max_depth > pushdown_depth:
        over_limit = df.filter(F.col("depth") > pushdown_depth)
        ranked = ranked.union(
            top_n(over_limit, keys, order_by, min(max_depth, MAX_RANK))
        )
    return ranked.filter("rank <= depth")


def sample_at_most(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return a deterministic pseudo-random sample: the ``n`` rows with the lowest key hashes.

    The input is prefiltered to about ``2 * n`` rows so that tasks do not each emit ``n`` rows.
    """
    key_hash = F.xxhash64(key)
    prefiltered = df.filter(
        key_hash / 2.0**64 + 0.5 <= (2 * n + 30) / max(df.count(), 1)
    )
    return prefiltered.orderBy(key_hash).limit(n)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Number the rows of each group from 1, without moving a whole group to one partition.

    Rows are range-partitioned and sorted. A row's number is its position within its group in that
    partition plus the group's row count in earlier partitions. Keys must not be null. With
    ``few_groups``, the offsets (about one per group plus one per partition) are broadcast, so that
    consuming the result does not shuffle the rows.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        ),
        "ranges",
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_size"), F.max("_row").alias("_last"))
        .select(*keys, "_range", (cumulative_count - F.col("_last")).alias("_shift"))
    )
    return partitioned.join(
        F.broadcast(offsets) if few_groups else offsets, [*keys, "_range"]
    ).select(*df.columns, (F.col("_row") + F.col("_shift")).alias(output_col))
