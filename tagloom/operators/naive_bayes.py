"""Multinomial naive Bayes (McCallum and Nigam, 1998), with the model stored as a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.vectors import softmax
from tagloom.sources.storage import materialize
from tagloom.tasks import prepare_lookup_table, get_parallelism


def fit(examples: DataFrame) -> DataFrame:
    """Fit a model with add-one smoothing on examples with ``tokens`` and a non-null ``label``.

    Returns one row per ``label`` and ``token``, with its count ``n``, its ``likelihood`` and the
    label's ``prior``.
    """
    is_first_token = F.coalesce("pos", F.lit(0)) == 0
    counts = materialize(
        examples.select("label", F.posexplode_outer("tokens").alias("pos", "token"))
        .groupBy("label", "token")
        .agg(
            F.count("token").alias("n"), F.count_if(is_first_token).alias("n_examples")
        ),
        "token-counts",
    )
    n_examples, vocab_size = counts.agg(
        F.sum("n_examples"), F.count_distinct("token")
    ).first()
    # Replicate each label to every token shard to spread the cross join evenly across tasks.
    n_shards = get_parallelism(examples.sparkSession)
    label_stats = counts.groupBy("label").agg(
        (F.sum("n") + vocab_size).alias("mass"),
        (F.sum("n_examples") / (n_examples or 1)).alias("prior"),
        F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("share"),
    )
    return (
        counts.select("token", F.pmod(F.hash("token"), n_shards).alias("share"))
        .dropna()
        .distinct()
        .join(label_stats, "share")
        .join(counts, ["label", "token"], "left")
        .fillna({"n": 0})
        .withColumn("likelihood", (F.col("n") + 1) / F.col("mass"))
        .select("label", "token", "n", "likelihood", "prior")
    )


def _rank_labels(labels: Column, scores: Column) -> Column:
    def build_entry(label: Column, score: Column) -> Column:
        sort_key = -F.rint(score * 1e9)
        return F.struct(
            sort_key.alias("order"), label.alias("label"), score.alias("score")
        )

    return F.sort_array(F.zip_with(labels, scores, build_entry))


def with_posteriors(df: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``posteriors``: every ``label`` and its ``score``, highest first.

    Scores equal to nine decimal places are ordered by label. Out-of-vocabulary tokens are ignored,
    and rows with no known token get null. The remaining columns must uniquely identify each row.
    """
    keys = df.drop("tokens").columns
    log_likelihoods = prepare_lookup_table(
        model.select("token", "label", "prior", F.log("likelihood").alias("log"))
    )
    log_joint = (F.sum("log") + F.log(F.max("prior"))).alias("joint")
    log_joints = F.sort_array(
        F.collect_list(F.when(F.isnotnull("label"), F.struct("label", "joint")))
    )
    posteriors = _rank_labels(F.col("joints.label"), softmax(F.col("joints.joint")))
    return (
        df.select(*keys, F.explode_outer("tokens").alias("token"))
        .join(log_likelihoods, "token", "left")
        .groupBy(*keys, "label")
        .agg(log_joint)
        .groupBy(*keys)
        .agg(log_joints.alias("joints"))
        .select(*keys, F.when(F.size("joints") > 0, posteriors).alias("posteriors"))
    )
