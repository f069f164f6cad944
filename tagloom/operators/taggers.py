"""Train and apply per-project image taggers.

A logistic regression tagger is a row of ``project``, ``labels``, ``weights`` (for each label, one
weight per feature followed by a bias) and ``activation``: softmax for single-label classification,
sigmoid for multi-label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions import vectors
from tagloom.functions.logistic import SIGMOID, SOFTMAX
from tagloom.operators.clustering import mean_vectors
from tagloom.operators.curation import collect_labels_per_url
from tagloom.operators.fitting import fit_weights
from tagloom.sources.storage import materialize
from tagloom.tasks import prepare_lookup_table


def with_tags(files: DataFrame, examples: DataFrame) -> DataFrame:
    """Add sorted ``tags`` from examples joined on project and URL; empty for unmatched files."""
    tags = F.coalesce("tag_names", F.array())
    tagged = files.join(
        prepare_lookup_table(collect_labels_per_url(examples)),
        ["project", "url"],
        "left",
    )
    return tagged.select(*files.columns, tags.alias("tags"))


def fit_taggers(
    examples: DataFrame, activation: str, penalty: float, tolerance: float = 1e-7
) -> DataFrame:
    """Fit a logistic tagger per project on ``file_id``, ``features`` and non-empty ``tags``.

    Minimises the mean cross-entropy plus an L2 term, ``penalty`` times the sum of squared weights,
    until no gradient component exceeds ``tolerance``. Raises if a fit does not converge.

    With softmax, an example counts once per tag, and projects with fewer than two tags are skipped.
    """
    if activation not in (SOFTMAX, SIGMOID):
        raise ValueError(f"unknown activation {activation!r}")
    training_df = examples.select(
        "project", "file_id", F.col("features").cast("array<double>"), "tags"
    )
    if activation == SOFTMAX:
        training_df = training_df.withColumn(
            "tags", F.explode(F.transform("tags", lambda tag: F.array(tag)))
        )
    projects = (
        training_df.select(
            "project", "features", F.posexplode("tags").alias("pos", "tag")
        )
        .groupBy("project")
        .agg(
            F.sort_array(F.collect_set("tag")).alias("labels"),
            F.count_if(F.col("pos") == 0).alias("n_examples"),
            F.max(F.size("features")).alias("n_features"),
        )
        .filter(F.size("labels") >= (2 if activation == SOFTMAX else 1))
    )
    taggers = fit_weights(
        training_df, materialize(projects, "projects"), activation, penalty, tolerance
    )
    return taggers.withColumn("activation", F.lit(activation))


def fit_pixel_taggers(
    examples: DataFrame, activation: str, penalty: float = 0.02
) -> DataFrame:
    """Run `fit_taggers` on scaled ``cell_means``.

    The returned weights apply to unscaled values, like those of exported models.
    """
    scale = 64.0
    scaled = examples.withColumn(
        "features", F.transform("cell_means", lambda mean: mean / scale)
    )

    def unscale_weights(weights: Column) -> Column:
        return F.transform(
            weights,
            lambda w, i: F.when(i < F.size(weights) - 1, w / scale).otherwise(w),
        )

    return fit_taggers(scaled, activation, penalty, tolerance=2e-3).withColumn(
        "weights", F.transform("weights", unscale_weights)
    )


def probabilities(features_col: str) -> Column:
    """Compute the probability of each label, for rows already joined to a tagger."""
    inputs = F.array_append(F.col(features_col).cast("array<double>"), 1.0)
    logits = vectors.let(
        inputs, lambda x: F.transform("weights", lambda w: vectors.dot(w, x))
    )
    return vectors.let(
        logits,
        lambda z: F.when(F.col("activation") == SIGMOID, vectors.sigmoid(z)).otherwise(
            vectors.softmax(z)
        ),
    )


def predict_tag_probabilities(
    files: DataFrame, taggers: DataFrame, features_col: str
) -> DataFrame:
    """Return the ``probability`` per file and ``tag_name``, for projects that have a tagger."""
    scored = files.join(taggers, "project").withColumn(
        "probability", probabilities(features_col)
    )
    tag_probabilities = F.arrays_zip(F.col("labels").alias("tag_name"), "probability")
    return scored.select(*files.drop(features_col).columns, F.inline(tag_probabilities))


def with_best_label(scored: DataFrame) -> DataFrame:
    """Add the highest ``probability`` in ``probabilities`` and its ``label``, the first if tied."""
    best_position = F.array_position("probabilities", F.col("probability")).cast("int")
    return scored.withColumn("probability", F.array_max("probabilities")).withColumn(
        "label", F.get("labels", best_position - 1)
    )


def nearest_centroids(files: DataFrame, examples: DataFrame) -> DataFrame:
    """Assign each file the ``tag_name`` of the nearest ``features`` centroid in its project."""
    labelled_vectors = examples.select(
        "project",
        F.explode("tags").alias("tag_name"),
        F.col("features").alias("vector"),
    )
    centroids = mean_vectors(labelled_vectors, ["project", "tag_name"])
    distance = F.col("distance")
    return (
        files.select("file_id", "project", "features")
        .join(materialize(centroids, "centroids"), "project")
        .withColumn("distance", vectors.distance(F.col("features"), F.col("vector")))
        .groupBy("file_id", "project")
        .agg(F.min(F.struct(F.round(distance, 9), "tag_name", distance)).alias("best"))
        .select("file_id", "project", "best.tag_name", "best.distance")
    )
