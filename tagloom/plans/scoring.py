"""Score images with the stored versions of each project's tagger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import status
from tagloom.functions.scores import round_score
from tagloom.operators import crawl, inference, iterations, taggers
from tagloom.operators.pictures import is_readable, with_cell_means
from tagloom.plans.inputs import (
    read_model_versions,
    get_file_id_columns,
    read_image_catalog,
    read_image_contents,
    publish_model_versions,
    locate_table_files,
    with_uploaded_tags,
)
from tagloom.sources import files, stored
from tagloom.sources.storage import resolve_output_dir
from tagloom.sources.tables import read_table


def read_labels(
    spark: SparkSession, input_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Read the label files of exported models into a table of class index and label."""
    model_dir = model_dir or iterations.export_versions(
        read_table(spark, input_dir, "model_iterations")
    )
    return iterations.read_label_files(spark, model_dir).select(
        "iteration_id", F.posexplode("labels").alias("label_idx", "label")
    )


def classify_image_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    picture_dir: str | None = None,
    model_dir: str | None = None,
    project: str | None = None,
    iteration_id: int | None = None,
) -> DataFrame:
    """Classify a directory of images with each project's default model or a specific version.

    ``model_dir`` contains the label files, and ``project`` is the fallback for files missing from
    the catalog. Results are written to ``classifications``, and unreadable or unscored files,
    with their status, to ``rejected_classifications``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    catalog, image_dir = locate_table_files(
        spark, input_dir, "image_files", picture_dir
    )
    project_col = F.coalesce("project", F.lit(project)).alias("project")
    listing = catalog.select(
        *get_file_id_columns("file_id", picture_dir), project_col, "location"
    )
    versions = read_model_versions(spark, input_dir, output_dir)
    model_dir = model_dir or iterations.export_versions(versions)
    versions = iterations.with_label_files(versions, model_dir)
    predictions = inference.classify(
        files.read_files(listing, image_dir), versions, iteration_id
    )
    return stored.publish_by_status(predictions, output_dir, "classifications")


def score_model_version(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote each project's latest ready version to default and compare it with the old default.

    The updated versions table is published as ``model_iterations``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    versions = read_model_versions(spark, input_dir, output_dir)
    latest = iterations.get_latest_versions(versions, iterations.is_ready())
    new_versions = publish_model_versions(
        iterations.with_defaults(versions, latest), output_dir
    )

    old_defaults = iterations.resolve_versions(versions).toDF(
        "project", "old_iteration_id"
    )
    new_defaults = iterations.resolve_versions(new_versions).toDF(
        "project", "new_iteration_id"
    )
    images = read_image_contents(spark, input_dir, "project").join(
        new_defaults, "project"
    )
    comparison = with_cell_means(
        images.join(old_defaults, "project", "left").drop("project")
    )
    comparison = comparison.filter(is_readable())
    for prefix in ("old", "new"):
        model_input = comparison.withColumn(
            "iteration_id", F.col(f"{prefix}_iteration_id")
        )
        scored = taggers.with_best_label(
            inference.score_with_versions(model_input, new_versions)
        )
        comparison = scored.select(
            *comparison.columns,
            F.col("label").alias(f"{prefix}_label"),
            F.col("probability").alias(f"{prefix}_probability"),
        )
    fields = ("iteration_id", "label", "probability")
    columns = (f"{prefix}_{field}" for field in fields for prefix in ("old", "new"))
    return comparison.select("file_id", *columns)


def score_exported_model(
    spark: SparkSession,
    input_dir: str,
    *,
    model_dir: str | None = None,
    input_name: str = inference.GraphSignature.input_name,
    output_name: str = inference.GraphSignature.output_name,
) -> DataFrame:
    """Run each project's default ONNX graph on its images and return every class probability."""
    versions = read_table(spark, input_dir, "model_iterations")
    defaults = iterations.get_latest_versions(
        versions, F.col("is_default") & iterations.has_graph()
    )
    model_dir = model_dir or iterations.export_versions(
        versions.join(defaults, "iteration_id", "left_semi")
    )
    outputs = inference.run_exported_graphs(
        read_image_contents(spark, input_dir, "project")
        .join(defaults, "project")
        .drop("project"),
        model_dir,
        inference.GraphSignature(input_name, output_name),
    )
    return (
        outputs.join(
            iterations.read_label_files(spark, model_dir), "iteration_id", "left"
        )
        .select("*", F.posexplode("output").alias("label_idx", "probability"))
        .select(
            "file_id",
            "label_idx",
            "iteration_id",
            F.get("labels", "label_idx").alias("label"),
            round_score(F.col("probability")).alias("probability"),
        )
    )


def predict_tags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    project: str = "stylefinder",
    iteration_id: int | None = None,
) -> DataFrame:
    """Score each downloaded image URL on all tags of a project's model, as ``predicted_tags``."""
    output_dir = resolve_output_dir(spark, output_dir)
    responses = read_table(spark, input_dir, "http_responses")
    media = crawl.with_delivery_id(responses).filter(
        F.col("service") == crawl.MEDIA_SERVICE
    )
    latest_deliveries = crawl.get_latest_deliveries(media)
    is_http_ok = F.col("status_code") == status.HTTP_OK
    pooled = crawl.read_bodies(
        media,
        latest_deliveries.filter(is_http_ok),
        lambda bodies: with_cell_means(bodies.withColumn("project", F.lit(project))),
    )
    predictions = inference.predict_pooled(
        latest_deliveries.join(pooled, "delivery", "left"),
        read_model_versions(spark, input_dir, output_dir),
        iteration_id,
    )
    status_col = F.when(is_http_ok, F.col("status")).otherwise(status.BACKEND_ERROR)
    results = predictions.select(
        "url",
        status_col.alias("status"),
        F.col("labels").alias("tag_names"),
        "probabilities",
    )
    return stored.publish(results, f"{output_dir}/predicted_tags")


def tagger_precision_recall(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each default model's per-label precision and recall against the stored tags.

    Results are written to ``tagger_quality``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    versions = read_model_versions(spark, input_dir, output_dir)
    catalog = read_image_catalog(spark, input_dir)
    ground_truth = with_uploaded_tags(catalog, input_dir).filter(F.size("tags") > 0)
    predictions = taggers.with_best_label(
        inference.predict(read_image_contents(spark, input_dir, "project"), versions)
    ).select("file_id", "labels", F.col("label").alias("predicted"))
    is_tagged = F.array_contains("tags", F.col("label"))
    is_predicted = F.col("predicted").eqNullSafe(F.col("label"))
    metrics = (
        predictions.join(ground_truth, "file_id")
        .withColumn("label", F.explode(F.array_distinct("labels")))
        .groupBy("project", "label")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(is_tagged).alias("n_tagged"),
            F.count_if(is_predicted).alias("n_predicted"),
            F.count_if(is_tagged & is_predicted).alias("n_correct"),
        )
        .withColumn("precision", F.try_divide("n_correct", "n_predicted"))
        .withColumn("recall", F.try_divide("n_correct", "n_tagged"))
    )
    return stored.publish(metrics, f"{output_dir}/tagger_quality")
