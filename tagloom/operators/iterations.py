"""Operations on the model version table: resolving, adding and exporting versions, and defaults."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.logistic import SOFTMAX
from tagloom.functions.pixels import N_CELL_MEANS
from tagloom.functions.text import split_stripped_lines
from tagloom.functions.vectors import is_finite, let
from tagloom.operators.ranking import number_rows
from tagloom.sources.files import write_files
from tagloom.sources.storage import materialize, new_scratch_dir
from tagloom.tasks import prepare_lookup_table

COMPLETED = "Completed"

# Each version is exported as two files: <iteration_id>.onnx and <iteration_id>.txt.
GRAPH_SUFFIX = ".onnx"
LABELS_SUFFIX = ".txt"


def _is_completed() -> Column:
    return (F.col("status") == COMPLETED) & F.isnotnull("labels_txt")


def is_ready() -> Column:
    """Check whether a version has finished training and has labels and valid weights."""
    weights_valid = F.forall(
        "weights", lambda row: (F.size(row) == N_CELL_MEANS + 1) & is_finite(row)
    )
    return _is_completed() & (F.size("weights") > 0) & weights_valid


def has_graph() -> Column:
    return _is_completed() & F.isnotnull("graph")


def get_latest_versions(iterations: DataFrame, condition: Column) -> DataFrame:
    """Return each project's highest ``iteration_id`` among the versions matching ``condition``."""
    latest_id = F.max("iteration_id").alias("iteration_id")
    return prepare_lookup_table(
        iterations.filter(condition).groupBy("project").agg(latest_id)
    )


def resolve_versions(
    iterations: DataFrame, iteration_id: int | None = None
) -> DataFrame:
    """Return each project's ready version for scoring: ``iteration_id`` if given, else its default."""
    is_requested = (
        F.col("is_default")
        if iteration_id is None
        else F.col("iteration_id") == iteration_id
    )
    return get_latest_versions(iterations, is_requested & is_ready())


def get_ready_models(iterations: DataFrame, key: str = "iteration_id") -> DataFrame:
    """Return the models of the ready versions. Classes missing from the label file get null labels."""
    tag_names = F.coalesce("tag_names", split_stripped_lines(F.col("labels_txt")))
    labels = let(
        tag_names, lambda names: F.transform("weights", lambda _, i: F.get(names, i))
    )
    activation = F.coalesce("activation", F.lit(SOFTMAX)).alias("activation")
    ready = iterations.filter(is_ready())
    return prepare_lookup_table(
        ready.select(key, labels.alias("labels"), "weights", activation)
    )


def build_version_rows(
    models: DataFrame, iterations: DataFrame, started_at: datetime
) -> DataFrame:
    """Build version rows for newly trained models, with ids following the highest existing one.

    A label file cannot preserve line breaks or leading and trailing whitespace in a name, so
    ``tag_names`` stores the exact names.
    """
    max_id = iterations.agg(F.max("iteration_id")).first()[0] or 0
    label_lines = F.transform("labels", lambda name: F.translate(name, "\r\n", "  "))
    completed = models.withColumn("status", F.lit(COMPLETED))
    numbered = number_rows(completed, ["status"], ["project"], "n")
    return numbered.select(
        (F.col("n") + max_id).alias("iteration_id"),
        "project",
        "status",
        F.lit(False).alias("is_default"),
        F.concat(F.array_join(label_lines, "\n"), F.lit("\n")).alias("labels_txt"),
        F.col("weights").cast("array<array<float>>"),
        F.lit(None).cast("binary").alias("graph"),
        F.lit(started_at).alias("started_at"),
        F.col("labels").alias("tag_names"),
        "activation",
        F.lit(False).alias("is_chosen_here"),
    )


def with_defaults(iterations: DataFrame, new_defaults: DataFrame) -> DataFrame:
    """Make each version in ``new_defaults`` its project's only default; others are unaffected."""
    default_ids = new_defaults.select(
        "project", F.col("iteration_id").alias("chosen_id")
    )
    flags = {
        "is_default": F.coalesce(
            F.col("iteration_id") == F.col("chosen_id"), "is_default"
        ),
        "is_chosen_here": F.isnotnull("chosen_id") | F.col("is_chosen_here"),
    }
    return (
        iterations.join(default_ids, "project", "left")
        .withColumns(flags)
        .select(*iterations.columns)
    )


def is_locally_trained() -> Column:
    return F.isnotnull("activation")


def merge_versions(source: DataFrame, local: DataFrame) -> DataFrame:
    """Merge the current source versions with the changes that jobs made to their local copy.

    Those changes are default overrides and locally trained versions. If a source id now collides
    with a locally trained one, all locally trained versions are renumbered to follow the highest
    source id.
    """
    join_keys = ["iteration_id", "project", "started_at"]
    overrides = local.filter("is_chosen_here").select(
        *join_keys, F.col("is_default").alias("choice")
    )
    flags = {
        "is_default": F.coalesce("choice", "is_default"),
        "is_chosen_here": F.isnotnull("choice"),
    }
    current = (
        source.join(overrides, join_keys, "left")
        .withColumns(flags)
        .select(*source.columns)
    )
    trained = local.filter(is_locally_trained()).join(source, join_keys, "left_anti")
    if not trained.join(source, "iteration_id", "left_semi").isEmpty():
        (max_source_id,) = source.agg(F.max("iteration_id")).first()
        (min_trained_id,) = trained.agg(F.min("iteration_id")).first()
        trained = trained.withColumn(
            "iteration_id", F.col("iteration_id") + (max_source_id + 1 - min_trained_id)
        )
    return current.unionByName(trained)


def export_versions(iterations: DataFrame, folder: str | None = None) -> str:
    """Write the versions' ONNX graphs and label files to a new folder and return its path."""

    def build_file_struct(suffix: str, content: Column) -> Column:
        file_name = F.concat(F.col("iteration_id").cast("string"), F.lit(suffix))
        return F.struct(
            file_name.alias("path"), content.cast("binary").alias("content")
        )

    folder = folder or new_scratch_dir(iterations.sparkSession, "models")
    files = F.array(
        build_file_struct(GRAPH_SUFFIX, F.col("graph")),
        build_file_struct(LABELS_SUFFIX, F.col("labels_txt")),
    )
    write_files(
        iterations.select(F.inline(files)).filter(F.isnotnull("content")), folder
    )
    return folder


def _label_files(spark: SparkSession, model_dir: str) -> DataFrame:
    files = spark.read.text(
        model_dir, wholetext=True, pathGlobFilter=f"*{LABELS_SUFFIX}"
    )
    iteration_id = F.substring_index("_metadata.file_name", ".", 1).try_cast("bigint")
    return files.select(iteration_id.alias("iteration_id"), "value").dropna()


def read_label_files(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the ``labels`` of each exported ``iteration_id``, in class order."""
    labels = split_stripped_lines(F.col("value")).alias("labels")
    return _label_files(spark, model_dir).select("iteration_id", labels)


def with_label_files(iterations: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``labels_txt`` with the exported label file's contents, or null if it is missing."""
    # Spark skips empty files, so preserve an empty labels_txt explicitly.
    labels_txt = F.coalesce("value", F.when(F.col("labels_txt") == "", ""))
    files = _label_files(iterations.sparkSession, model_dir)
    labelled = iterations.join(files, "iteration_id", "left").withColumn(
        "labels_txt", labels_txt
    )
    return materialize(labelled.drop("value"), "versions")
