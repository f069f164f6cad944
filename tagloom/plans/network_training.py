"""Train taggers on a frozen network and save both as one pipeline model for later runs."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import HOLDOUT_START
from tagloom.operators.inference import GraphSignature
from tagloom.operators.tagger_stages import PreparePictures, RunNetwork, Tagger
from tagloom.plans.inputs import (
    read_image_catalog,
    read_image_contents,
    with_uploaded_tags,
)
from tagloom.sources import stored
from tagloom.sources.storage import resolve_output_dir, new_scratch_dir

CHAIN = "tagging_chain"


def tag_with_saved_chain(
    spark: SparkSession, input_dir: str, *, model_dir: str
) -> DataFrame:
    """Tag each readable image from its raw bytes, if the saved pipeline covers its project."""
    model = PipelineModel.load(
        stored.require_latest_version(spark, f"{model_dir}/{CHAIN}")
    )
    predictions = model.transform(read_image_contents(spark, input_dir, "project"))
    return predictions.filter(F.isnotnull("outputs") & F.isnotnull("tag_names"))


def train_on_network_outputs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    network: str,
    model_dir: str | None = None,
    input_name: str = GraphSignature.input_name,
    output_name: str = GraphSignature.output_name,
    gives_probabilities: bool = True,
    before: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train a tagger per project on an ONNX network's outputs, then tag all images.

    Training uses the files modified before ``before``. The fitted pipeline is published as
    ``tagging_chain`` in ``model_dir``, which defaults to the output directory. Predictions are
    made with the saved model and written to ``network_tags``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    model_dir = model_dir or output_dir
    is_before_cutoff = F.col("modified_at") < before
    tags_path = new_scratch_dir(spark, "examples")
    train_catalog = read_image_catalog(spark, input_dir).filter(is_before_cutoff)
    examples = with_uploaded_tags(train_catalog, input_dir).filter(F.size("tags") > 0)
    examples.select("file_id", "tags").write.parquet(tags_path)
    stages = [
        PreparePictures(),
        RunNetwork(network=network, inputName=input_name, outputName=output_name),
        Tagger(examples=tags_path, fromProbabilities=gives_probabilities),
    ]
    train_df = read_image_contents(spark, input_dir, "project", "modified_at").filter(
        is_before_cutoff
    )
    model = Pipeline(stages=stages).fit(train_df)
    path = f"{model_dir}/{CHAIN}"
    with stored.committing(
        spark, path, stored.get_next_version(spark, path)
    ) as staging_dir:
        model.save(staging_dir)
    predictions = tag_with_saved_chain(spark, input_dir, model_dir=model_dir)
    results = predictions.join(spark.read.parquet(tags_path), "file_id", "left").select(
        "file_id",
        "project",
        F.isnotnull("tags").alias("is_training"),
        "outputs",
        "tag_names",
        "probabilities",
    )
    return stored.publish(results, f"{output_dir}/network_tags")
