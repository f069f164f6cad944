"""Batch inference on image files with stored model versions or ONNX models."""

import functools
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions import status
from tagloom.functions.pixels import ModelPreprocessor, DecodedImage
from tagloom.operators import taggers
from tagloom.operators.iterations import (
    GRAPH_SUFFIX,
    resolve_versions,
    get_ready_models,
)
from tagloom.operators.pictures import is_readable, with_cell_means
from tagloom.sources import storage
from tagloom.sources.pictures import DecodeOptions, map_image_batches

_MAX_NETWORKS_PER_TASK = 16


@dataclass(frozen=True)
class GraphSignature:
    """Tensor names and input preprocessing for an ONNX model. Defaults match exported taggers."""

    input_name: str = "Placeholder:0"
    output_name: str = "loss:0"
    prepare: Callable[[DecodedImage], np.ndarray] = ModelPreprocessor()


def score_with_versions(images: DataFrame, iterations: DataFrame) -> DataFrame:
    """Add ``labels`` and ``probabilities`` from the model given by each row's ``iteration_id``."""
    scored = images.join(
        get_ready_models(iterations), "iteration_id", "left"
    ).withColumn(
        "probabilities", F.when(is_readable(), taggers.probabilities("cell_means"))
    )
    return scored.drop("weights", "activation")


def predict_pooled(
    images: DataFrame, iterations: DataFrame, iteration_id: int | None = None
) -> DataFrame:
    """Score ``cell_means`` with the default model of each ``project``, or with a given version.

    Replaces ``cell_means`` with ``status``, ``iteration_id``, ``labels`` and ``probabilities``.
    The last three are null unless the status is ok.
    """
    with_version = images.join(
        resolve_versions(iterations, iteration_id), "project", "left"
    )
    with_status = with_version.withColumns(
        {
            "status": F.when(~is_readable(), status.INVALID_INPUT)
            .when(F.isnull("iteration_id"), status.NO_MODEL)
            .otherwise(status.OK),
            "iteration_id": F.when(is_readable(), F.col("iteration_id")),
        }
    )
    return score_with_versions(with_status, iterations).drop("cell_means")


def predict(
    files: DataFrame, iterations: DataFrame, iteration_id: int | None = None
) -> DataFrame:
    """Run `predict_pooled` on the image files in ``content``, without shuffling the files."""
    return predict_pooled(with_cell_means(files), iterations, iteration_id)


def classify(
    files: DataFrame, iterations: DataFrame, iteration_id: int | None = None
) -> DataFrame:
    """Run `predict` and keep only the most probable ``label`` and its ``probability``."""
    passthrough_columns = files.drop("project", "content").columns
    predictions = taggers.with_best_label(predict(files, iterations, iteration_id))
    return predictions.select(
        *passthrough_columns, "status", "iteration_id", "label", "probability"
    )


def load_network(
    uri: str, signature: GraphSignature
) -> Callable[[np.ndarray], np.ndarray]:
    """Load an ONNX model as a function that maps a batch of inputs to one output row each."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    filesystem, path = storage.resolve_filesystem(uri)
    with filesystem.open_input_file(path) as stream:
        session = onnxruntime.InferenceSession(
            stream.read(), options, ["CPUExecutionProvider"]
        )
    requires_batch_size_one = any(
        spec.shape[:1] == [1] for spec in session.get_inputs()
    )

    def run(inputs: np.ndarray) -> np.ndarray:
        batches = np.split(inputs, len(inputs) if requires_batch_size_one else 1)
        feeds = ({signature.input_name: batch} for batch in batches)
        outputs = [session.run([signature.output_name], feed) for feed in feeds]
        return np.array(outputs, np.float64).reshape(len(inputs), -1)

    return run


def _run_networks(
    files: DataFrame, model_uri: Column, signature: GraphSignature
) -> DataFrame:
    """Run each row's ONNX model, batching the images by model and input shape."""

    def make_predictor():
        load_model = functools.lru_cache(_MAX_NETWORKS_PER_TASK)(
            lambda uri: load_network(uri, signature)
        )

        def predict_batch(rows: list[tuple[DecodedImage, str]]) -> list[tuple]:
            batches, outputs = defaultdict(dict), {}
            for index, (image, uri) in enumerate(rows):
                tensor = signature.prepare(image)
                batches[uri, tensor.shape][index] = tensor
            for (uri, _), batch in batches.items():
                outputs.update(
                    zip(
                        batch,
                        load_model(uri)(np.array(list(batch.values()), np.float32)),
                    )
                )
            return [(outputs[index],) for index in range(len(rows))]

        return predict_batch

    with_model = files.withColumn("network", model_uri)
    # A custom preprocessor may need the full-resolution image.
    decode_options = DecodeOptions(
        signature.prepare.max_side
        if type(signature.prepare) is ModelPreprocessor
        else 0
    )
    return map_image_batches(
        with_model, make_predictor, "output array<double>", ["network"], decode_options
    )


def run_network(
    files: DataFrame, model_path: str, signature: GraphSignature
) -> DataFrame:
    """Replace ``content`` with the flattened ``output`` of the ONNX model at ``model_path``."""
    return _run_networks(
        files, F.lit(storage.qualify_uri(files.sparkSession, model_path)), signature
    )


def run_exported_graphs(
    files: DataFrame, model_dir: str, signature: GraphSignature
) -> DataFrame:
    """Like `run_network`, but use the exported graph for each row's ``iteration_id``.

    Tasks load graphs on demand from shared storage, so no models are broadcast.
    """
    base_uri = F.lit(storage.qualify_uri(files.sparkSession, model_dir))
    model_uri = F.format_string(f"%s/%s{GRAPH_SUFFIX}", base_uri, "iteration_id")
    return _run_networks(files, model_uri, signature)
