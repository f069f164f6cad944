"""Spark ML stages for image tagging: preprocessing, a frozen network and a trainable tagger.

The stages are fitted together as a ``pyspark.ml.Pipeline``. The saved ``PipelineModel`` bundles the
network, weights and tag names, so any session can load it and tag rows that have only ``content``
and ``project``. Image files and pixel data are never shuffled.
"""

import math
from contextlib import nullcontext

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import vectors
from tagloom.functions.geometry import INPUT_SIDE, MAX_SIDE, SQUARE_SIDE
from tagloom.functions.logistic import SIGMOID
from tagloom.functions.pixels import ModelPreprocessor
from tagloom.operators import taggers
from tagloom.operators.inference import GraphSignature, load_network
from tagloom.operators.stages import Stage, param
from tagloom.sources import storage
from tagloom.sources.pictures import DecodeOptions, map_images
from tagloom.tasks import map_batches_with_resource

_IMAGE_BATCH_SIZE = 32
_MIN_PROBABILITY = 1e-12
# Scale probabilities and log-probabilities to a similar spread so they are regularised evenly.
_PROBABILITY_SCALE, _LOGARITHM_SCALE = 3.0, 0.3


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_data(self.sparkSession, path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str):
        stage = super().load(path)
        stage.load_data(self.sparkSession, path)
        return stage


class _StageWithData(Stage):
    """A stage that persists data files with its params, via ``save_data`` and ``load_data``."""

    def write(self) -> _StageWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> _StageReader:
        return _StageReader(cls)


class PreparePictures(Stage):
    """Replaces ``content`` with the BGR ``pixels`` of a square model input, or null if invalid."""

    maxSide = param(
        "maxSide", "longer side that large pictures shrink to", TypeConverters.toInt
    )
    squareSide = param(
        "squareSide", "side that the centre is resized to", TypeConverters.toInt
    )
    inputSide = param(
        "inputSide", "side that is finally cut out of that", TypeConverters.toInt
    )
    defaults = {"maxSide": MAX_SIDE, "squareSide": SQUARE_SIDE, "inputSide": INPUT_SIDE}

    def _transform(self, files: DataFrame) -> DataFrame:
        preprocessor = ModelPreprocessor(
            *map(self.getOrDefault, ("maxSide", "squareSide", "inputSide"))
        )

        def preprocess_image(image) -> tuple:
            return (preprocessor(image).tobytes(),)

        return map_images(
            files,
            preprocess_image,
            "pixels binary",
            DecodeOptions(preprocessor.max_side),
        )


class RunNetwork(_StageWithData):
    """Replaces ``pixels`` with an ONNX network's flattened ``outputs``. Loads it once per task."""

    network = param("network", "location of the ONNX file")
    inputName = param("inputName", "the tensor that takes a batch of pictures")
    outputName = param("outputName", "the tensor to read")
    defaults = {
        "inputName": GraphSignature.input_name,
        "outputName": GraphSignature.output_name,
    }

    def _transform(self, images: DataFrame) -> DataFrame:
        uri = storage.qualify_uri(images.sparkSession, self.getOrDefault(self.network))
        signature = GraphSignature(*map(self.getOrDefault, ("inputName", "outputName")))

        def open_network():
            network = load_network(uri, signature)

            def predict_batch(rows: list[tuple]) -> list[tuple | None]:
                inputs = [
                    np.frombuffer(pixels, np.uint8) for (pixels,) in rows if pixels
                ]
                if not inputs:
                    return [None] * len(rows)
                side = math.isqrt(len(inputs[0]) // 3)
                outputs = iter(
                    network(np.array(inputs, np.float32).reshape(-1, side, side, 3))
                )
                return [pixels and (next(outputs),) for (pixels,) in rows]

            return nullcontext(predict_batch)

        output_schema = "outputs array<double>"
        return map_batches_with_resource(
            images, ["pixels"], open_network, output_schema, _IMAGE_BATCH_SIZE
        )

    def save_data(self, spark: SparkSession, path: str) -> None:
        storage.copy_file(
            spark, self.getOrDefault(self.network), f"{path}/network.onnx"
        )

    def load_data(self, spark: SparkSession, path: str) -> None:
        self._set(network=storage.qualify_uri(spark, f"{path}/network.onnx"))


class _TaggerParams(Params):
    fromProbabilities = param(
        "fromProbabilities",
        "whether the outputs are class probabilities, whose logarithms are then inputs as well",
        TypeConverters.toBoolean,
    )

    def _features(self) -> Column:
        """Build the feature vector from ``outputs``.

        Softmax compresses most values towards 0, so when the outputs are probabilities their
        mean-centred logarithms are appended to recover that signal.
        """
        if not self.getOrDefault(self.fromProbabilities):
            return F.col("outputs")

        def subtract_mean(values: Column) -> Column:
            mean = vectors.total(values) / F.size(values)
            return vectors.let(
                mean, lambda offset: F.transform(values, lambda x: x - offset)
            )

        log_probs = F.transform(
            "outputs",
            lambda p: F.log(F.greatest(p, F.lit(_MIN_PROBABILITY))) * _LOGARITHM_SCALE,
        )
        scaled_probs = F.transform("outputs", lambda p: p * _PROBABILITY_SCALE)
        return F.concat(scaled_probs, vectors.let(log_probs, subtract_mean))


class TaggerModel(_StageWithData, Model, _TaggerParams):
    """Adds the sorted ``tag_names`` of each row's ``project``, and their ``probabilities``.

    Both are null if the project has no tagger; ``probabilities`` is also null if ``outputs`` is.
    ``taggers`` is kept as a DataFrame, so the model scales to any number of projects.
    """

    taggers: DataFrame | None = None

    def _transform(self, images: DataFrame) -> DataFrame:
        joined = images.select(F.struct("*").alias("row"), "project", "outputs").join(
            self.taggers, "project", "left"
        )
        scores = F.when(F.isnotnull("outputs"), taggers.probabilities("features"))
        return joined.withColumn("features", self._features()).select(
            "row.*", F.col("labels").alias("tag_names"), scores.alias("probabilities")
        )

    def save_data(self, spark: SparkSession, path: str) -> None:
        self.taggers.write.parquet(f"{path}/taggers")

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.taggers = spark.read.parquet(f"{path}/taggers")


class Tagger(Estimator, _TaggerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a `TaggerModel` for all projects on ``file_id``, ``project``, ``outputs`` and ``tags``.

    Rows with no tags or non-finite outputs are excluded from training. Tags supplied through
    ``examples`` are joined after inference, which avoids shuffling the much larger image files.
    """

    activation = param(
        "activation", "'sigmoid' if each tag applies by itself, or 'softmax'"
    )
    examples = param(
        "examples", "Parquet table of file_id and tags, for rows that have no tags"
    )
    penalty = param(
        "penalty", "weight of the sum of squared weights", TypeConverters.toFloat
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            activation=SIGMOID, penalty=1e-3, fromProbabilities=True, examples=None
        )
        self._set(**params)

    def _fit(self, images: DataFrame) -> TaggerModel:
        if examples_path := self.getOrDefault(self.examples):
            tags = images.sparkSession.read.parquet(examples_path).select(
                "file_id", "tags"
            )
            images = images.join(tags, "file_id")
        valid_images = images.filter(
            (F.size("tags") > 0) & vectors.is_finite(F.col("outputs"))
        )
        examples = valid_images.select(
            "file_id", "project", "tags", self._features().alias("features")
        )
        fitted_taggers = taggers.fit_taggers(
            storage.materialize(examples, "examples"),
            self.getOrDefault(self.activation),
            self.getOrDefault(self.penalty),
            tolerance=1e-4,
        )
        model = TaggerModel(fromProbabilities=self.getOrDefault(self.fromProbabilities))
        model.taggers = storage.materialize(fitted_taggers, "taggers")
        return model
