"""Image similarity search and clustering jobs."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.pixels import N_CELL_MEANS, ModelPreprocessor, DecodedImage
from tagloom.functions.vectors import is_valid_vector, l2_normalise
from tagloom.operators import clustering, inference
from tagloom.operators.neighbours import nearest, nearest_approx
from tagloom.plans.inputs import (
    read_image_catalog,
    read_image_contents,
    decode_valid_images,
    read_images_with_valid_features,
)
from tagloom.sources.storage import materialize
from tagloom.sources.tables import read_table
from tagloom.tasks import repartition_small_input


def _to_unit_vectors(
    df: DataFrame, key: str = "file_id", features_col: str = "features"
) -> DataFrame:
    return repartition_small_input(df).select(
        F.col(key).alias("id"), l2_normalise(F.col(features_col)).alias("vector")
    )


def _to_cosine_matches(pairs: DataFrame, key: str) -> DataFrame:
    cosine = 1 - F.col("half_square")
    return pairs.select(
        F.col("probe_id").alias(key), "rank", "match_id", cosine.alias("cosine")
    )


def _find_shop_matches(images: DataFrame, k: int) -> DataFrame:
    """Match each image without a URL to the ``k`` most cosine-similar images that have one."""
    uploaded_images = images.filter(F.isnull("url"))
    shop_images = images.filter(F.isnotnull("url"))
    pairs = nearest(_to_unit_vectors(uploaded_images), _to_unit_vectors(shop_images), k)
    urls = shop_images.select(
        F.col("file_id").alias("match_id"), F.col("url").alias("match_url")
    )
    return (
        _to_cosine_matches(pairs, "file_id")
        .join(urls, "match_id")
        .select("file_id", "rank", "match_id", "match_url", "cosine")
    )


def similar_images(spark: SparkSession, input_dir: str, *, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest shop images by feature vector for each manually uploaded image."""
    return _find_shop_matches(read_images_with_valid_features(spark, input_dir), k)


def similar_images_pretrained(
    spark: SparkSession,
    input_dir: str,
    *,
    network: str,
    input_name: str,
    output_name: str,
    prepare: Callable[[DecodedImage], np.ndarray] = ModelPreprocessor(),
    k: int = 10,
) -> DataFrame:
    """Run the same search as `similar_images`, using embeddings from the given ONNX network.

    ``prepare`` converts a decoded image to the network's input array.
    """
    signature = inference.GraphSignature(input_name, output_name, prepare)
    embeddings = inference.run_network(
        read_image_contents(spark, input_dir), network, signature
    )
    images = (
        read_image_catalog(spark, input_dir)
        .join(embeddings.withColumnRenamed("output", "features"), "file_id")
        .filter(is_valid_vector(F.col("features")))
    )
    return _find_shop_matches(materialize(images, "features"), k)


def similar_images_approx(
    spark: SparkSession, input_dir: str, *, k: int = 10, recall: float = 0.98
) -> DataFrame:
    """Find the approximate nearest neighbours of every image in the collection.

    ``recall`` is the target fraction of true neighbours to retrieve.
    """
    vectors = _to_unit_vectors(read_images_with_valid_features(spark, input_dir))
    matches = _to_cosine_matches(nearest_approx(vectors, k, recall), "file_id")
    return matches.withColumn("cosine", F.round("cosine", 9))


def similar_images_by_pixels(
    spark: SparkSession, input_dir: str, *, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest shop images by local colour for each manually uploaded image.

    The distance is the root mean square difference of the cell means.
    """
    catalog = read_image_catalog(spark, input_dir)
    contents = read_image_contents(spark, input_dir)
    images = decode_valid_images(catalog, contents).select(
        F.col("file_id").alias("id"), F.col("cell_means").alias("vector"), "url"
    )
    return nearest(
        images.filter(F.isnull("url")), images.filter(F.isnotnull("url")), k
    ).select(
        F.col("probe_id").alias("file_id"),
        "rank",
        "match_id",
        F.sqrt(2 * F.col("half_square") / N_CELL_MEANS).alias("distance"),
    )


def similar_embeddings(spark: SparkSession, input_dir: str, *, k: int = 5) -> DataFrame:
    """Find each vector's exact cosine nearest neighbours among vectors of the same dimension."""
    valid_embeddings = read_table(spark, input_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"))
    )
    vectors = _to_unit_vectors(valid_embeddings, "vec_id", "embedding")
    return _to_cosine_matches(nearest(vectors, vectors, k, skip_self=True), "vec_id")


def cluster_similar_images(
    spark: SparkSession, input_dir: str, *, k: int = 16
) -> DataFrame:
    """Cluster all images by their L2-normalised feature vectors."""
    clusters = clustering.cluster(
        _to_unit_vectors(read_images_with_valid_features(spark, input_dir)), k
    )
    return clusters.select(F.col("id").alias("file_id"), "cluster_id", "distance")
