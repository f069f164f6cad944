import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagloom.functions.distances import find_nearest_neighbours
from tagloom.operators import neighbours
from tagloom.plans import media_files, pictures_sql, similarity
from tests import media
from tests.support import assert_matches_sql, assert_same_rows, load, sorted_rows


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the block capacity so that cells are split into blocks even for small tables."""
    monkeypatch.setattr(neighbours, "BLOCK_CAPACITY", 700)


@pytest.fixture
def odd_vectors(tables):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.normal(size=(400, 4)).tolist(),
        *[[1.0, 2.0, 0.0, -1.0]] * 300,
        *([n, 2.0 * n, 0.0, -n] for n in range(2, 9)),
        [1.0, 0.0],
        [-3.0, 1e30],
        [5.0],
        *(None, [], [0.0] * 4, [1.0, None, 0, 0], [np.nan, 1, 1, 1], [np.inf, 1, 1, 1]),
    ]
    tables.add(
        "embeddings", "vec_id embedding", *zip(rng.permutation(len(vectors)), vectors)
    )
    return tables


def test_neighbour_search_handles_duplicate_and_invalid_vectors(spark, odd_vectors):
    matches_df = similarity.similar_embeddings(spark, odd_vectors.dir)
    assert_matches_sql(matches_df, odd_vectors.dir, pictures_sql.SIMILAR_EMBEDDINGS)


def test_ranking_resolves_distances_below_float32_precision():
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 30, (3, 16)).repeat(1_000, axis=0) + rng.normal(
        0, 0.01, (3_000, 16)
    )
    ids = np.arange(3_000)
    (matches,) = find_nearest_neighbours(
        ids[::30], vectors[::30], ids, vectors, 3, True
    )
    distances = np.linalg.norm(vectors[::30, None] - vectors, axis=2)
    assert matches["match_id"].tolist() == distances.argsort()[:, 1:4].ravel().tolist()


def test_blockwise_search_is_exact(spark, odd_vectors, small_blocks):
    matches_df = similarity.similar_embeddings(spark, odd_vectors.dir)
    assert_matches_sql(matches_df, odd_vectors.dir, pictures_sql.SIMILAR_EMBEDDINGS)


def test_block_reader_does_not_load_entire_candidate_file_into_memory(tmp_path):
    vectors = np.random.default_rng(0).random((50_000, 64))
    columns = {
        "id": range(len(vectors)),
        "vector": list(vectors),
        "cell": [64] * len(vectors),
    }
    pq.write_table(pa.table(columns), tmp_path / "candidates.parquet")
    baseline_bytes = pa.total_allocated_bytes()
    seen_ids = []
    for block in neighbours._iter_vector_blocks(
        f"file:{tmp_path}", slice(None), 64, 200_000
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < vectors.nbytes / 2
        ids, matrix = block
        assert np.array_equal(matrix, vectors[ids])
        seen_ids += ids.tolist()
    assert seen_ids == list(range(len(vectors)))


def test_search_with_few_queries_and_many_candidates(spark, small_dir, small_blocks):
    matches_df = similarity.similar_images(spark, small_dir)
    assert_matches_sql(matches_df, small_dir, pictures_sql.SIMILAR_IMAGES)


def read_unit_features(input_dir) -> dict[int, np.ndarray]:
    rows = sorted_rows(load(input_dir, "image_files"), "file_id", "features")
    return {
        file_id: np.array(v) / np.linalg.norm(v) for file_id, v in rows if v and any(v)
    }


@pytest.mark.parametrize("has_structure", [True, False])
def test_approximate_search_meets_minimum_recall(
    spark, large_dir, tables, small_blocks, has_structure
):
    noise = np.random.default_rng(0).normal(size=(2000, 32)).tolist()
    tables.add("image_files", "file_id features", *enumerate(noise))
    input_dir = large_dir if has_structure else tables.dir
    vectors = read_unit_features(input_dir)
    matrix = np.array(list(vectors.values()))
    top10_cutoffs = dict(zip(vectors, np.sort(matrix @ matrix.T, axis=1)[:, -11]))

    matches = sorted_rows(similarity.similar_images_approx(spark, input_dir))
    assert [row[:2] for row in matches] == [
        (f, rank) for f in vectors for rank in range(1, 11)
    ]
    assert len({(f, match) for f, _, match, _ in matches if f != match}) == len(matches)
    assert matches == sorted(matches, key=lambda row: (row[0], -row[3], row[2]))
    assert (
        max(
            abs(vectors[f] @ vectors[match] - cosine) for f, _, match, cosine in matches
        )
        < 1e-8
    )
    assert (
        np.mean([cosine > top10_cutoffs[f] - 1e-8 for f, _, _, cosine in matches])
        >= 0.95
    )


def test_clustering_converges_to_nearest_centroid_assignments(spark, large_dir):
    vectors = read_unit_features(large_dir)
    ids, clusters, distances = zip(
        *sorted_rows(similarity.cluster_similar_images(spark, large_dir))
    )
    assert list(ids) == list(vectors)
    assert set(clusters) == set(range(16))
    matrix, clusters = np.array(list(vectors.values())), np.array(clusters)
    centroids = np.array(
        [matrix[clusters == cluster_id].mean(axis=0) for cluster_id in range(16)]
    )
    centroid_distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), clusters])
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.99


@pytest.mark.parametrize("n_directions", [1, 5, 17])
def test_duplicate_vectors_do_not_produce_empty_clusters(spark, tables, n_directions):
    directions = np.random.default_rng(0).integers(1, 9, (n_directions, 32))
    indices = [0] * 200 + list(range(n_directions))
    rows = [
        (n, (directions[idx] * (1 + n % 3)).tolist()) for n, idx in enumerate(indices)
    ]
    tables.add("image_files", "file_id features", *rows, (-1, None), (-2, [1.0]))
    assignments = sorted_rows(similarity.cluster_similar_images(spark, tables.dir))
    assert {row[1] for row in assignments} == set(range(min(n_directions, 16)))
    assert (
        len({(idx, row[1]) for idx, row in zip(indices, assignments, strict=True)})
        == n_directions
    )


@pytest.fixture
def drawings(tables):
    images = [media.random_rgb(5, 4, seed) for seed in (0, 1, 2, 0, 3)]
    rows = [(n, f"u{n}" if n else None, media.png(rgb)) for n, rgb in enumerate(images)]
    tables.add(
        "image_files", "file_id url content", *rows, (8, None, b""), (9, "u9", b"")
    )
    return np.array([media.reference_cell_means(rgb) for rgb in images])


def test_similar_images_by_pooled_pixel_features(spark, tables, drawings):
    pooled_rows = sorted_rows(media_files.pooled_pixel_features(spark, tables.dir))
    readable_rows = [(n, True, means.tolist()) for n, means in enumerate(drawings)]
    assert pooled_rows == [*readable_rows, (8, False, None), (9, False, None)]

    distances = np.sqrt(((drawings - drawings[0]) ** 2).mean(axis=1)).tolist()
    ranked_ids = sorted(range(1, 5), key=distances.__getitem__)
    assert_same_rows(
        sorted_rows(similarity.similar_images_by_pixels(spark, tables.dir)),
        [
            (0, rank, match, distances[match])
            for rank, match in enumerate(ranked_ids, 1)
        ],
    )


def test_similar_images_by_pretrained_model(
    spark, tables, drawings, small_dir, tmp_path
):
    model = next(
        row for row in load(small_dir, "model_iterations").to_pylist() if row["graph"]
    )
    (tmp_path / "net.onnx").write_bytes(model["graph"])
    outputs = np.exp(
        np.column_stack([drawings, np.ones(5)]) @ np.array(model["weights"]).T
    )
    outputs /= np.linalg.norm(outputs, axis=1, keepdims=True)
    matches = similarity.similar_images_pretrained(
        spark,
        tables.dir,
        network=str(tmp_path / "net.onnx"),
        input_name="Placeholder:0",
        output_name="loss:0",
    ).toArrow()
    assert sorted_rows(matches)[0][:4] == (0, 1, 3, "u3")
    cosines = [cosine for _, cosine in sorted_rows(matches, "match_id", "cosine")]
    assert cosines == pytest.approx(outputs[1:] @ outputs[0], abs=1e-4)
