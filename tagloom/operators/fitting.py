"""Fit logistic regression models for all projects at once, keeping the models in a DataFrame.

Each step is one pass over the data: tasks sum the gradients of their example blocks across all
projects and labels, then each project takes a Newton step. Spark ML would fit one model at a time
and need hundreds of passes for each.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.functions import logistic
from tagloom.sources.storage import materialize, materialize_with_metrics
from tagloom.tasks import Batches, map_batches, to_matrix

BLOCK_ROWS = 256
# Number of leading blocks per project used to estimate the Hessian of its loss.
SAMPLE_BLOCKS = 16
MAX_STEPS = 200
# Above this many tasks, partial sums are pre-aggregated by salted key before the per-project merge.
MAX_DIRECT_SUMS = 64

# ``step`` is the update that produced ``weights``; ``loss`` is the loss before that update.
_STATE = "project string, weights array<double>, step array<double>, loss double, is_done boolean"
_SUMS = f"{_STATE}, sums array<double>, sample array<array<double>>"


def _design_matrix(features: pa.Array) -> np.ndarray:
    matrix = to_matrix(features)
    return np.column_stack([matrix, np.ones(len(matrix))])


def _aggregate_blocks(blocks: Iterator[pa.RecordBatch], activation: str) -> dict:
    """Return a project's state with the partial sums and Hessian sample from the given blocks."""
    sums, sample = 0, []
    for block in blocks:
        features = block["features"].flatten()
        labels = block["targets"].flatten()
        inputs = _design_matrix(features)
        weights = to_matrix(block["weights"]).reshape(-1, inputs.shape[1])
        targets = np.zeros((len(inputs), len(weights)))
        targets[
            np.repeat(np.arange(len(inputs)), labels.value_lengths()), labels.flatten()
        ] = 1
        sums = sums + logistic.compute_block_stats(inputs, targets, weights, activation)
        if block["block"][0].as_py() < SAMPLE_BLOCKS:
            sample += list(inputs)
    (state,) = block.drop_columns(["block", "features", "targets"]).to_pylist()
    return state | {"sums": sums, "sample": sample}


def _advance(
    partials: pa.Table, activation: str, penalty: float, tolerance: float
) -> dict:
    """Return a project's next state: mark it converged, backtrack half a step, or take a new step."""
    (state,) = partials.drop_columns(["sums", "sample"])[:1].to_pylist()
    sample = to_matrix(partials["sample"].combine_chunks().flatten())
    weights = np.reshape(state["weights"], (-1, sample.shape[1]))
    totals = to_matrix(partials["sums"]).sum(axis=0)
    (_, loss), variances, gradient = np.split(totals / totals[0], [2, 2 + len(weights)])
    ridge = np.append(np.full(sample.shape[1] - 1, 2 * penalty), 0)
    loss += (ridge * weights**2).sum() / 2
    gradient = gradient.reshape(weights.shape) + ridge * weights
    if np.abs(gradient).max() < tolerance:
        return state | {"is_done": True}
    if not loss <= state["loss"]:
        half_step = np.array(state["step"]) / 2
        return state | {"weights": weights.ravel() - half_step, "step": half_step}
    step = logistic.newton_step(
        sample, weights, gradient, variances, ridge, activation
    ).ravel()
    return state | {"weights": weights.ravel() + step, "step": step, "loss": loss}


def _run_optimizer_step(
    blocks: DataFrame,
    n_tasks: int,
    states: DataFrame,
    activation: str,
    **hyperparams: float,
) -> DataFrame:
    sums_schema, state_schema = (
        to_arrow_schema(StructType.fromDDL(s)) for s in (_SUMS, _STATE)
    )

    def compute_partials(batches: Batches) -> Batches:
        rows = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
        for _, project_blocks in itertools.groupby(
            rows, lambda row: row["project"][0].as_py()
        ):
            yield pa.RecordBatch.from_pylist(
                [_aggregate_blocks(project_blocks, activation)], sums_schema
            )

    def merge_partials(partials: pa.Table) -> pa.Table:
        (merged,) = partials[:1].to_pylist()
        merged["sums"] = to_matrix(partials["sums"]).sum(axis=0)
        merged["sample"] = partials["sample"].combine_chunks().flatten().to_pylist()
        return pa.Table.from_pylist([merged], sums_schema)

    def update_state(partials: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_advance(partials, activation, **hyperparams)], state_schema
        )

    sums = map_batches(blocks.join(states, "project"), compute_partials, _SUMS)
    if n_tasks > MAX_DIRECT_SUMS:
        salted = sums.withColumn("salt", F.spark_partition_id() % math.isqrt(n_tasks))
        sums = salted.groupBy("project", "salt").applyInArrow(merge_partials, _SUMS)
    return sums.groupBy("project").applyInArrow(update_state, _STATE)


def _partition_into_blocks(examples: DataFrame, projects: DataFrame) -> DataFrame:
    """Hash examples into blocks, keeping each project's blocks contiguous within a partition."""
    block_id = F.pmod(F.xxhash64("file_id"), F.ceil(F.col("n_examples") / BLOCK_ROWS))
    targets = F.transform("tags", lambda tag: F.array_position("labels", tag) - 1)
    block_rows = F.collect_list(F.struct("features", "targets"))
    blocks = (
        examples.join(projects, "project")
        .select(
            "project", block_id.alias("block"), "features", targets.alias("targets")
        )
        .groupBy("project", "block")
        .agg(block_rows.features.alias("features"), block_rows.targets.alias("targets"))
    )
    return materialize(blocks.sortWithinPartitions("project"), "blocks")


def fit_weights(
    examples: DataFrame,
    projects: DataFrame,
    activation: str,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Fit one model per project and return its ``project``, ``labels`` and ``weights``.

    ``projects`` provides each project's ``labels``, ``n_examples`` and ``n_features``. A project
    converges once every gradient component is below ``tolerance`` in magnitude, and is excluded
    from later steps. Raises `RuntimeError` if any project has not converged after `MAX_STEPS`.
    """
    blocks = _partition_into_blocks(examples, projects)
    n_tasks = len(blocks.inputFiles())
    row_length = F.col("n_features") + 1
    zeros = F.array_repeat(F.lit(0.0), F.size("labels") * row_length)
    states = projects.select("project", zeros, zeros, F.lit(np.inf), F.lit(False))
    states = states.toDF(*StructType.fromDDL(_STATE).names)
    weight_matrix = F.transform(
        "labels", lambda _, i: F.slice("weights", i * row_length + 1, row_length)
    )
    converged = []
    hyperparams = {"penalty": penalty, "tolerance": tolerance}
    for _ in range(MAX_STEPS):
        states = _run_optimizer_step(blocks, n_tasks, states, activation, **hyperparams)
        counts = F.count_if("is_done"), F.count_if(~F.col("is_done"))
        states, n_converged, n_active = materialize_with_metrics(
            states, "models", *counts
        )
        if n_converged or not n_active:
            converged.append(states.where("is_done"))
        if not n_active:
            models = functools.reduce(DataFrame.union, converged).join(
                projects, "project"
            )
            return models.select("project", "labels", weight_matrix.alias("weights"))
        states = states.where("NOT is_done")
    raise RuntimeError(
        f"the models of {n_active} projects have not converged in {MAX_STEPS} steps"
    )
