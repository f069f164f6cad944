"""Test helpers for building input tables and comparing results."""

import math
import uuid
from contextlib import contextmanager, nullcontext
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.sources.tables import SCHEMAS


def utc_datetime(
    month: int = 1, day: int = 1, hour: int = 0, minute: int = 0
) -> datetime:
    return datetime(2024, month, day, hour, minute, tzinfo=UTC)


class InputTables:
    """A directory of Parquet input tables, all initially empty."""

    def __init__(self, folder: Path):
        self.dir = str(folder)
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, columns: str, *rows: tuple, **constants) -> None:
        """Append rows as a new file. Omitted timestamps default to 2024-01-01, other columns to null."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        assert {*columns.split(), *constants} <= set(schema.names)
        defaults = {
            field.name: utc_datetime()
            for field in schema
            if pa.types.is_timestamp(field.type)
        }
        records = [
            defaults | constants | dict(zip(columns.split(), row, strict=True))
            for row in rows
        ]
        self.add_file(name, pa.Table.from_pylist(records, schema))

    def add_file(self, name: str, table: pa.Table) -> None:
        table_dir = Path(self.dir, f"{name}.parquet")
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
        )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def load(input_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{input_dir}/{name}.parquet")


def run_sql(input_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table = load(input_dir, name)
            if not table.column_names:
                table = to_arrow_schema(StructType.fromDDL(SCHEMAS[name])).empty_table()
            connection.register("given", table)
            connection.execute(f"CREATE TABLE {name} AS FROM given")
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    return (
        value.replace(tzinfo=value.tzinfo or UTC)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*values)), key=_sort_key
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal, ignoring order and allowing a small floating-point tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, input_dir: str, statement: str) -> None:
    expected = run_sql(input_dir, statement)
    assert result_df.columns == expected.column_names
    assert_same_rows(sorted_rows(result_df), sorted_rows(expected))


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_writes():
    """Capture every DataFrame written to Parquet within the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        written_dfs.append(writer._df)
        original_write(writer, *args)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield written_dfs


@contextmanager
def recorded_task_counts(spark: SparkSession):
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    task_counts += [stage.numTasks for stage in stages if stage]


def plan_nodes_with_column(column: str, rows: DataFrame) -> list[str]:
    """Return the names of the physical plan nodes whose output includes `column`."""
    plan = rows._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if "Adaptive" in plan.nodeName() else plan]
    node_names = []
    while stack:
        node = stack.pop()
        stack += map(node.children().apply, range(node.children().size()))
        if f" {column}#" in node.output().mkString(" ", " ", ""):
            node_names.append(node.nodeName().split()[0])
    return node_names


def shuffle_record_counts(rows: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of records written by each shuffle."""
    rows.collect()
    stack = [rows._jdf.queryExecution().executedPlan()]
    record_counts = []
    while stack:
        node = stack.pop()
        stack += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            record_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return record_counts


def unreachable_transport():
    """Return a stub transport that raises ConnectionError on every request."""

    def get(url, headers, timeout):
        raise ConnectionError(url)

    return lambda: nullcontext(get)
