"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = """score spans row key others fingerprint component_id n_words hit_spans lang_pred length
    host shard record_id payload first slots print piece pool whole _0 a.b""".split()


def random_text(seed, n_words: int, vocab_size: int = 2_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


# Null, empty, blank and very long texts, a duplicate row, and null or duplicate ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "?!"),
    (5, "One"),
    (6, "ÉCOLE École\xa0naïve 😀 x\x0by\x1cz"),
    (7, random_text("long", 150_000)),
    (8, "the same row twice"),
    (8, "the same row twice"),
    (9, "one id, first text"),
    (9, "and quite another"),
    (None, "a row without id"),
    (-(2**63), "the least id"),
]


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def in_fold(doc_id: int, fold: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def get_executed_plan(df: DataFrame) -> str:
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString()
