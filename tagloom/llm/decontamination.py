"""Detect and remove benchmark contamination in training documents."""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm import batches
from tagloom.llm.batches import NON_PUNCTUATION_MASK, WordBatch
from tagloom.llm.suffix_automaton import SuffixAutomaton
from tagloom.session import ship_package
from tagloom.sources import storage

WINDOW_WORDS = 10
AUTOMATON_BYTES = 2 * 1024 * 1024

# Replaces a removed span. It counts as a word, so the text around it cannot form a new window.
_ELLIPSIS = "\N{HORIZONTAL ELLIPSIS}".encode()
_CONTAMINATION_SCHEMA = """
    n_words long, n_hit long, hit_spans array<array<long>>, item_ids array<string>,
    longest_match long, cut_text string"""

Spans = list[list[int]]


def _merge_spans(spans: Iterable[list[int]]) -> Spans:
    merged: Spans = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class _BenchmarkMatcher:
    """Match texts against a set of benchmark items using a vocabulary and a suffix automaton."""

    def __init__(self, items: pa.Table, window_words: int, item_coverage: float):
        words = batches.split_words(
            items["text"].combine_chunks(), NON_PUNCTUATION_MASK
        )
        token_ids, self._vocabulary = batches.factorize(words.values)
        widths = np.clip(
            np.ceil(words.counts * item_coverage - 1e-9), 1, window_words
        ).astype(int)
        self._narrowest = widths[words.counts > 0].min(initial=window_words)
        self._item_ids = items["item_id"].to_pylist()
        sequences = [
            tokens.tolist() for tokens in np.split(token_ids, words.bounds[1:-1])
        ]
        self._automaton = SuffixAutomaton(sequences, widths.tolist())

    def _runs(
        self, words: WordBatch, token_ids: np.ndarray
    ) -> Iterable[tuple[int, int, int]]:
        """Return (text index, start, end) for each in-vocabulary run long enough to fit a window.

        Out-of-vocabulary words are skipped, as they would only reset the automaton to its root.
        """
        text_indices = np.where(token_ids >= 0, words.owners, -1)
        boundaries = np.flatnonzero(np.diff(text_indices, prepend=-1, append=-1))
        starts, ends = boundaries[:-1], boundaries[1:]
        mask = (text_indices[starts] >= 0) & (ends - starts >= self._narrowest)
        return zip(
            *(values[mask].tolist() for values in (text_indices[starts], starts, ends))
        )

    def find(self, words: WordBatch) -> dict[int, tuple[Spans, set[str], int]]:
        """Map the index of each text with a hit to its spans, item ids and longest match length."""
        automaton = self._automaton
        token_ids = batches.lookup_indices(words.values, self._vocabulary)
        spans = defaultdict(list)
        windows = defaultdict(set)
        longest = defaultdict(int)
        for row, start, end in self._runs(words, token_ids):
            matches = automaton.longest_matches(token_ids[start:end].data)
            for pos, (state, match_len) in enumerate(
                matches, start + 1 - int(words.bounds[row])
            ):
                if match_len >= self._narrowest:
                    for width, window in automaton.windows_ending(state, match_len):
                        spans[row].append([pos - width, pos])
                        windows[row].add(window)
                        longest[row] = max(longest[row], match_len)
        hits = {}
        for row, row_windows in windows.items():
            ids = {
                self._item_ids[i]
                for window in row_windows
                for i in automaton.items_of(window)
            }
            hits[row] = spans[row], ids - {None}, longest[row]
        return hits


def _remove_spans(text: str, spans: Spans) -> str:
    data = text.encode()
    boundaries = batches.find_word_boundaries(data, NON_PUNCTUATION_MASK).reshape(-1, 2)
    keep_starts = [0, *(boundaries[end - 1, 1] for _, end in spans)]
    keep_ends = [*(boundaries[start, 0] for start, _ in spans), len(data)]
    return _ELLIPSIS.join(
        data[start:end] for start, end in zip(keep_starts, keep_ends)
    ).decode()


def _build_matcher_loader(
    items: DataFrame, n_shards: int, *matcher_args
) -> Callable[[], Iterable[_BenchmarkMatcher]]:
    """Return a function that tasks call to iterate over the matchers for all benchmark items.

    A single matcher is broadcast. Multiple matchers are built on the executors, written to scratch
    storage and loaded lazily.
    """
    spark = items.sparkSession
    if n_shards == 1:
        broadcast = spark.sparkContext.broadcast(
            _BenchmarkMatcher(items.toArrow(), *matcher_args)
        )
        return lambda: [broadcast.value]

    def build_matcher(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"matcher": [pickle.dumps(_BenchmarkMatcher(shard, *matcher_args))]}
        )

    def load_matchers() -> Iterable[_BenchmarkMatcher]:
        filesystem, path = storage.resolve_filesystem(scratch_dir)
        for fragment in ds.dataset(path, filesystem=filesystem).get_fragments():
            yield from (
                pickle.loads(blob.as_buffer())
                for blob in fragment.to_table()["matcher"]
            )

    ship_package(spark)
    scratch_dir = storage.new_scratch_dir(spark, "automata")
    sharded = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), n_shards))
    matchers = (
        sharded.repartition(n_shards, "part")
        .groupBy("part")
        .applyInArrow(build_matcher, "matcher binary")
    )
    matchers.write.option("maxRecordsPerFile", 1).parquet(scratch_dir)
    return load_matchers


def _scan_texts(
    texts: pa.Array, matchers: Iterable[_BenchmarkMatcher]
) -> batches.Columns:
    words = batches.split_words(texts, NON_PUNCTUATION_MASK)
    spans = [[]] * len(texts)
    item_ids = [[]] * len(texts)
    longest = [0] * len(texts)
    for matcher in matchers:
        for row, (new_spans, new_ids, match_len) in matcher.find(words).items():
            spans[row] = _merge_spans(spans[row] + new_spans)
            item_ids[row] = sorted(new_ids.union(item_ids[row]))
            longest[row] = max(longest[row], match_len)
    n_hit = [sum(end - start for start, end in hits) for hits in spans]
    cleaned = [
        _remove_spans(text.as_py(), hits) if hits else None
        for text, hits in zip(texts, spans)
    ]
    return words.counts, n_hit, spans, item_ids, longest, cleaned


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    item_coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids``, ``longest_match`` and ``cut_text``.

    Matching ignores ASCII punctuation and case. A match with a benchmark item (``item_id``,
    ``text``) is a hit once it reaches ``window_words`` words or covers ``item_coverage`` of the
    item. Spans are half-open [start, end) word offsets, and ids are distinct, sorted strings.
    ``longest_match`` is the length of the longest word sequence that ends at a hit and occurs in a
    single item. ``cut_text`` is the text with each span replaced by an ellipsis. Without a hit,
    these two are 0 and null respectively.

    Documents of any length are streamed through the items' suffix automaton in a single pass,
    without being materialized or shuffled. Each automaton holds about ``automaton_bytes`` of item
    text. A larger benchmark is sharded and each batch of documents is scanned against every shard,
    with the same result.

    Null texts have no words. Items without words match nothing, duplicate items count once, and
    items with a null id produce hits but are omitted from ``item_ids``. Duplicate documents are
    preserved. Empty ``docs`` yields no rows, and an empty ``benchmark`` yields no hits. Input
    columns with the same name as an output column are replaced.
    """
    if window_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window_words must be positive, and item_coverage above 0 and at most 1"
        )
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_bytes = items.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / automaton_bytes)
    load_matchers = _build_matcher_loader(items, n_shards, window_words, item_coverage)
    return batches.add_columns(
        docs,
        ["text"],
        lambda texts: _scan_texts(texts, load_matchers()),
        _CONTAMINATION_SCHEMA,
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_hit_share: float = 0.5,
    **match_options,
) -> DataFrame:
    """Replace each contaminated span in the documents with an ellipsis.

    A document is dropped if more than ``max_hit_share`` of its words are contaminated. Documents
    without a hit (including null texts) and all other columns are unchanged. See
    `find_contamination` for the ``match_options``.
    """
    annotated = find_contamination(
        batches.nest_other_columns(docs), benchmark, **match_options
    )
    filtered = annotated.filter(F.col("n_hit") <= max_hit_share * F.col("n_words"))
    return batches.unnest_other_columns(
        filtered.withColumn("text", F.coalesce("cut_text", "text"))
    )
