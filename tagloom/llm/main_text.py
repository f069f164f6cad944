"""Main text extraction from web pages by comparing the pages of each host.

Each page is a stream of tag and word tokens. A suffix array over a host's streams finds long
n-grams shared by many of its pages. The blocks they cover are the host's template and are removed.
Boilerplate that differs on every page, such as ads and reader comments, cannot be detected by
repetition and is removed based on its markup instead.

Large hosts are split into shards without changing the result: an n-gram that occurs in a given
fraction of a host's pages occurs in at least that fraction of some shard's pages. Each shard's
suffix array therefore generates candidates, and every shard then counts all candidates for its host.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm import batches
from tagloom.llm.page_blocks import Zone, split_blocks
from tagloom.llm.suffix_array import find_shared_ngrams
from tagloom.sources.storage import materialize

SHARD_BYTES = 512 * 1024

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
# In a shard with very few pages, nearly every n-gram would become a candidate.
_MIN_SHARD_PAGES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUNS_SCHEMA = "host string, n_shards long, host_pages long, run long"


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for classifying a block as part of a host's template.

    At least ``coverage`` of the block's words must be in n-grams of ``run_tokens`` tokens that occur
    in at least ``share`` of the host's pages and at least ``min_pages`` pages. Articles quote and
    copy each other, so the stricter ``marked_`` thresholds apply to blocks marked up as content.
    A page that would still retain less than ``own_share`` of its marked words is treated as a
    near-duplicate and keeps its shared content.
    """

    run_tokens: int = 6
    coverage: float = 0.8
    share: float = 0.4
    min_pages: int = 2
    marked_share: float = 0.8
    marked_min_pages: int = 5
    own_share: float = 0.3

    def pages_needed(self, host_pages: int, is_marked: bool = False) -> int:
        threshold = max(self.min_pages, math.ceil(self.share * host_pages))
        marked_threshold = max(
            threshold, self.marked_min_pages, math.ceil(self.marked_share * host_pages)
        )
        return marked_threshold if is_marked else threshold


def _serialize_blocks(pages: pa.Array):
    """Serialize each page as compressed text with three lines per block: zone, tags and text."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def serialize_page(page: str | None) -> bytes:
        lines = (
            f"{zone:d}\n{tags}\n{text}\n"
            for zone, tags, text in split_blocks(page or "")
        )
        return compress("".join(lines).encode())

    return ([serialize_page(page) for page in pages.to_pylist()],)


class _HostShard:
    """A shard of one host's pages, represented as a single token stream."""

    def __init__(self, pages: pa.Table, template: TemplateConfig):
        self.pages, self._template = pages, template
        self.host_pages = pages["host_pages"][0].as_py() or len(pages)
        decompress = zstandard.ZstdDecompressor().decompress
        serialized = [decompress(blocks) for blocks in pages["blocks"].to_pylist()]
        lines = pc.split_pattern(
            pa.array([b"".join(serialized)], pa.string()), "\n"
        ).flatten()[:-1]
        self._lines = lines.filter(np.arange(len(lines)) % 3 > 0)
        self._zones = lines[::3].cast(pa.int8()).to_numpy()
        n_blocks = [page.count(b"\n") // 3 for page in serialized]
        self._block_pages = np.repeat(np.arange(len(pages)), n_blocks)

    @cached_property
    def _words(self) -> batches.WordBatch:
        return batches.split_words(self._lines)

    @cached_property
    def _token_pages(self) -> np.ndarray:
        return np.repeat(self._block_pages.repeat(2), self._words.counts)

    @cached_property
    def _numbered(self) -> tuple[np.ndarray, pa.Array]:
        return batches.factorize(self._words.values)

    def _run_hashes(self) -> np.ndarray:
        """Hash the n-gram starting at each token. Hashes are consistent across shards."""
        token_ids, distinct = self._numbered
        tokens = distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        token_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens)
        )[token_ids]
        hashes = token_hashes
        for offset in range(1, self._template.run_tokens):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + token_hashes[offset:]
        return hashes.view(np.int64)

    def _locate(self, ngrams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each n-gram occurrence and its row index in ``ngrams``."""
        ngram_indices = batches.lookup_indices(
            self._run_hashes(), ngrams["run"].to_numpy()
        )
        starts = np.flatnonzero(ngram_indices >= 0)
        pages = self._token_pages
        starts = starts[pages[starts] == pages[starts + self._template.run_tokens - 1]]
        return starts, ngram_indices[starts]

    def propose(self) -> pa.Table:
        """Return candidate n-grams that meet the host's page threshold, scaled to this shard."""
        host_threshold = self._template.pages_needed(self.host_pages)
        shard_threshold = -(-host_threshold * len(self.pages) // self.host_pages)
        length = self._template.run_tokens
        starts = find_shared_ngrams(
            self._numbered[0], self._token_pages, length, shard_threshold
        )
        keys = self.pages.select(["host", "n_shards"]).take(np.zeros(len(starts), int))
        keys = keys.append_column("host_pages", [np.full(len(starts), self.host_pages)])
        return keys.append_column("run", [self._run_hashes()[starts]])

    def count(self, ngrams: pa.Table) -> pa.Table:
        starts, ngram_indices = self._locate(ngrams)
        ngram_page_pairs = np.unique(ngram_indices << 32 | self._token_pages[starts])
        n_pages = np.bincount(ngram_page_pairs >> 32, minlength=len(ngrams))
        return ngrams.drop_columns("shard").append_column("n_pages", [n_pages])

    def _repetition(self, ngrams: pa.Table) -> np.ndarray:
        """Return, for each token, the highest page frequency among the n-grams covering it."""
        starts, ngram_indices = self._locate(ngrams)
        n_pages = ngrams["n_pages"].to_numpy()[ngram_indices]
        token_freq = np.zeros(len(self._words.values), np.int64)
        for offset in range(self._template.run_tokens):
            token_freq[starts + offset] = np.maximum(
                token_freq[starts + offset], n_pages
            )
        return token_freq

    def _kept_blocks(self, ngrams: pa.Table) -> np.ndarray:
        def mean_per_block(values: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(values))[self._words.bounds]
            return np.diff(sums)[1::2] / self._words.counts[1::2]

        thresholds = (
            self._template.pages_needed(self.host_pages, is_marked)
            for is_marked in (True, False)
        )
        thresholds = np.where(self._zones > Zone.BODY, *thresholds)
        token_freq = self._repetition(ngrams)
        coverage = mean_per_block(
            token_freq >= np.repeat(thresholds.repeat(2), self._words.counts)
        )
        is_eligible = self._zones > Zone.ASIDE
        keep_mask = is_eligible & (coverage < self._template.coverage)
        block_freq = mean_per_block(token_freq)
        n_words = self._words.counts[1::2]
        # Treat pages with little unique marked content as near-duplicates, and pages with no
        # blocks left as duplicates. Both keep their least shared blocks.
        is_marked = self._zones > Zone.BODY
        n_kept, n_dropped = (
            self._page_sums(n_words * (is_marked & mask))
            for mask in (keep_mask, ~keep_mask)
        )
        is_near_duplicate = n_kept < self._template.own_share * (n_kept + n_dropped)
        keep_mask |= is_near_duplicate & self._least_shared(
            is_marked & ~keep_mask, block_freq
        )
        return keep_mask | (self._page_sums(keep_mask) == 0) & self._least_shared(
            is_eligible, block_freq
        )

    def _page_sums(self, values: np.ndarray) -> np.ndarray:
        """Return, for each block, the sum of ``values`` over all blocks of its page."""
        return np.bincount(self._block_pages, values)[self._block_pages]

    def _least_shared(self, mask: np.ndarray, block_freq: np.ndarray) -> np.ndarray:
        """Select masked blocks with frequency at most midway from their page's minimum to all pages."""
        min_freq = np.full(len(self.pages), np.inf)
        np.minimum.at(min_freq, self._block_pages[mask], block_freq[mask])
        return mask & (
            block_freq <= (min_freq[self._block_pages] + self.host_pages) / 2
        )

    def extract(self, ngrams: pa.Table) -> pa.Table:
        kept_indices = np.flatnonzero(self._kept_blocks(ngrams))
        offsets = np.searchsorted(
            self._block_pages[kept_indices], np.arange(len(self.pages) + 1)
        )
        blocks = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._lines.take(2 * kept_indices + 1)
        )
        return self.pages.select(["page_id", "url"]).append_column(
            "text", pc.binary_join(blocks, "\n")
        )


def _shard_by_host(pages: DataFrame, shard_bytes: int) -> DataFrame:
    host = F.lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1)
    ).alias("host")
    page_id = F.col("page_id").cast("long").alias("page_id")
    pages = pages.select(page_id, F.col("url").alias("url"), "html", host)
    n_shards = F.least(
        F.ceil(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 256) / shard_bytes),
        F.floor(F.count("*") / _MIN_SHARD_PAGES),
    )
    host_sizes = pages.groupBy("host").agg(
        F.count("*").alias("host_pages"), n_shards.alias("n_shards")
    )
    return (
        batches.add_columns(pages, ["html"], _serialize_blocks, "html binary")
        .withColumnRenamed("html", "blocks")
        .join(
            materialize(host_sizes.filter("n_shards > 1"), "large-hosts"),
            "host",
            "left",
        )
        .fillna({"n_shards": 1})
        .withColumn("shard", F.pmod(F.xxhash64("page_id", "url", "blocks"), "n_shards"))
    )


def extract_main_text(
    pages: DataFrame,
    *,
    template: TemplateConfig = TemplateConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each full ``html``, one block per line.

    Null html and pages without content give empty text. Pages without a host are grouped as one
    host. If a host has only one page, blocks are removed based on markup alone. Exact duplicates
    keep their content instead of having it all removed as template. Duplicate rows are preserved,
    empty input gives empty output, and other columns are ignored.
    """

    def replicate_to_shards(ngrams: DataFrame):
        shard = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
        return ngrams.withColumn("shard", shard).groupBy("host", "shard")

    def count_ngrams(shard_pages: pa.Table, ngrams: pa.Table) -> pa.Table:
        return (
            _HostShard(shard_pages, template).count(ngrams)
            if len(shard_pages) and len(ngrams)
            else pa.table({})
        )

    def extract_text(shard_pages: pa.Table, ngrams: pa.Table) -> pa.Table:
        return (
            _HostShard(shard_pages, template).extract(ngrams)
            if len(shard_pages)
            else pa.table({})
        )

    # All three steps use the same grouping keys, so the pages are parsed and shuffled only once.
    shards = _shard_by_host(pages, shard_bytes).groupBy("host", "shard")
    candidates = shards.applyInArrow(
        lambda shard_pages: _HostShard(shard_pages, template).propose(), _RUNS_SCHEMA
    ).distinct()
    counts = shards.cogroup(replicate_to_shards(candidates)).applyInArrow(
        count_ngrams, f"{_RUNS_SCHEMA}, n_pages long"
    )
    totals = counts.groupBy(candidates.columns).agg(F.sum("n_pages").alias("n_pages"))
    frequent = totals.filter(F.col("n_pages") >= template.share * F.col("host_pages"))
    return shards.cogroup(replicate_to_shards(frequent)).applyInArrow(
        extract_text, "page_id long, url string, text string"
    )
