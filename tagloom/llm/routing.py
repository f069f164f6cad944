"""Batched request/response routing of integer pairs between text blocks and hash buckets.

The bucket count scales with corpus size. Each sender deduplicates its pairs, so frequent pairs do
not become hot keys, and packs all its requests for a bucket into a single row.

If every block wrote to every bucket, those rows would shrink and their count would grow
quadratically with the corpus. Each sender is therefore limited to `_MAX_FAN_OUT` receivers. Beyond
that, requests pass through relays, which merge them and repartition them into finer buckets.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm import batches

REQUEST_SCHEMA = "bucket long, sender long, left binary, right binary, n binary"
RESPONSE_SCHEMA = "bucket long, sender long, answers binary"

_TOKENS_PER_BUCKET = 1_000_000
# At about this fan-out, the overhead of a block's many small rows matches that of an extra hop.
_MAX_FAN_OUT = 512
_HASH_MODULUS = 2**31 - 1


def pack(values: np.ndarray) -> bytes:
    """Compress an array of 64-bit integers. Values from -1 to a few million compress best."""
    shifted = (values + 1).view("<u8")
    width = max(1, -(-int(shifted.max(initial=0)).bit_length() // 8))
    planes = np.stack([shifted.view(np.uint8)[i::8] for i in range(width)])
    header = np.array(planes.shape, "<i8").tobytes()
    return header + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: pa.Scalar) -> np.ndarray:
    """Decompress an integer array encoded by `pack`."""
    data = packed.as_buffer()
    width, size = np.frombuffer(data, "<i8", 2).tolist()
    planes = np.frombuffer(pa.decompress(data[16:], width * size, "zstd"), np.uint8)
    shifted = np.zeros(8 * size, np.uint8)
    for i, plane in enumerate(planes.reshape(width, size)):
        shifted[i::8] = plane
    return shifted.view("<i8") - 1


def _hash_pairs(lefts: np.ndarray | Column, rights: np.ndarray | Column):
    """Return a 31-bit hash of each pair. Each bucket covers a contiguous range of hashes."""
    return (
        lefts % _HASH_MODULUS * 950_706_376 + rights % _HASH_MODULUS * 742_938_285
    ) % _HASH_MODULUS


class Outbox:
    """One sender's outgoing pairs, deduplicated and sorted by bucket."""

    def __init__(self, lefts: np.ndarray, rights: np.ndarray):
        keys = _hash_pairs(lefts, rights) << 32 | np.arange(len(lefts))
        keys.sort()
        self._order = keys & 2**32 - 1
        self._keys, self._sides = keys, (lefts[self._order], rights[self._order])
        # Hash collisions can leave duplicate pairs here; the receiving bucket merges them.
        is_first = np.ones(len(keys), bool)
        is_first[1:] = np.logical_or(*(side[1:] != side[:-1] for side in self._sides))
        self._firsts = np.flatnonzero(is_first)

    def questions(
        self, sender: int, counts: np.ndarray | None, n_buckets: int
    ) -> pa.Table:
        """Build one request row per bucket, with its pairs and their summed ``counts`` (or 0)."""
        buckets = (self._keys[self._firsts] >> 32) * n_buckets >> 31
        bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        sums = np.zeros_like(self._firsts)
        if counts is not None:
            prefix_sums = np.append(0, counts[self._order].cumsum())
            sums = np.diff(prefix_sums[self._firsts], append=prefix_sums[-1])
        columns = *(side[self._firsts] for side in self._sides), sums
        packed = (
            [pack(chunk) for chunk in np.split(column, bucket_starts)[1:]]
            for column in columns
        )
        arrays = (pa.array(chunks, pa.binary()) for chunks in packed)
        names = ["bucket", "sender", "left", "right", "n"]
        return pa.table(
            [buckets[bucket_starts], np.full(len(bucket_starts), sender), *arrays],
            names,
        )

    def read(self, responses: pa.Table) -> np.ndarray:
        """Return the response value for each pair, in the original input order."""
        values = np.empty(len(self._order), np.int64)
        if len(values):
            distinct = np.concatenate(
                [*map(unpack, responses.sort_by("bucket")["answers"])]
            )
            values[self._order] = np.repeat(
                distinct, np.diff(self._firsts, append=len(values))
            )
        return values


class Inbox:
    """One receiver's incoming requests, concatenated into ``lefts`` and ``rights`` arrays."""

    def __init__(self, requests: pa.Table):
        self._questions = requests.sort_by("sender")
        lefts, rights = (
            [*map(unpack, self._questions[name])] for name in ("left", "right")
        )
        self.lefts = np.concatenate(lefts)
        self.rights = np.concatenate(rights)
        self._cuts = np.cumsum([*map(len, lefts)])[:-1]

    def counts(self) -> np.ndarray:
        return np.concatenate([*map(unpack, self._questions["n"])])

    def answers(self, values: np.ndarray) -> pa.Table:
        packed = pa.array(map(pack, np.split(values, self._cuts)))
        return self._questions.select(["bucket", "sender"]).append_column(
            "answers", packed
        )


@dataclass(frozen=True)
class Routes:
    """A routing plan that delivers requests in ``n_hops``, splitting ``fan_out`` ways per hop."""

    fan_out: int
    n_hops: int

    @classmethod
    def for_tokens(cls, n_tokens: int) -> "Routes":
        n_buckets = n_tokens // _TOKENS_PER_BUCKET + 1
        n_hops = max(1, math.ceil(math.log(n_buckets, _MAX_FAN_OUT)))
        return cls(math.ceil(n_buckets ** (1 / n_hops)), n_hops)

    @property
    def n_buckets(self) -> int:
        return self.fan_out**self.n_hops

    def bucket_of(self, left: Column, right: Column) -> Column:
        return F.shiftright(_hash_pairs(left, right) * self.n_buckets, 31)

    def exchange(
        self,
        requests: DataFrame,
        handler: Callable[[DataFrame], DataFrame],
        scratch: ExitStack,
        hop: int = 1,
    ) -> DataFrame:
        """Route requests, initially in ``fan_out`` buckets, to ``handler`` and responses back."""
        if hop == self.n_hops:
            return handler(requests)
        n_relays = self.fan_out ** (self.n_hops - hop)
        n_next_buckets = self.fan_out ** (hop + 1)

        def forward_requests(relay_requests: pa.Table) -> pa.Table:
            inbox = Inbox(relay_requests)
            relay_id = relay_requests["relay"][0].as_py()
            return Outbox(inbox.lefts, inbox.rights).questions(
                relay_id, inbox.counts(), n_next_buckets
            )

        def forward_responses(
            relay_requests: pa.Table, relay_responses: pa.Table
        ) -> pa.Table:
            inbox = Inbox(relay_requests)
            return inbox.answers(
                Outbox(inbox.lefts, inbox.rights).read(relay_responses)
            )

        relays = requests.withColumn("relay", F.pmod(F.xxhash64("sender"), n_relays))
        relays = batches.write_scratch_table(relays, "questions", scratch).groupBy(
            "bucket", "relay"
        )
        responses = self.exchange(
            relays.applyInArrow(forward_requests, REQUEST_SCHEMA),
            handler,
            scratch,
            hop + 1,
        )
        responses = responses.selectExpr(f"bucket div {self.fan_out} AS coarser", "*")
        return relays.cogroup(responses.groupBy("coarser", "sender")).applyInArrow(
            forward_responses, RESPONSE_SCHEMA
        )
