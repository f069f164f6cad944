"""Fetch URLs with per-host rate limiting.

Each host has a token bucket owned by a single task, so its limit holds across the whole run.
More tasks would not increase throughput for that host. Its URLs stream through the task in
batches, and while it is throttled the task serves the other hosts in the batch.

A task that is retried after a failure starts with full buckets and repeats its requests.
"""

import heapq
import itertools
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.functions.urls import extract_host
from tagloom.sources import web
from tagloom.tasks import Batches, map_batches

_ATTEMPT_SCHEMA = """url string, attempt int, host string, seq bigint, sent_at double, status_code int,
    is_final boolean, error string, content binary, etag string, known_digest string"""
_CACHE_VALIDATOR_COLUMNS = ("known_etag", "known_digest")
_RESPONSES_PER_BATCH = 16


class Clock(Protocol):
    """Interface for reading the time and sleeping, in seconds. Each host gets its own instance."""

    def now(self) -> float: ...

    def sleep(self, seconds: float) -> None: ...


class SystemClock:
    """Monotonic clock in Unix epoch seconds, unaffected by system clock adjustments."""

    def __init__(self):
        self._offset = time.time() - time.monotonic()

    def now(self) -> float:
        return time.monotonic() + self._offset

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass(frozen=True)
class RateLimit:
    """Per-host limit of ``per_second`` sustained requests, with bursts of up to ``burst``.

    A host whose Retry-After exceeds ``max_halt_seconds`` is skipped for the rest of the run.
    """

    per_second: float = 1.0
    burst: int = 5
    max_halt_seconds: float = 3_600.0

    def __post_init__(self):
        if self.per_second <= 0 or self.burst < 1:
            raise ValueError("per_second must be positive, and burst at least 1")


class TokenBucket:
    """Token bucket rate limiter for one host. Tokens keep refilling while it is paused."""

    def __init__(self, pace: RateLimit, clock: Clock):
        self._pace = pace
        self._clock = clock
        self._tokens = pace.burst
        self._counted_at = self._halted_until = clock.now()

    def due(self) -> float:
        """Return the earliest time at which the next request may be sent."""
        next_token_at = (
            self._counted_at + max(1 - self._tokens, 0) / self._pace.per_second
        )
        return max(next_token_at, self._halted_until)

    def take(self) -> float:
        """Block until a request is allowed, consume a token and return the current time."""
        if (wait_seconds := self.due() - self._clock.now()) > 0:
            self._clock.sleep(wait_seconds)
        now = self._clock.now()
        new_tokens = (now - self._counted_at) * self._pace.per_second
        self._tokens, self._counted_at = (
            min(self._tokens + new_tokens, self._pace.burst) - 1,
            now,
        )
        return now

    def halt(self, seconds: float) -> None:
        self._halted_until = self._clock.now() + seconds


def _normalize_headers(headers: Mapping[str, str]) -> dict[str, str]:
    return {name.lower(): value.strip() for name, value in headers.items()}


def parse_retry_after(headers: Mapping[str, str], now: float) -> float:
    """Parse Retry-After (seconds or an HTTP date) into seconds; 0 if missing or invalid."""
    normalized = _normalize_headers(headers)
    value = normalized.get("retry-after", "")
    if value.isascii() and value.isdigit():
        return float(value)
    retry_at = parsedate_tz(value)
    server_time = parsedate_tz(normalized.get("date", ""))
    try:
        return (
            max(
                mktime_tz(retry_at) - (mktime_tz(server_time) if server_time else now),
                0,
            )
            if retry_at
            else 0
        )
    except (OverflowError, ValueError):
        return 0


class _HostCrawler:
    def __init__(
        self, name: str, pace: RateLimit, policy: web.FetchPolicy, clock: Clock
    ):
        self._name = name
        self._pace = pace
        self._policy = policy
        self._clock = clock
        self._numbers = itertools.count(1)
        self._is_left_alone = False
        self.bucket = TokenBucket(pace, clock)

    def visit(
        self, requests: list[dict], send_request: Callable[[dict], web.RequestResult]
    ) -> Iterator[tuple]:
        """Send the requests lazily, yielding one row per attempt."""
        for request in requests:
            for attempt in range(1, self._policy.max_attempts + 1):
                if self._is_left_alone:
                    return
                request_fields = self._name, next(self._numbers), self.bucket.take()
                status_code, content, headers, error, was_sent = send_request(request)
                retry_after = parse_retry_after(headers, self._clock.now())
                self.bucket.halt(retry_after)
                self._is_left_alone = retry_after > self._pace.max_halt_seconds
                is_retryable = (
                    was_sent
                    if status_code is None
                    else status_code == 429 or 500 <= status_code < 600
                )
                is_final = not is_retryable or attempt == self._policy.max_attempts
                response_fields = (
                    status_code,
                    is_final,
                    error,
                    content if is_final else None,
                )
                cache_validators = (
                    _normalize_headers(headers).get("etag"),
                    request["known_digest"],
                )
                yield request[
                    "url"
                ], attempt, *request_fields, *response_fields, *cache_validators
                if is_final:
                    break


def _interleave_by_due_time(
    host_attempts: list[tuple[TokenBucket, Iterator[tuple]]],
) -> Iterator[tuple]:
    """Interleave attempts from several hosts, always advancing the host that is due first."""
    heap = sorted(
        (bucket.due(), index) for index, (bucket, _) in enumerate(host_attempts)
    )
    while heap:
        _, index = heapq.heappop(heap)
        bucket, attempts = host_attempts[index]
        if attempt := next(attempts, None):
            yield attempt
            heapq.heappush(heap, (bucket.due(), index))


def fetch_rate_limited(
    urls_df: DataFrame,
    headers: Mapping[str, str],
    pace: RateLimit = RateLimit(),
    policy: web.FetchPolicy = web.FetchPolicy(),
    transport: web.Transport = web.http_transport,
    clock: Callable[[], Clock] = SystemClock,
) -> DataFrame:
    """Fetch each distinct non-null ``url`` and return one row per ``attempt``.

    Rows include the ``host``, a per-host sequence number ``seq``, ``sent_at``, ``status_code``,
    ``error``, and the ``content`` if the attempt ``is_final``. Network errors, 429 and 5xx are
    retried with no backoff beyond the host's rate limit and Retry-After. Every evaluation of the
    result fetches again, so materialize it first.

    For a cached URL, pass the ``etag`` of an earlier attempt as ``known_etag`` so that the host can
    respond with 304 and no body. ``known_digest`` is passed through unchanged.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ATTEMPT_SCHEMA))
    connect = policy.limit(transport)

    def fetch_partition(batches: Batches) -> Batches:
        crawler = current_host = None
        with connect() as get:

            def send_request(request: dict) -> web.RequestResult:
                etag = request["known_etag"]
                conditional_headers = {"If-None-Match": etag} if etag else {}
                return web.send_once(
                    get, policy, request["url"], dict(headers) | conditional_headers
                )

            for batch in batches:
                host_attempts = []
                for host, rows in itertools.groupby(
                    batch.to_pylist(), lambda row: row["host"]
                ):
                    if host != current_host:
                        crawler, current_host = (
                            _HostCrawler(host, pace, policy, clock()),
                            host,
                        )
                    host_attempts.append(
                        (crawler.bucket, crawler.visit(list(rows), send_request))
                    )
                for chunk in itertools.batched(
                    _interleave_by_due_time(host_attempts), _RESPONSES_PER_BATCH
                ):
                    yield pa.record_batch(list(zip(*chunk)), schema=schema)

    missing_cols = {
        name: F.lit(None).cast("string")
        for name in _CACHE_VALIDATOR_COLUMNS
        if name not in urls_df.columns
    }
    requests_df = urls_df.select(
        "url", *(name for name in _CACHE_VALIDATOR_COLUMNS if name not in missing_cols)
    )
    requests_df = requests_df.where(F.isnotnull("url")).dropDuplicates(["url"])
    requests_df = requests_df.withColumns({"host": extract_host("url"), **missing_cols})
    partitioned_df = requests_df.repartition(
        policy.n_tasks(urls_df.sparkSession), "host"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("host", "url"),
        fetch_partition,
        _ATTEMPT_SCHEMA,
    )
