"""Fetch URLs and call services from Spark tasks."""

import functools
import json
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.urls import split_url
from tagloom.tasks import map_rows_with_resource

# Status code and body, optionally followed by the response headers.
RawResponse = tuple[int, bytes | None] | tuple[int, bytes | None, Mapping[str, str]]
# get(url, headers, timeout in seconds) returns a response. It raises OSError if no response is
# received and ValueError if the request is invalid.
GetFunction = Callable[[str, Mapping[str, str], float], RawResponse]
Transport = Callable[[], AbstractContextManager[GetFunction]]
# post(operation, JSON body, timeout in seconds) returns and raises in the same way.
PostFunction = Callable[[str, str, float], RawResponse]
Service = Callable[[], AbstractContextManager[PostFunction]]
# accept(status code, body) returns whether a response is usable. Both are None if there was none.
ResponsePredicate = Callable[[int | None, bytes | None], bool]

MAX_BODY_BYTES = 128 * 1024 * 1024

# Status codes that indicate a transient failure.
_RETRYABLE_STATUS_CODES = frozenset({408, 429, 500, 502, 503, 504})
_RESPONSES_PER_BATCH = 1_024


@contextmanager
def http_transport(max_bytes: int = MAX_BODY_BYTES) -> Iterator[GetFunction]:
    """Yield a connection-pooled HTTP GET function that fails if the body exceeds ``max_bytes``."""
    import requests

    with requests.Session() as session:

        def get(url: str, headers: Mapping[str, str], timeout: float) -> RawResponse:
            with session.get(
                url, headers=headers, timeout=timeout, stream=True
            ) as response:
                body = bytearray()
                for chunk in response.iter_content(2**16):
                    body += chunk
                    if len(body) > max_bytes:
                        raise ValueError(f"the body has more than {max_bytes} bytes")
                return response.status_code, bytes(body), response.headers

        yield get


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout and retry settings, and total and per-host concurrency limits.

    A request whose response body exceeds ``max_body_bytes`` fails with a descriptive error.
    """

    timeout_seconds: float = 10.0
    max_attempts: int = 3
    backoff_seconds: float = 0.5
    connections: int | None = None
    connections_per_host: int = 32
    max_body_bytes: int = MAX_BODY_BYTES

    def __post_init__(self):
        if min(self.max_attempts, self.connections_per_host) < 1:
            raise ValueError("max_attempts and connections_per_host must be at least 1")

    def n_tasks(self, spark: SparkSession) -> int:
        return self.connections or spark.sparkContext.defaultParallelism

    def limit(self, transport: Transport) -> Transport:
        """Make the built-in transport abort past ``max_body_bytes``; return others unchanged."""
        is_built_in = transport is http_transport
        return (
            functools.partial(transport, self.max_body_bytes)
            if is_built_in
            else transport
        )


class RequestResult(NamedTuple):
    """The outcome of one request. A failed request that ``was_sent`` may succeed on retry."""

    status_code: int | None
    content: bytes | None
    headers: Mapping[str, str]
    error: str | None = None
    was_sent: bool = True


def send_once(
    send: GetFunction | PostFunction, policy: FetchPolicy, *request_args
) -> RequestResult:
    try:
        status_code, content, *headers = send(*request_args, policy.timeout_seconds)
        if len(content or b"") > policy.max_body_bytes:
            raise ValueError(f"the body has more than {policy.max_body_bytes} bytes")
    except (OSError, ValueError) as exc:
        error = f"{type(exc).__name__}: {exc}"
        return RequestResult(None, None, {}, error, not isinstance(exc, ValueError))
    return RequestResult(status_code, content, dict(*headers))


def _send_with_retries(
    send: GetFunction | PostFunction, policy: FetchPolicy, *request_args
) -> tuple:
    for attempt in range(1, policy.max_attempts + 1):
        status_code, content, _, error, was_sent = send_once(
            send, policy, *request_args
        )
        is_retryable = was_sent if error else status_code in _RETRYABLE_STATUS_CODES
        if not is_retryable or attempt == policy.max_attempts:
            break
        time.sleep(policy.backoff_seconds * 2 ** (attempt - 1))
    return status_code, content, attempt, error, time.time()


def _send_all(
    requests_df: DataFrame,
    connect: Transport | Service,
    policy: FetchPolicy,
    convert_payload: Callable,
    accept: ResponsePredicate | None = None,
) -> DataFrame:
    """Replace ``target`` and ``payload`` with the response. Each task sends requests serially."""

    def send_request(send: GetFunction | PostFunction, target: str, payload) -> tuple:
        response = _send_with_retries(send, policy, target, convert_payload(payload))
        return (*response, accept(*response[:2])) if accept else response

    @contextmanager
    def open_client():
        with connect() as send:
            yield functools.partial(send_request, send)

    output_schema = "status_code int, content binary, n_attempts int, error string, fetched_at double"
    output_schema += ", is_accepted boolean" if accept else ""
    responses_df = map_rows_with_resource(
        requests_df,
        ["target", "payload"],
        open_client,
        output_schema,
        _RESPONSES_PER_BATCH,
    )
    return responses_df.withColumn("fetched_at", F.timestamp_seconds("fetched_at"))


def build_header_map(headers: Mapping[str, str | Column]) -> Column:
    """Build a map column of headers, dropping nulls. Values may depend on the row's ``url``."""
    header_map = F.create_map(
        *(F.lit(item) for pair in headers.items() for item in pair)
    )
    return F.map_filter(
        header_map.cast("map<string, string>"), lambda _, value: value.isNotNull()
    )


def fetch(
    urls_df: DataFrame,
    headers: Column,
    policy: FetchPolicy = FetchPolicy(),
    transport: Transport = http_transport,
    accept: ResponsePredicate | None = None,
) -> DataFrame:
    """Fetch each distinct non-null ``url`` with its ``headers``, which are kept in the result.

    Requests that get no response produce a row with an ``error``. Every evaluation of the result
    fetches again, as does a retried task, so materialize it first. If ``accept`` is given, its
    result is added as ``is_accepted``, which avoids sending the body to Python a second time.
    """
    salted_host_key = F.xxhash64(
        split_url("url").host, F.pmod(F.xxhash64("url"), policy.connections_per_host)
    )
    requests_df = (
        urls_df.select("url")
        .dropna()
        .distinct()
        .repartition(policy.n_tasks(urls_df.sparkSession), salted_host_key)
        .withColumn("headers", headers)
        # Python deserializes a JSON string much faster than an Arrow map.
        .withColumns({"target": F.col("url"), "payload": F.to_json("headers")})
    )
    return _send_all(requests_df, policy.limit(transport), policy, json.loads, accept)


def call_service(
    requests_df: DataFrame, service: Service, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Like `fetch`, but POST each row's ``body`` to its ``operation`` on a single service."""
    n_tasks = min(policy.n_tasks(requests_df.sparkSession), policy.connections_per_host)
    payloads_df = requests_df.repartition(n_tasks).withColumnRenamed("body", "payload")
    return _send_all(
        payloads_df.withColumn("target", F.col("operation")), service, policy, str
    )
