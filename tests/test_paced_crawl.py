"""Test rate-limited crawling with a fake transport and clock. No connections are opened."""

import hashlib
from collections import Counter
from contextlib import contextmanager
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tagloom.plans import crawling
from tagloom.sources import bucketed, pacing, stored, web
from tests.support import (
    plan_of,
    sorted_rows,
    session_settings,
    plan_nodes_with_column,
    unreachable_transport,
)


def simulated_clock():
    class Clock:
        seconds = 0.0

        def now(self) -> float:
            return self.seconds

        def sleep(self, seconds: float) -> None:
            self.seconds += seconds

    return Clock


def scripted_transport(responses: dict[str, list]):
    """Replay each URL's responses in order; None times out. Echo unlisted URLs as the body."""

    @contextmanager
    def connect():
        request_counts = Counter()

        def get(url, headers, timeout):
            request_counts[url] += 1
            response = responses.get(url, [(200, url.encode())])[: request_counts[url]][
                -1
            ]
            if response is None:
                raise TimeoutError(url)
            if response[2:] == ({"ETag": headers.get("If-None-Match")},):
                return 304, b""
            return response

        yield get

    return connect


def assert_rate_limited(attempts: list[tuple], burst: int = 5) -> None:
    """Check (host, seq, send time, status code) rows against a simulated per-host token bucket."""
    for _, host_attempts in groupby(attempts, lambda row: row[0]):
        now, tokens, backoff_until = 0, burst, 0
        for expected_seq, (_, seq, sent_at, status_code) in enumerate(host_attempts, 1):
            while not tokens or now < backoff_until:
                now, tokens = now + 1, min(tokens + 1, burst)
            assert (seq, sent_at) == (expected_seq, now)
            tokens = tokens - 1
            backoff_until = now + 30 * (status_code in (429, 503))


def test_crawl_rate_limits_hosts_and_rerun_fetches_only_new_urls(
    spark, tables, output_dir
):
    retry_headers = {"retry-after": "30"}
    responses = {
        "http://a/03": [(429, b"", retry_headers), (500, b""), (200, b"at last")],
        "http://A/07": [None, (503, b"", retry_headers)],
        "b": [(404, b"gone")],
        "c": [(200, None)],
    }
    urls = sorted({*responses, *(f"http://a/{n:02}" for n in range(20)), "x://b:1"})
    tables.add(
        "http_responses", "response_id url", *enumerate(urls * 2), service="media"
    )
    options = {"clock": simulated_clock(), "n_buckets": 3}
    # Use a small batch size so that one host's URLs span multiple Arrow batches.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        attempts = crawling.crawl_with_pacing(
            spark,
            tables.dir,
            output_dir,
            transport=scripted_transport(responses),
            **options,
        ).toArrow()
    assert_rate_limited(
        sorted_rows(attempts, "host", "seq", "sent_second", "status_code")
    )
    assert Counter(attempts["host"].to_pylist()) == {"a": 25, "": 2, "b:1": 1}
    contents = {url: url.encode() for url in urls if url not in responses}
    expected = {
        (url, 1): hashlib.sha256(body).hexdigest() for url, body in contents.items()
    }
    expected["http://a/03", 3] = hashlib.sha256(b"at last").hexdigest()
    expected |= {("http://A/07", 3): None, ("b", 1): None, ("c", 1): None}
    final_attempts = sorted_rows(
        attempts.filter(attempts["is_final"]), "url", "attempt", "sha256"
    )
    assert {
        (url, attempt): digest for url, attempt, digest in final_attempts
    } == expected

    tables.add("listing_paths", "listing_id base_url path", (1, "http://new/", "/page"))
    rerun_df = crawling.crawl_with_pacing(
        spark, tables.dir, output_dir, transport=unreachable_transport(), **options
    )
    assert sorted_rows(rerun_df.filter("host != 'new'")) == sorted_rows(attempts)
    failed_urls = sorted_rows(
        stored.read_published(spark, f"{output_dir}/failed_urls"), "url"
    )
    assert failed_urls == [("b",), ("c",), ("http://A/07",), ("http://new/page",)]
    assert (
        crawling.look_up_crawl(spark, tables.dir, crawl_dir=output_dir).count()
        == len(urls) + 1
    )


def test_refresh_stores_changes_and_keeps_content_on_transient_errors(
    spark, tables, output_dir
):
    def make_crawl_options(responses: dict[str, tuple | None]) -> dict:
        transport = scripted_transport(
            {url: [response] for url, response in responses.items()}
        )
        return {"transport": transport, "clock": simulated_clock()}

    def hash_content(content: bytes | None) -> str | None:
        return content and hashlib.sha256(content).hexdigest()

    etag_v1 = {"ETag": '"1"'}
    etag_v2 = {"ETag": '"2"'}
    # URL -> (initial response, refresh response, expected outcome, status code, stored content)
    cases = {
        "tagged": (
            (200, b"a", etag_v1),
            (200, b"not sent", etag_v1),
            "unchanged",
            304,
            b"a",
        ),
        "untagged": ((200, b"b"), (200, b"b"), "unchanged", 200, b"b"),
        "edited": ((200, b"c", etag_v1), (200, b"C", etag_v2), "changed", 200, b"C"),
        "removed": ((200, b"d"), (410, b"sorry"), "gone", 410, None),
        "down": ((200, b"e"), (500, b"sorry"), "stale", 500, b"e"),
        "silent": ((200, b"f"), None, "stale", None, b"f"),
        "back": ((503, b"sorry", etag_v1), (200, b"g", etag_v1), "new", 200, b"g"),
        "never": ((404, b""), (404, b""), "failed", 404, None),
    }
    tables.add("http_responses", "response_id url", *enumerate(cases), service="media")
    initial, refresh = (
        make_crawl_options({url: case[n] for url, case in cases.items()})
        for n in (0, 1)
    )
    crawling.crawl_with_pacing(spark, tables.dir, output_dir, n_buckets=2, **initial)
    expected = sorted(
        (url, *case[2:4], hash_content(case[4])) for url, case in cases.items()
    )
    assert (
        sorted_rows(crawling.refresh_crawl(spark, tables.dir, output_dir, **refresh))
        == expected
    )
    result_df = crawling.look_up_crawl(spark, tables.dir, crawl_dir=output_dir)
    assert sorted_rows(result_df, "url", "sha256") == [
        (row[0], row[3]) for row in expected
    ]
    appended_df = spark.read.parquet(f"{output_dir}/crawl_table").filter("revision = 1")
    assert sorted_rows(appended_df, "url") == [
        ("back",),
        ("edited",),
        ("never",),
        ("removed",),
    ]

    retried_df = crawling.refresh_crawl(
        spark, tables.dir, output_dir, only_failed=True, **make_crawl_options({})
    )
    assert sorted_rows(retried_df, "url", "outcome") == [
        ("never", "new"),
        ("removed", "new"),
    ]


def test_rate_limit_and_fetch_policy_are_configurable(spark):
    responses = {"//a": [(500, b"")], "//b": [(200, b"large")]}
    responses["x://h/1"] = [(429, b"", {"Retry-After": "61"})]
    urls_df = spark.createDataFrame(zip([*responses, "x://h/2", None]), "url string")
    rate_limit = pacing.RateLimit(per_second=0.25, burst=2, max_halt_seconds=60)
    policy = web.FetchPolicy(max_attempts=4, max_body_bytes=4)
    attempts_df = pacing.fetch_rate_limited(
        urls_df,
        {},
        rate_limit,
        policy,
        scripted_transport(responses),
        simulated_clock(),
    )
    assert sorted_rows(attempts_df, "url", "sent_at", "is_final", "error") == [
        *(("//a", sent_at, sent_at == 8, None) for sent_at in (0, 0, 4, 8)),
        ("//b", 12, True, "ValueError: the body has more than 4 bytes"),
        ("x://h/1", 0, False, None),
    ]


def test_throttled_host_does_not_block_other_hosts(spark):
    urls_df = spark.range(30).selectExpr("concat('http://', id % 3, '/', id) AS url")
    shared_clock = simulated_clock()()
    policy = web.FetchPolicy(connections=1)
    rate_limit = pacing.RateLimit(burst=1)
    attempts_df = pacing.fetch_rate_limited(
        urls_df, {}, rate_limit, policy, scripted_transport({}), lambda: shared_clock
    )
    assert_rate_limited(
        sorted_rows(attempts_df, "host", "seq", "sent_at", "status_code"), burst=1
    )


@pytest.mark.parametrize(
    ("headers", "seconds"),
    [
        ({"Retry-After": " 7 "}, 7),
        ({"Retry-After": "Thu, 01 Jan 1970 00:02:00 GMT"}, 20),
        (
            {
                "retry-after": "Fri, 01 Mar 2024 10:01:00 GMT",
                "Date": "1 Mar 2024 11:00 +0100",
            },
            60,
        ),
        ({"Retry-After": "Thu, 01 Jan 1970 00:00:00 GMT"}, 0),
        *(({"Retry-After": invalid}, 0) for invalid in ("", "-5", "soon", "²", "nan")),
    ],
)
def test_parses_retry_after_as_seconds_or_date(headers, seconds):
    assert pacing.parse_retry_after(headers, now=100) == seconds


@pytest.mark.parametrize(("max_named_keys", "per_task"), [(200, 1), (0, 1), (0, 0.3)])
def test_lookup_never_shuffles_content(
    spark, tmp_path, monkeypatch, max_named_keys, per_task
):
    monkeypatch.setattr(bucketed, "KEYS_PER_TASK", per_task)
    monkeypatch.setattr(bucketed, "MAX_NAMED_KEYS", max_named_keys)
    table_args = f"{tmp_path}/it's here", "url string, content binary", "url"
    pages_df = spark.range(60).selectExpr(
        "string(id) AS url", "binary(string(-id)) AS content"
    )
    table = bucketed.BucketedTable(spark, *table_args, n_buckets=5)
    for batch_df in (pages_df.filter("url < '3'"), pages_df):
        table.append(table.lacking(batch_df))
    for content in (b"second", b"third"):
        table.replace(
            pages_df.filter("url = '7'").withColumn("content", F.lit(content))
        )
    keys_df = spark.createDataFrame(
        zip(["1", "1", "44", "7", "none", None]), "url string"
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    if max_named_keys:
        # A plan without a join only reports its selected bucket count when this is disabled.
        settings["spark.sql.sources.bucketing.autoBucketedScan.enabled"] = "false"
    with session_settings(spark, settings):
        result_df = bucketed.BucketedTable(spark, *table_args).look_up(keys_df)
        assert sorted_rows(result_df) == [("1", b"-1"), ("44", b"-44"), ("7", b"third")]
        nodes = plan_nodes_with_column(
            "content", result_df.select("url", F.sha2("content", 256))
        )
    assert "Scan" in nodes and not [
        node for node in nodes if "Sort" in node or "Exchange" in node
    ]
    assert ("out of 5" if max_named_keys else "Bucketed: true") in plan_of(result_df)
    assert not spark.catalog.listTables(pattern="tagloom*")
