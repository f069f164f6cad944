import hashlib
from contextlib import contextmanager, nullcontext
from io import BytesIO

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import requests
from pyspark import TaskContext
from pyspark.sql import functions as F

from tagloom import tasks
from tagloom.operators import crawl
from tagloom.operators.crawl import PRODUCT_CARD
from tagloom.plans import crawling, crawling_sql
from tagloom.sources import stored, web
from tests.pages import ITEM_OPEN_TAG, card_html, page_html, reference_attribute_values
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    utc_datetime,
    load,
    recorded_writes,
    sorted_rows,
    session_settings,
    plan_nodes_with_column,
)

RESPONSE_COLUMNS = "response_id url status_code content fetched_at"


def test_extract_cards_matches_reference_parser(spark, small_dir):
    expected = {
        (row["response_id"], pos, src)
        for row in load(small_dir, "http_responses").to_pylist()
        if (row["service"], row["status_code"]) == ("page", 200) and row["content"]
        for pos, src in enumerate(
            reference_attribute_values(
                row["content"].decode(errors="replace"), PRODUCT_CARD, "src"
            )
        )
    }
    assert expected
    assert_same_rows(
        sorted_rows(crawling.extract_cards(spark, small_dir)), list(expected)
    )


def test_extract_page_links_matches_reference_parser(spark, small_dir):
    expected = [
        (row["page_id"], pos, href)
        for row in load(small_dir, "pages").to_pylist()
        for pos, href in enumerate(
            reference_attribute_values(row["html"], [("li", None), ("a", None)], "href")
        )
    ]
    assert expected
    assert_same_rows(
        sorted_rows(crawling.extract_page_links(spark, small_dir)), expected
    )


def test_malformed_html_preserves_links_and_positions(spark, tables):
    # Synthetic pages: {0} is an unclosed list item and {1} is a complete one.
    cases = {
        "<svg><title/></svg>{1}{1}": ["b", "b"],
        "{1}<svg><style/></svg>{1}": ["b", "b"],
        "{0}<h2>x</h3>{1}": [None, "b"],
        "{0}<td>{1}": [None, "b"],
        "<template>{1}</template>{1}": ["b"],
    }
    listing_pages = (
        page_html(case.format(ITEM_OPEN_TAG, card_html("b"))) for case in cases
    )
    columns = "response_id content"
    tables.add(
        "http_responses",
        columns,
        *enumerate(listing_pages),
        service="page",
        status_code=200,
    )
    link_pages = (case.format("<li>", "<li><a href=b></a></li>") for case in cases)
    tables.add("pages", "page_id html", *enumerate(link_pages))
    expected = [
        (n, *link)
        for n, links in enumerate(cases.values())
        for link in enumerate(links)
    ]
    assert sorted_rows(crawling.extract_cards(spark, tables.dir)) == expected
    assert sorted_rows(crawling.extract_page_links(spark, tables.dir)) == expected


@pytest.mark.parametrize("name", ["fetch_urls", "inherit_page_tags", "land_media"])
def test_bodies_are_read_once_and_never_sorted_or_shuffled(
    spark, small_dir, monkeypatch, name
):
    # The sample log is so small that it would otherwise be repartitioned across the cores.
    monkeypatch.setattr(tasks, "_FULL_TASK_BYTES", 0)
    results = []
    for limit in (crawl.MAX_BROADCAST_DELIVERIES, 0):
        monkeypatch.setattr(crawl, "MAX_BROADCAST_DELIVERIES", limit)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            with recorded_writes() as written_dfs:
                result_df = getattr(crawling, name)(spark, small_dir)
            response_dfs = (
                df
                for df in (*written_dfs, result_df)
                if "http_resp" in str(df.inputFiles())
            )
            plan_nodes = [
                node
                for df in response_dfs
                for node in plan_nodes_with_column("content", df)
            ]
            results.append(sorted_rows(result_df))
        # Above the broadcast limit, tasks read the requested bodies directly, without a Spark scan.
        assert plan_nodes.count("Scan") == (1 if limit else 0)
        assert not [node for node in plan_nodes if "Sort" in node or "Exchange" in node]
    assert results[0] == results[-1] != []


@pytest.mark.parametrize("limit", [crawl.MAX_BROADCAST_DELIVERIES, 0])
def test_only_requested_bodies_are_processed(spark, tmp_path, monkeypatch, limit):
    def fail_on_unrequested(bodies_df):
        is_requested = bodies_df.content.isNull() | bodies_df.content.cast(
            "string"
        ).endswith("7")
        checked_content = F.when(is_requested, bodies_df.content).otherwise(
            F.raise_error("not wanted")
        )
        return bodies_df.withColumn("content", checked_content)

    monkeypatch.setattr(crawl, "MAX_BROADCAST_DELIVERIES", limit)
    log_dir = tmp_path / "a 100% log"
    log_dir.mkdir()
    for start_id in (0, 200):
        ids = range(start_id, start_id + 200)
        responses = {
            "response_id": ids,
            "content": [None if n == 7 else b"%d" % n for n in ids],
        }
        pq.write_table(
            pa.table(responses), log_dir / f"{start_id}.parquet", row_group_size=45
        )
    responses = crawl.with_delivery_id(spark.read.parquet(str(log_dir)))
    requested_df = responses.filter("response_id IN (7, 17, 37, 187, 207, 397)")
    bodies = sorted_rows(
        crawl.read_bodies(responses, requested_df, fail_on_unrequested), "content"
    )
    assert bodies == [(None,), (b"17",), (b"187",), (b"207",), (b"37",), (b"397",)]


def test_only_status_200_with_content_is_usable(spark, tables):
    rows = [
        (1, "a", 200, b"abc"),
        (2, "a", 200, b""),
        (3, "b", 201, b"x"),
        (4, "c", 200, None),
    ]
    rows += [(5, "d", None, b"x"), rows[0]]
    tables.add(
        "http_responses", "response_id url status_code content", *rows, service="page"
    )
    usable_df = crawling.keep_ok_responses(spark, tables.dir)
    assert sorted_rows(usable_df) == [
        (1, "page", "a", None, 3),
        (2, "page", "a", None, 0),
    ]


def test_selectors_are_configurable(spark, tables):
    tables.add(
        "pages",
        "page_id html",
        (1, "<p class=x><b id=1><p><b id=2>"),
        (2, None),
        (3, ""),
    )
    steps = [("P", "x"), ("b", None)]
    links_df = crawling.extract_page_links(
        spark, tables.dir, steps=steps, attribute="id"
    )
    assert sorted_rows(links_df) == [(1, 0, "1")]


def test_images_inherit_listing_tags(spark, tables):
    tables.add(
        "listing_paths",
        "listing_id tag_names",
        (1, ["b", None, "a", "b"]),
        (2, None),
        project="p",
        base_url="s/",
        path="/x",
    )
    # Deliberately inject an invalid UTF-8 byte.
    content = page_html(card_html("é"), card_html("é"), card_html("?")).replace(
        b"?", b"\xff"
    )
    tables.add(
        "http_responses",
        RESPONSE_COLUMNS,
        *[(1, "s/x", 200, content, utc_datetime())] * 2,
        service="page",
    )
    assert sorted_rows(crawling.inherit_page_tags(spark, tables.dir)) == [
        (1, "p", "é", ["b", "a"]),
        (1, "p", "�", ["b", "a"]),
        (2, "p", "é", []),
        (2, "p", "�", []),
    ]


def test_land_media_is_idempotent_and_picks_up_newer_downloads(
    spark, tables, output_dir
):
    tables.add(
        "http_responses",
        RESPONSE_COLUMNS,
        (1, "h/a/x.png?v=/1", 200, b"one", utc_datetime()),
        (1, "h/a/x.png?v=/1", 200, b"one", utc_datetime()),
        (2, "h/b/x.png#top", 200, b"", utc_datetime()),
        (3, "h/c/", 200, None, utc_datetime()),
        (4, "late.wav", 200, b"early", utc_datetime()),
        (5, "late.wav", None, None, utc_datetime()),
        service="media",
    )
    for _ in range(2):
        report_df = crawling.land_media(spark, tables.dir, output_dir)
        assert_matches_sql(report_df, tables.dir, crawling_sql.LAND_MEDIA)
    assert sorted_rows(
        spark.read.parquet(f"{output_dir}/media"), "name", "content"
    ) == [
        ("x.png", b""),
        ("x.png", b"one"),
    ]

    newer_responses = [
        (6, "late.wav", 200, b"now", utc_datetime(2)),
        (7, "h/b/x.png#top", 200, b"two", utc_datetime(2)),
    ]
    tables.add("http_responses", RESPONSE_COLUMNS, *newer_responses, service="media")
    report_df = crawling.land_media(spark, tables.dir, output_dir)
    assert_matches_sql(report_df, tables.dir, crawling_sql.LAND_MEDIA)
    assert sorted_rows(
        stored.read_published(spark, f"{output_dir}/failed_media"), "url"
    ) == [("h/c/",)]


def test_live_fetch_retries_only_transient_failures(spark, tables):
    @contextmanager
    def fake_transport():
        seen_urls = set()

        def get(url, headers, timeout):
            is_first_attempt = url not in seen_urls
            seen_urls.add(url)
            if url == "s/down":
                raise TimeoutError
            if url == "s/malformed":
                raise ValueError
            if url == "s/gone" or (url == "s/busy" and is_first_attempt):
                return (404 if url == "s/gone" else 503), b""
            return 200, f"{headers['Accept']} {timeout}".encode()

        yield get

    paths = ["fine", "/fine", "busy", "gone", "down", "malformed"]
    tables.add("listing_paths", "listing_id path", *enumerate(paths), base_url="s")
    report_df = crawling.fetch_live_urls(
        spark,
        input_dir=tables.dir,
        output_dir=tables.dir,
        headers={"Accept": "x"},
        policy=web.FetchPolicy(timeout_seconds=2, max_attempts=4, backoff_seconds=0),
        transport=fake_transport,
    )
    assert sorted_rows(
        report_df, "listing_id", "status_code", "n_attempts", "is_ok"
    ) == [
        (0, 200, 1, True),
        (1, 200, 1, True),
        (2, 200, 2, True),
        (3, 404, 1, False),
        (4, None, 4, False),
        (5, None, 1, False),
    ]
    assert set(sorted_rows(report_df.filter("is_ok"), "sha256")) == {
        (hashlib.sha256(b"x 2").hexdigest(),)
    }
    assert len(load(tables.dir, "http_responses")) == 5
    replayed_df = crawling.fetch_urls(spark, tables.dir)
    assert sorted_rows(replayed_df.drop("n_attempts")) == sorted_rows(
        report_df.drop("n_attempts")
    )


def test_http_transport_sends_headers_and_timeout(monkeypatch):
    def fake_send(_adapter, request, timeout, **_):
        response = requests.Response()
        response.status_code, response.request = 203, request
        response.raw = BytesIO(
            f"{request.method} {request.headers['Accept']} {timeout}".encode()
        )
        response.headers["Retry-After"] = "1"
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", fake_send)
    with web.http_transport() as get:
        result = get("https://shop.example/", {"Accept": "x"}, 3)
        assert result == (203, b"GET x 3", {"Retry-After": "1"})
    limited_transport = web.FetchPolicy(max_body_bytes=6).limit(web.http_transport)
    with limited_transport() as get, pytest.raises(ValueError, match="more than 6"):
        get("https://shop.example/", {"Accept": "x"}, 3)


def test_fetch_limits_tasks_per_host(spark):
    def respond_with_partition_id(*_):
        return TaskContext.get().partitionId(), b""

    urls_df = spark.range(200).selectExpr("concat('https://shop.example/', id) AS url")
    policy = web.FetchPolicy(connections=8, connections_per_host=2)
    responses_df = web.fetch(
        urls_df,
        web.build_header_map({}),
        policy,
        lambda: nullcontext(respond_with_partition_id),
    )
    assert len(set(sorted_rows(responses_df, "status_code"))) <= 2
