import json
import math
from collections import defaultdict
from contextlib import nullcontext
from datetime import timedelta

from tagloom.plans import service_calls, service_calls_sql
from tagloom.sources import stored, web
from tests.support import load, sorted_rows, run_sql

# Synthetic responses, most of them intentionally malformed.
ROUTING_CASES = [
    ("search", 200, b' {"value": 7, "a": {"b": [1, {}]}, "a": null}\r\n', "ok"),
    ("search", 200, b"{}", "ok"),
    ("search", 200, b'{"error": "x", "items": 1}', "ok"),
    ("search", 203, b"{}", "backend_error"),
    ("search", None, None, "backend_error"),
    *(
        ("search", 200, content, "invalid_input")
        for content in (
            None,
            b"",
            b" ",
            b"null",
            b'""',
            b"[{}]",
            b"{} x",
            b"{}{}",
            b"{},{}",
            b"{}]}",
            b'{"a": 1',
            b'{"a": 1,}',
            b'{"a": [1 2]}',
            b"{'a': 1}",
            b'{"a": NaN}',
            b'{"a": 01}',
            b'{"a": "\n"}',
            b'{"a": "\\x"}',
            b'{"a": "\xe9"}',
        )
    ),
    ("speech", 200, b'{"RecognitionStatus": "Success"}', "ok"),
    ("speech", 200, b'{"RecognitionStatus": "success"}', "unrecognized"),
    ("speech", 200, b"{}", "unrecognized"),
    ("intent", 200, b'{"topScoringIntent": {"score": "high", "intent": "None"}}', "ok"),
    ("intent", 200, b'{"topScoringIntent": {"intent": null}}', "unrecognized"),
    ("intent", 200, b'{"topScoringIntent": []}', "unrecognized"),
]


def add_responses(tables, service, *bodies, **constants):
    rows = [
        (response_id, json.dumps(body).encode())
        for response_id, body in enumerate(bodies)
    ]
    tables.add(
        "http_responses",
        "response_id content",
        *rows,
        *rows,
        (-1, b'{"cut": '),
        service=service,
        status_code=200,
        **constants,
    )


def test_route_errors_accepts_only_a_single_valid_json_object(
    spark, tables, output_dir
):
    rows = [(i, *case[:3]) for i, case in enumerate(ROUTING_CASES)]
    columns = "response_id service status_code content"
    tables.add("http_responses", columns, *rows, *rows, (-1, "page", 200, b"{}"))
    expected = [(i, case[3]) for i, case in enumerate(ROUTING_CASES)]
    routed_df = service_calls.route_errors(spark, tables.dir, output_dir)
    assert sorted_rows(routed_df, "response_id", "status") == expected

    accepted_df = stored.read_published(spark, f"{output_dir}/replies")
    assert sorted_rows(accepted_df, "response_id", "status") == [
        row for row in expected if row[1] == "ok"
    ]
    rejected_df = stored.read_published(spark, f"{output_dir}/rejected_replies")
    assert sorted_rows(rejected_df, "response_id", "content") == [
        (i, case[2]) for i, case in enumerate(ROUTING_CASES) if case[3] != "ok"
    ]


def test_positive_sentiment_threshold_is_inclusive(spark, tables, output_dir):
    documents = [
        {"id": "1", "score": 0.4999},
        {"id": "2", "score": 0.5},
        {"score": 1},
        {"id": "4"},
    ]
    add_responses(
        tables, "sentiment", {"documents": [*documents, None]}, {"documents": None}
    )
    assert sorted_rows(
        service_calls.sentiment_label(spark, tables.dir, output_dir)
    ) == [
        (0, 0, "1", 0.4999, "negative", "Document:1 = negative"),
        (0, 1, "2", 0.5, "positive", "Document:2 = positive"),
        (0, 2, None, 1.0, "positive", None),
        (0, 3, "4", None, None, None),
        (0, 4, None, None, None, None),
    ]
    unreadable_df = stored.read_published(
        spark, f"{output_dir}/unreadable_sentiment_replies"
    )
    assert sorted_rows(unreadable_df) == [(-1, b'{"cut": ')]


MALFORMED_ITEMS = ["x", 7, [], '{"contentUrl": "x", "id": "x", "tagName": "x"}']


def test_explode_urls_preserves_positions_with_malformed_items(spark, tables):
    hits = [{"contentUrl": "a"}, *MALFORMED_ITEMS, {"name": "b"}, {"contentUrl": "a"}]
    add_responses(tables, "search", {"value": hits}, {"value": []}, {"value": 3}, {})
    duplicate_key_body = b'{"value": [{"contentUrl": "c", "a": 1, "a": 2}, "x"]}'
    columns = "response_id service status_code content"
    tables.add("http_responses", columns, (9, "search", 200, duplicate_key_body))
    assert sorted_rows(service_calls.explode_urls(spark, tables.dir)) == [
        *((0, pos, url) for pos, url in enumerate(["a", *[None] * 5, "a"])),
        (9, 0, "c"),
        (9, 1, None),
    ]


def test_key_phrase_parsing_preserves_positions_with_malformed_items(spark, tables):
    documents = [
        *MALFORMED_ITEMS,
        {"id": "1", "keyPhrases": [" É\n", " É\n", None]},
        {"keyPhrases": 1},
    ]
    add_responses(
        tables, "keyPhrases", {"documents": documents, "errors": [{"id": "2"}]}
    )
    assert sorted_rows(service_calls.parse_key_phrase_replies(spark, tables.dir)) == [
        (0, 4, 0, "1", " É\n"),
        (0, 4, 1, "1", " É\n"),
        (0, 4, 2, "1", None),
    ]


def test_score_and_prediction_parsing_tolerates_malformed_items(spark, tables):
    add_responses(
        tables,
        "sentiment",
        {"documents": [*MALFORMED_ITEMS, {"id": "1", "score": 1e-7}]},
    )
    valid_prediction = {"tagName": "a", "probability": 1}
    add_responses(
        tables, "prediction", {"predictions": [*MALFORMED_ITEMS, valid_prediction]}
    )
    add_responses(tables, "edge", {"loss": [*MALFORMED_ITEMS, 0.5]})

    def collect_last_column(job) -> list:
        return [row[-1] for row in sorted_rows(job(spark, tables.dir))]

    assert collect_last_column(service_calls.sentiment_label) == [
        *[None] * 4,
        "Document:1 = negative",
    ]
    assert collect_last_column(service_calls.format_results) == [
        *[None] * 4,
        "a: 100.00%",
    ]
    assert collect_last_column(service_calls.label_scores) == [None, 7, None, None, 0.5]
    assert collect_last_column(service_calls.approx_score_quantiles) == [1e-7]


def test_intent_and_speech_parsing_returns_one_row_per_response(spark, tables):
    top_intent = {"score": 1, "intent": "None"}
    add_responses(
        tables,
        "intent",
        {"topScoringIntent": top_intent, "query": ' "é"'},
        {"query": "x"},
    )
    success_body = {"RecognitionStatus": "Success", "DisplayText": "On."}
    add_responses(
        tables,
        "speech",
        success_body,
        success_body | {"RecognitionStatus": "NoMatch"},
        {},
    )
    assert sorted_rows(service_calls.parse_intent_replies(spark, tables.dir)) == [
        (0, ' "é"', "None", 1.0),
        (1, "x", None, None),
    ]
    assert sorted_rows(service_calls.parse_speech_replies(spark, tables.dir)) == [
        (0, "ok", "On."),
        (1, "unrecognized", None),
        (2, "unrecognized", None),
    ]


def test_call_text_service_returns_result_or_error_per_document(
    spark, tables, output_dir
):
    def fake_service(operation, body, timeout):
        (doc,) = json.loads(body)["documents"]
        result = {"id": doc["id"], "score": 0.25, "keyPhrases": [doc["language"]]}
        if doc["text"] == "down":
            raise TimeoutError("no answer")
        status_code, response = {
            "fine": (200, {"documents": [{"id": "stranger"}, result, result]}),
            "half": (400 if operation == "sentiment" else 200, {"documents": [result]}),
            "refused": (200, {"errors": [{"id": doc["id"], "message": "too odd"}]}),
            "ignored": (200, {}),
            "garbled": (200, []),
        }[doc["text"]]
        return status_code, json.dumps(response).encode()

    texts = ["fine", "half", "refused", "ignored", "garbled", "down", None]
    tables.add("text_docs", "doc_id text", *zip("abcdefg", texts), ("a", "fine"))
    result_df = service_calls.call_text_service(
        spark,
        tables.dir,
        output_dir,
        service=lambda: nullcontext(fake_service),
        batch_size=1,
        policy=web.FetchPolicy(backoff_seconds=0),
    )
    errors = (
        "too odd",
        "missing from the reply",
        "unreadable reply",
        "TimeoutError: no answer",
    )
    assert sorted_rows(result_df) == [
        ("a", "ok", ["en"], 0.25, "negative", None),
        ("b", "backend_error", ["en"], None, None, "HTTP 400"),
        *(
            (doc_id, "backend_error", None, None, None, error)
            for doc_id, error in zip("cdef", errors)
        ),
        ("g", "invalid_input", None, None, None, None),
    ]
    assert stored.read_published(spark, f"{output_dir}/service_replies").count() == 12


def test_percentage_rounding_matches_python_formatting(spark, tables):
    values = [0.03125, 0.02675, 0.00005, 0, 1, 12.5, *(n / 4000 for n in range(4000))]
    predictions = [{"tagName": "boots", "probability": value} for value in values]
    add_responses(
        tables, "prediction", {"predictions": [*predictions, {"tagName": "boots"}]}
    )
    lines = [
        row[-1] for row in sorted_rows(service_calls.format_results(spark, tables.dir))
    ]
    assert lines[0] == "boots: 3.12%"
    assert lines == [f"boots: {value * 100:.2f}%" for value in values] + [None]


def test_model_outputs_map_to_labels_by_index(spark, tables):
    tables.add(
        "model_iterations", "iteration_id labels_txt", (1, " boots\t\r\n\rsandals\n")
    )
    outputs = [0.4, 0.4, 0.001953125, 0.1], [0, 0, 0, 1], [0.9, None], [], None
    add_responses(
        tables, "edge", *({"loss": output} for output in outputs), iteration_id=1
    )
    assert sorted_rows(service_calls.top_label(spark, tables.dir)) == [
        (0, 0, "boots", 0.4),
        (1, 3, None, 1.0),
        *((response_id, None, None, None) for response_id in (2, 3, 4)),
    ]
    assert sorted_rows(
        service_calls.label_scores(spark, tables.dir).filter("response_id != 1")
    ) == [
        (0, 0, "boots", 0.4),
        (0, 1, "", 0.4),
        (0, 2, "sandals", 0.00195312),
        (0, 3, None, 0.1),
        (2, 0, "boots", 0.9),
        (2, 1, "", None),
    ]


def test_request_urls(spark, tables):
    tables.add(
        "utterances",
        "utterance_id text",
        (1, " On+é\t~*_?"),
        (2, ""),
        (2, ""),
        (3, None),
    )
    assert sorted_rows(
        service_calls.build_request_urls(spark, tables.dir, base="q=")
    ) == [
        (1, "q=+On+é\t~*_?", "q=+On%2B%C3%A9%09%7E*_%3F"),
        (2, "q=", "q="),
        (3, None, None),
    ]


def test_batches_contain_each_document_exactly_once(spark, small_dir):
    posts = sorted_rows(load(small_dir, "text_docs"), "language", "doc_id", "text")
    expected = {
        (language or "en", doc_id, text)
        for language, doc_id, text in posts
        if text is not None
    }
    batches = service_calls.batch_documents(spark, small_dir, batch_size=7).collect()
    batched_docs = []
    for batch in batches:
        documents = json.loads(batch.body)["documents"]
        assert 1 <= len(documents) == batch.n_docs <= 7
        batched_docs += [(doc["language"], doc["id"], doc["text"]) for doc in documents]
    assert sorted(batched_docs) == sorted(expected)
    assert len({batch.batch_id for batch in batches}) == len(batches)
    assert len(batches) <= 1.2 * math.ceil(len(expected) / 7)


def test_weekly_quantiles_are_within_rank_error_tolerance(spark, small_dir):
    fetched_at_by_id = dict(
        sorted_rows(load(small_dir, "http_responses"), "response_id", "fetched_at")
    )
    labelled = run_sql(small_dir, service_calls_sql.SENTIMENT_LABEL)
    scores_by_week = defaultdict(list)
    for score, response_id in sorted_rows(labelled, "score", "response_id"):
        day = fetched_at_by_id[response_id].date()
        if score is not None:
            scores_by_week[day - timedelta(day.weekday())].append(score)

    report = service_calls.approx_score_quantiles(spark, small_dir).collect()
    assert sorted(week.week_start for week in report) == sorted(scores_by_week)
    for week in report:
        scores = scores_by_week[week.week_start]
        assert (week.n_scores, week.n_positive) == (
            len(scores),
            sum(s >= 0.5 for s in scores),
        )
        for quantile, value in ((0.1, week.p10), (0.5, week.p50), (0.9, week.p90)):
            rank_errors = (
                abs(rank - quantile * len(scores))
                for rank, s in enumerate(scores, 1)
                if s == value
            )
            assert min(rank_errors) <= 0.01 * len(scores) + 1
