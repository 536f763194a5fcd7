"""The fetch operator with a made-up transport and clock."""

from __future__ import annotations

from matchlens.sources import fetch

from .compare import spark_rows


class ScriptedTransport:
    """Made-up service: answers by key from a fixed script, one answer per call."""

    def __init__(self, script):
        self.script = script

    def __call__(self, request):
        calls = request.get("_calls", 0)
        request["_calls"] = calls + 1
        answers = self.script[request["key"]]
        return answers[min(calls, len(answers) - 1)]


def test_fetch_one_waits_on_retry_after():
    waits = []
    script = {"k": [fetch.Response(429, None, {"Retry-After": "2"}), fetch.Response(200, '{"a": 1}')]}
    out = fetch.fetch_one({"key": "k"}, ScriptedTransport(script), 5, sleep=waits.append)
    assert out == (200, '{"a": 1}', 2, None)
    assert waits == [2.0]
    waits.clear()
    script = {"k": [fetch.Response(429), fetch.Response(200, "{}")]}
    fetch.fetch_one({"key": "k"}, ScriptedTransport(script), 5, sleep=waits.append)
    assert waits == [5.0]


def test_attempts_are_bounded_and_errors_are_rows():
    waits = []
    script = {"k": [fetch.Response(429, None, {"Retry-After": "0"})]}
    assert fetch.fetch_one({"key": "k"}, ScriptedTransport(script), 3, sleep=waits.append) == (429, None, 3, "HTTP 429")

    def broken(request):
        raise ConnectionError("refused")

    status, body, attempts, error = fetch.fetch_one({"key": "k"}, broken, 2, sleep=waits.append)
    assert (status, body, attempts) == (None, None, 2) and "refused" in error


def test_fetch_json_job_lands_one_row_per_request(spark, tmp_root):
    script = {
        "ok": [fetch.Response(200, '{"x": 1}')],
        "gone": [fetch.Response(404)],
        "busy": [fetch.Response(429, None, {"Retry-After": "0"}), fetch.Response(200, "[]")],
    }
    requests = spark.createDataFrame([("ok",), ("gone",), ("busy",), ("ok",)], "key string")
    responses = fetch.fetch_json(requests, ScriptedTransport(script), ["key"], pause_seconds=0.0, partitions=2)
    landed = fetch.land(responses, f"{tmp_root}/landed")
    rows = sorted(spark_rows(landed.select("key", "status", "body", "attempts", "error")))
    assert rows == [
        ("busy", 200, "[]", 2, None),
        ("gone", 404, None, 1, "HTTP 404"),
        ("ok", 200, '{"x": 1}', 1, None),
        ("ok", 200, '{"x": 1}', 1, None),
    ]
    ids = [r[0] for r in spark_rows(landed.select("fetch_id"))]
    assert len(set(ids)) == 4


def test_requests_given_up_on_are_made_again_and_ids_go_on(spark, tmp_root):
    script = {
        "ok": [fetch.Response(200, "{}")],
        "gone": [fetch.Response(404)],
        "busy": [fetch.Response(429, None, {"Retry-After": "0"})],
        "down": [fetch.Response(503)],
    }
    requests = spark.createDataFrame([(k,) for k in [*script, "new"]], "key string")
    responses = fetch.fetch_json(requests.where("key != 'new'"), ScriptedTransport(script), ["key"], 2, 0.0)
    first = fetch.land(responses, f"{tmp_root}/first")
    again = fetch.pending(requests, first, ["key"])
    assert sorted(spark_rows(again)) == [("busy",), ("down",), ("new",)]
    answers = {k: [fetch.Response(200, "{}")] for k in ("busy", "down", "new")}
    later = fetch.fetch_json(again, ScriptedTransport(answers), ["key"], 2, 0.0)
    second = fetch.land(later, f"{tmp_root}/second", earlier=first)
    both = first.unionByName(second)
    assert both.select("fetch_id").distinct().count() == 7
    assert fetch.pending(requests, both, ["key"]).count() == 0
