"""Fetching JSON documents from the remote match service as a Spark job.

Requests are rows of a DataFrame; each partition fetches its rows in
order through a transport, in a ``mapInPandas`` task. A 429 answer is
retried after its ``Retry-After`` header (5 s without one), up to
``max_attempts`` tries; any other failure becomes a row with its status
and error, so one bad key never fails the job. After each success the
task pauses, which bounds the request rate at about
``partitions / pause_seconds`` for the whole job.

Spark may run a task twice (retries, speculation, lost executors), and a
remote service may answer differently the second time. ``land`` therefore
writes the responses once to a committed table; everything downstream
reads the landed copy, never the live fetch.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import join_per_key
from ..session import ship_package

DEFAULT_RETRY_AFTER = 5.0


@dataclass
class Response:
    status: int
    body: str | None = None
    headers: dict[str, str] = field(default_factory=dict)


Transport = Callable[[dict], Response]


class HttpTransport:
    """GET ``request[url_column]`` with an optional API-key header and a timeout."""

    def __init__(self, url_column: str = "url", api_key: str | None = None,
                 key_header: str = "X-API-Key", timeout: float = 10.0):
        self.url_column = url_column
        self.api_key = api_key
        self.key_header = key_header
        self.timeout = timeout

    def __call__(self, request: dict) -> Response:
        headers = {self.key_header: self.api_key} if self.api_key else {}
        req = urllib.request.Request(request[self.url_column], headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return Response(resp.status, resp.read().decode("utf-8"), dict(resp.headers))
        except urllib.error.HTTPError as err:
            return Response(err.code, None, dict(err.headers or {}))


def _retry_after(resp: Response, default: float) -> float:
    for k, v in resp.headers.items():
        if k.lower() == "retry-after":
            try:
                return max(0.0, float(v))
            except ValueError:
                return default
    return default


def fetch_one(
    request: dict,
    transport: Transport,
    max_attempts: int,
    default_retry_after: float = DEFAULT_RETRY_AFTER,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[int | None, str | None, int, str | None]:
    """``(status, body, attempts, error)`` for one request."""
    attempts = 0
    while True:
        attempts += 1
        try:
            resp = transport(request)
        except Exception as exc:  # network errors become rows, not job failures
            if attempts >= max_attempts:
                return None, None, attempts, f"{type(exc).__name__}: {exc}"
            sleep(default_retry_after)
            continue
        if resp.status == 429 and attempts < max_attempts:
            sleep(_retry_after(resp, default_retry_after))
            continue
        if resp.status == 200:
            return 200, resp.body, attempts, None
        return resp.status, None, attempts, f"HTTP {resp.status}"


OUTPUT_FIELDS = "status int, body string, attempts int, error string, fetched_at timestamp"


def fetch_json(
    requests: DataFrame,
    transport: Transport,
    keys: list[str],
    max_attempts: int = 5,
    pause_seconds: float = 0.06,
    default_retry_after: float = DEFAULT_RETRY_AFTER,
    partitions: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """One response row per request row: the ``keys`` columns plus status, body, attempts, error, time.

    ``transport`` receives each request row as a dict (so it may read a
    URL column or any other column) and must be picklable for executors.
    ``partitions`` sets how many tasks fetch in parallel.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.select(*keys).schema)
    schema = f"{key_schema}, {OUTPUT_FIELDS}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for request in pdf.to_dict("records"):
                status, body, attempts, error = fetch_one(
                    request, transport, max_attempts, default_retry_after, sleep
                )
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append({**{k: request[k] for k in keys}, "status": status, "body": body,
                            "attempts": attempts, "error": error, "fetched_at": now})
                if status == 200 and pause_seconds > 0:
                    sleep(pause_seconds)
            yield pd.DataFrame(out, columns=keys + ["status", "body", "attempts", "error", "fetched_at"])

    ship_package(requests.sparkSession)
    source = requests if partitions is None else requests.repartition(partitions)
    return source.mapInPandas(run, schema)


def pending(requests: DataFrame, landed: DataFrame, keys: list[str]) -> DataFrame:
    """Requests that the next run should make.

    These were never made, or were given up on: no answer, a server error, or
    still refused by the rate limit after all attempts. Any other status
    settles a request.
    """
    settled = landed.where((F.col("status") < 500) & (F.col("status") != 429)).select(*keys).distinct()
    return join_per_key(requests, settled, keys, "left_anti")


def land(responses: DataFrame, folder: str, earlier: DataFrame | None = None) -> DataFrame:
    """Write fetched responses to a new ``folder`` once, with landing ids, and return the landed copy.

    ``earlier`` holds the landings so far. The new ids are larger than theirs,
    so that all landings can be read as one table.
    """
    last = -1 if earlier is None else earlier.agg(F.coalesce(F.max("fetch_id"), F.lit(-1))).first()[0]
    with_ids = responses.withColumn("fetch_id", F.monotonically_increasing_id() + F.lit(last + 1))
    with_ids.write.parquet(folder)
    return responses.sparkSession.read.schema(with_ids.schema).parquet(folder)
