"""Film-metadata lookups over HTTP as a Spark job.

One GET per distinct title, sent from executors' Python workers in Arrow
batches (``mapInPandas``). Concurrency is bounded by the number of partitions,
each request has a timeout, and the answers are stored once, so later steps
(classification, staging, flattening) never send a request again. The API key is
captured in the task closure and added to the parameters only when a request is
sent: it never appears in a column, the plan text or an error message.

A *transport* is any callable ``(url, params, timeout) -> (status, body)``; the
default uses :mod:`urllib`. It must be importable by the Python workers or
picklable by value.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstar.operators.keys import assign_dense_keys
from boxstar.operators.titles import request_params
from boxstar.session import materialize

Transport = Callable[[str, dict[str, str], float], tuple[int, str | None]]
#: Answers requests (``title, params``) by rows of :data:`RESPONSE_SCHEMA`, one for each.
Api = Callable[[DataFrame], DataFrame]

RESPONSE_SCHEMA = "title string, status int, body string, fetched_at timestamp"
#: The status of a request that got no answer.
NO_ANSWER = 599


def urllib_transport(url: str, params: dict[str, str], timeout: float) -> tuple[int, str | None]:
    """GET ``url`` with ``params``; returns the status and the text body."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None
    except OSError:  # no connection, or none in time
        return NO_ANSWER, None


def http_api(url: str, api_key: str | None = None, transport: Transport = urllib_transport,
             partitions: int = 8, timeout: float = 30.0) -> Api:
    """The film API at ``url``, asked by at most ``partitions`` tasks at once."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        secret = {} if api_key is None else {"apikey": api_key}
        for pdf in batches:
            answers = []
            for title, params in zip(pdf["title"], pdf["params"]):
                status, body = transport(url, dict(params) | secret, timeout)
                answers.append((title, int(status), body, dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame(answers, columns=["title", "status", "body", "fetched_at"])

    return lambda requests: requests.repartition(partitions, "title").mapInPandas(fetch, RESPONSE_SCHEMA)


def look_up_titles(revenue: DataFrame, api: Api, base: dict[str, str] | None = None) -> DataFrame:
    """Ask ``api`` once for every distinct non-null revenue title.

    The answers are stored and shaped as film lookups: ``lookup_id`` (dense),
    ``title, status, body, fetched_at``. ``base`` holds parameters of every request.
    """
    answers = materialize(api(request_params(revenue, base)), "answers")
    keyed = assign_dense_keys(answers, ["fetched_at", "title"], "lookup_id", key_type="bigint")
    return keyed.select("lookup_id", "title", "status", "body", F.col("fetched_at").cast("timestamp"))
