"""Fetching JSON from an HTTP API on the executors.

The caller passes a table of requests and a ``fetch(url) -> (status, body)``
function (an HTTP client, or anything with that shape).  Requests are spread
over ``parallelism`` tasks, which also caps how many fetches run at once,
and each task fetches its share with ``mapInPandas``; nothing passes through
the driver.  The responses should be written once (see
:func:`orderly.session.materialize`), since Spark may rerun a task.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = ("request_id bigint, run_id bigint, url string, status int, fetched_at timestamp_ntz, "
                   "body string")


def fetch_responses(requests: DataFrame, fetch: Callable[[str], tuple[int, str | None]],
                    parallelism: int = 4) -> DataFrame:
    """One response row per request row (``request_id, run_id, url``), in the stored-response shape."""

    def run(batches):
        for b in batches:
            out = []
            for rid, run_id, url in zip(b["request_id"], b["run_id"], b["url"]):
                status, body = fetch(url)
                out.append((rid, run_id, url, int(status),
                            datetime.now(timezone.utc).replace(tzinfo=None), body))
            yield pd.DataFrame(out, columns=["request_id", "run_id", "url", "status", "fetched_at", "body"])

    return (requests.select("request_id", "run_id", "url").repartition(parallelism)
            .mapInPandas(run, RESPONSE_SCHEMA))
