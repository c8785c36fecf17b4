"""Download the timetable: the stop list, lines per stop post, and departures per post and line.

Every response is stored raw, including failures. Each run sends only the requests that have no
successful response yet, so rerunning resumes an interrupted or partially failed download.
"""

import http.client
import math
import urllib.request
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.plans.timetable.landing import find_pending_requests
from timepoint.sources.payloads import POST_LINE_KEYS, Landing, parse_responses
from timepoint.sources.tables import table_path
from timepoint.storage import files
from timepoint.storage.tables import BatchLog
from timepoint.storage.workspace import materialize_with_count

# Approximate requests per connection between writes. Limits the work lost to an interruption.
_REQUESTS_PER_BATCH = 500


def download(
    spark: SparkSession,
    stops_url: str,
    lines_url: str,
    departures_url: str,
    data_dir: str,
    connections: int = 8,
    timeout_s: float = 30.0,
) -> DataFrame:
    """Fetch missing responses into a data directory and return the requests still pending.

    The URL placeholders ``{zespol}``, ``{slupek}`` and ``{linia}`` are replaced with the stop
    group, post and line. Requests run on the executors, at most ``connections`` at a time.
    """
    stops, lines, departures = tables = [
        BatchLog(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])
        for name in ("stop_payloads", "line_payloads", "departure_payloads")
    ]
    for table in tables:
        files.make_dirs(spark, table.path)

    def get_pending_requests() -> DataFrame:
        return find_pending_requests(Landing(*(table.read() for table in tables)))

    def fetch_and_append(requests: DataFrame, url: Column, table: BatchLog) -> None:
        batch_id = uuid.uuid4().hex
        first_id = table.read().agg(F.max("response_id") + 1).first()[0] or 0
        response_cols = {
            "response_id": first_id + F.monotonically_increasing_id(),
            "fetched_at": F.current_timestamp(),
            "body": _fetch(url, timeout_s),
        }
        table.append(
            requests.repartition(connections, url).withColumns(response_cols), batch_id
        )

    if parse_responses(stops.read()).where(F.col("result").isNotNull()).isEmpty():
        fetch_and_append(spark.range(1), F.lit(stops_url), stops)
    stages = {"lines": (lines_url, lines), "departures": (departures_url, departures)}
    for kind, (template, table) in stages.items():
        pending, count = materialize_with_count(
            get_pending_requests().where(F.col("request_kind") == kind)
        )
        url, num_batches = _render_url(template), math.ceil(
            count / (connections * _REQUESTS_PER_BATCH)
        )
        for batch in range(num_batches):
            fetch_and_append(
                pending.where(F.pmod(F.xxhash64(url), F.lit(num_batches)) == batch),
                url,
                table,
            )
    return get_pending_requests()


def _render_url(template: str) -> Column:
    url = F.lit(template)
    for name in POST_LINE_KEYS:
        if f"{{{name}}}" in template:
            url = F.replace(url, F.lit(f"{{{name}}}"), F.url_encode(name))
    return url


def _fetch(url: Column, timeout_s: float) -> Column:
    """Return the response body for each URL, or null if the request fails."""

    def fetch_body(request_url: str) -> str | None:
        try:
            with urllib.request.urlopen(request_url, timeout=timeout_s) as response:
                return response.read().decode("utf-8")
        except (OSError, http.client.HTTPException, UnicodeDecodeError):
            return None

    @F.pandas_udf("string")
    def fetch_bodies(urls: pd.Series) -> pd.Series:
        return urls.map(fetch_body)

    return fetch_bodies.asNondeterministic()(url)
