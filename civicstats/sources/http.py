"""Live downloads from a CKAN portal, distributed across a bounded number of Spark tasks."""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator, Sequence
from http.client import HTTPException
from typing import NamedTuple
from urllib.parse import quote, urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civicstats.functions.json_text import parse_json_object
from civicstats.operators.ranking import number_rows
from civicstats.operators.redirects import MAX_REDIRECTS
from civicstats.sources.scratch import materialize

TIMEOUT_SECONDS = 60
PAGE_SIZE = 100

_RESPONSE_SCHEMA = pa.schema(
    [
        ("requested_url", pa.string()),
        ("url", pa.string()),
        ("http_status", pa.int32()),
        ("redirect_to", pa.string()),
        ("content", pa.binary()),
    ]
)


class Response(NamedTuple):
    """A single HTTP response. All fields are ``None`` if no response was received."""

    http_status: int | None = None
    redirect_to: str | None = None
    content: bytes | None = None


def http_get(url: str, timeout: float) -> Response:
    """Send a GET request without following redirects, so that the caller can validate the redirect target."""
    opener = urllib.request.build_opener(_PassThroughErrorProcessor)
    with opener.open(
        quote(url, safe="%/:?#[]@!$&'()*+,;="), timeout=timeout
    ) as response:
        location = (
            response.headers.get("Location") if 300 <= response.status < 400 else None
        )
        return Response(
            response.status,
            urljoin(url, location) if location else None,
            response.read(),
        )


class _PassThroughErrorProcessor(urllib.request.HTTPErrorProcessor):
    def https_response(self, request, response):
        return response


class HttpFetcher(NamedTuple):
    """A fetcher for the ingest jobs that restricts all requests, including redirects, to the ``hosts`` allowlist.

    ``connections`` sets the number of tasks, which limits concurrent requests to the portal.
    """

    hosts: Sequence[str]
    connections: int = 8
    timeout: float = TIMEOUT_SECONDS
    get: Callable[[str, float], Response] = http_get

    def __call__(self, urls: DataFrame) -> DataFrame:
        """Return one row per response in each ``url``'s redirect chain. Materialize the result before use."""

        def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for url in batch["url"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(self._walk(url)), _RESPONSE_SCHEMA
                    )

        return (
            urls.select("url")
            .repartition(self.connections)
            .mapInArrow(download, from_arrow_schema(_RESPONSE_SCHEMA))
        )

    def listing(
        self, organisations: DataFrame, api_url: str, page_size: int = PAGE_SIZE
    ) -> DataFrame:
        """Fetch all package search pages for each ``org_code``, using the schema of the ``portal_pages`` table."""

        def fetch_pages(pages: DataFrame) -> DataFrame:
            query = F.format_string(
                "fq=organization:%s&start=%d", F.url_encode("org_code"), "start"
            )
            pages = pages.withColumn(
                "url",
                F.concat(F.lit(f"{api_url}/package_search?rows={page_size}&"), query),
            )
            responses = self(pages).where(F.col("redirect_to").isNull())
            bodies = responses.select(
                F.col("requested_url").alias("url"),
                F.col("content").cast("string").alias("body"),
            )
            return materialize(
                pages.join(bodies, "url", "left").withColumn(
                    "fetched_at", F.localtimestamp()
                ),
                "pages",
            )

        # The first page gives the total package count, so the remaining pages can be fetched in parallel.
        first_pages = fetch_pages(
            organisations.select("org_code", F.lit(0).alias("start")).distinct()
        )
        counts = first_pages.withColumn(
            "n",
            parse_json_object("body", "result struct<count: int>")["result"]["count"],
        )
        offsets = F.explode(
            F.sequence(F.lit(page_size), F.col("n") - 1, F.lit(page_size))
        ).alias("start")
        pages = first_pages.unionByName(
            fetch_pages(
                counts.where(F.col("n") > page_size).select("org_code", offsets)
            )
        )
        return number_rows(
            pages.withColumn("portal", F.lit(api_url)),
            ["portal"],
            ["org_code", "start"],
            "n",
        ).select(
            F.col("n").cast("long").alias("page_id"), "org_code", "fetched_at", "body"
        )

    def _walk(self, requested_url: str) -> Iterator[dict]:
        allowed_prefixes = tuple(f"https://{host}/" for host in self.hosts)
        url, visited = requested_url, set()
        while (
            url
            and url.startswith(allowed_prefixes)
            and url not in visited
            and len(visited) <= MAX_REDIRECTS
        ):
            visited.add(url)
            try:
                response = self.get(url, self.timeout)
            except (OSError, HTTPException, ValueError):
                response = Response()
            yield {"requested_url": requested_url, "url": url, **response._asdict()}
            url = response.redirect_to
