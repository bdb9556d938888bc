"""Fetch payloads named by URLs from the executors, with bounded concurrency.

Each distinct URL is fetched once per run by one task; the number of tasks
bounds the number of open connections. Results should be stored right away
(``store_payloads``), because a recomputed task would fetch again.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

PAYLOAD_SCHEMA = "url string, status int, body string, error string"


def _fetch_batch(batches: Iterator[pd.DataFrame], timeout: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for url in batch["url"]:
            try:
                with urllib.request.urlopen(url, timeout=timeout) as response:
                    status = getattr(response, "status", None) or 200
                    rows.append((url, int(status), response.read().decode("utf-8", "replace"), None))
            except urllib.error.HTTPError as e:
                rows.append((url, int(e.code), None, str(e)))
            except (urllib.error.URLError, OSError, ValueError) as e:
                rows.append((url, None, None, str(e)))
        yield pd.DataFrame(rows, columns=["url", "status", "body", "error"]).astype({"status": "Int32"})


def fetch_payloads(requests: DataFrame, url_col: str = "url", concurrency: int = 8, timeout: float = 10.0) -> DataFrame:
    """``(url, status, body, error)`` for every distinct URL, fetched by at most
    ``concurrency`` tasks at once."""
    urls = requests.select(requests[url_col].alias("url")).where("url IS NOT NULL").distinct()
    return urls.repartition(concurrency).mapInPandas(lambda it: _fetch_batch(it, timeout), PAYLOAD_SCHEMA)


def store_payloads(spark: SparkSession, payloads: DataFrame, path: str) -> DataFrame:
    """Write fetched payloads once and read them back, so later steps never refetch."""
    payloads.write.mode("overwrite").parquet(path)
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)
