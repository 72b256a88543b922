"""Paginated JSON API read as a Spark data source.

``read_paginated`` reads ``url`` (a template with ``{page}``) page by
page from ``base_page`` on, with the rule of a sequential client: it
stops before the first page that is missing or holds an empty array.

Pages are fetched in parallel. The driver finds the last page with a
doubling search (O(log n) requests); the page range is then split over
tasks, each fetching its pages with retries. Every page that turns out
missing or empty yields a marker row, so after the fetch the job keeps
exactly the pages before the first gap, the same answer as a client
walking the pages one by one, even when a page in the middle is empty.
The fetched rows are stored once so the API is not called again when
the result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "page bigint, record_index int, record string"


def _source_class():
    """The data source class, built inside a function so it ships to executors by value."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    def fetch(url: str, timeout: float, retries: int, delay: float):
        """Records of one page; ``None`` when the page does not exist."""
        import json
        import time
        import urllib.error
        import urllib.request

        for attempt in range(1, retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    body = json.loads(resp.read().decode("utf-8"))
                if not isinstance(body, list):
                    raise ValueError(f"{url} answered with {type(body).__name__} instead of an array of records")
                return body
            except urllib.error.HTTPError as exc:
                if exc.code == 404:
                    return None
                if attempt == retries:
                    raise
                retry_after = exc.headers.get("Retry-After") if exc.headers else None
                time.sleep(float(retry_after) if retry_after and retry_after.isdigit() else delay)
            except urllib.error.URLError as exc:
                if isinstance(exc.reason, FileNotFoundError) or "No such file" in str(exc.reason):
                    return None
                if attempt == retries:
                    raise
                time.sleep(delay)
        return None

    class PagedApiReader(DataSourceReader):
        def __init__(self, options):
            self.url = options["url"]
            self.base = int(options.get("base_page", "1"))
            self.max_pages = int(options["max_pages"]) if options.get("max_pages") else None
            self.per_task = int(options.get("pages_per_partition", "8"))
            self.timeout = float(options.get("timeout", "60"))
            self.retries = int(options.get("retries", "3"))
            self.delay = float(options.get("retry_delay", "1"))

        def _has_records(self, page: int) -> bool:
            body = fetch(self.url.format(page=page), self.timeout, self.retries, self.delay)
            return bool(body)

        def _last_page(self) -> int:
            """Last page of the contiguous run from the base page (base - 1 if none)."""
            if not self._has_records(self.base):
                return self.base - 1
            lo, step = self.base, 1
            while True:
                hi = self.base + step
                if self.max_pages is not None and hi >= self.base + self.max_pages:
                    hi = self.base + self.max_pages
                    if self._has_records(hi - 1):
                        return hi - 1
                    break
                if not self._has_records(hi):
                    break
                lo, step = hi, step * 2
            while hi - lo > 1:
                mid = (lo + hi) // 2
                if self._has_records(mid):
                    lo = mid
                else:
                    hi = mid
            return lo

        def partitions(self):
            last = self._last_page()
            if last < self.base:
                return [InputPartition((self.base, self.base))]
            end = last + 2 if self.max_pages is None else min(last + 2, self.base + self.max_pages)
            pages = list(range(self.base, end))
            return [InputPartition((chunk[0], chunk[-1]))
                    for chunk in (pages[i:i + self.per_task] for i in range(0, len(pages), self.per_task))]

        def read(self, partition):
            import json
            first, last = partition.value
            for page in range(first, last + 1):
                body = fetch(self.url.format(page=page), self.timeout, self.retries, self.delay)
                if not body:
                    yield (page, -1, None)
                    continue
                for i, rec in enumerate(body):
                    yield (page, i, json.dumps(rec))

    class PagedApiSource(DataSource):
        @classmethod
        def name(cls):
            return "paged_api"

        def schema(self):
            return SCHEMA

        def reader(self, schema):
            return PagedApiReader(self.options)

    return PagedApiSource


def read_paginated(spark: SparkSession, url: str, dest: str, base_page: int = 1,
                   max_pages: int | None = None, pages_per_partition: int = 8,
                   retries: int = 3, retry_delay: float = 1.0) -> DataFrame:
    """Records of a paged JSON API: ``page``, ``record_index`` and the ``record`` as JSON text.

    The fetched rows are written to ``dest`` once; the result reads them
    back, keeping the pages before the first missing or empty one.
    """
    spark.dataSource.register(_source_class())
    reader = (spark.read.format("paged_api").option("url", url).option("base_page", base_page)
              .option("pages_per_partition", pages_per_partition).option("retries", retries)
              .option("retry_delay", retry_delay))
    if max_pages is not None:
        reader = reader.option("max_pages", max_pages)
    reader.load().write.mode("overwrite").parquet(dest)
    fetched = spark.read.schema(SCHEMA).parquet(dest)
    gap = fetched.where(F.col("record_index") < 0).agg(F.min("page")).collect()[0][0]
    rows = fetched.where(F.col("record_index") >= 0)
    return rows.where(F.col("page") < gap) if gap is not None else rows
