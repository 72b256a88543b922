"""Land monthly trip files: fetch each file of a manifest, store it, verify it.

The manifest is a DataFrame with one row per file (``file_name``,
``url``). It is spread over tasks; each copies its files in chunks, with
retries, so that a file of any size needs little memory. The client for a
store is chosen by the scheme of its address: ``http(s)`` servers are read
with ``urllib``, everything else (mounted folders, HDFS, S3, GCS) through
Arrow's file systems.

A copy gets its name in the store only once it is verified: as long as
what the server announced, and with the marks that a Parquet or gzip file
has. So a failed file leaves nothing behind, and an earlier good copy
stays until a new one is complete. A file that cannot be fetched does not
stop the others: every file gets a status row ``(file_name, url, bytes,
attempts, status, error)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS_SCHEMA = ("file_name string, url string, bytes bigint, attempts int, "
                 "status string, error string")

#: Bytes copied at a time.
CHUNK_BYTES = 8 * 1024 * 1024


def _opened(url: str, timeout: float):
    """A readable stream of a file and its announced length, if any."""
    if url.startswith(("http://", "https://")):
        import urllib.request
        response = urllib.request.urlopen(url, timeout=timeout)
        length = response.headers.get("Content-Length")
        return response, int(length) if length else None
    from pyarrow import fs
    store, path = fs.FileSystem.from_uri(url)
    return store.open_input_stream(path, compression=None), store.get_file_info(path).size


def _verify(store, path: str, name: str, size: int, announced: int | None) -> None:
    stored = store.get_file_info(path).size
    if stored != size or announced not in (None, size):
        raise OSError(f"stored {stored} of {size} bytes, {announced} announced")
    with store.open_input_file(path) as file:
        if name.endswith(".gz") and file.read(2) != b"\x1f\x8b":
            raise OSError("stored file is not in gzip format")
        if name.endswith(".parquet") and (size < 12 or file.read_at(4, size - 4) != b"PAR1"):
            raise OSError("stored file has no Parquet footer")


def copy_file(url: str, dest: str, name: str, timeout: float = 60.0) -> int:
    """Copy one file into the folder or store ``dest`` and return its size; raise unless it is whole."""
    import uuid

    from pyarrow import fs
    store, folder = fs.FileSystem.from_uri(dest)
    store.create_dir(folder)
    unfinished, size = f"{folder}/.{name}.{uuid.uuid4().hex}", 0
    source, announced = _opened(url, timeout)
    try:
        with source, store.open_output_stream(unfinished, compression=None) as out:
            while chunk := source.read(CHUNK_BYTES):
                out.write(chunk)
                size += len(chunk)
        _verify(store, unfinished, name, size, announced)
        store.move(unfinished, f"{folder}/{name}")
    except Exception:
        if store.get_file_info(unfinished).type != fs.FileType.NotFound:
            store.delete_file(unfinished)
        raise
    return size


def land_files(manifest: DataFrame, dest: str, retries: int = 3, delay_seconds: float = 5.0,
               timeout_seconds: float = 60.0) -> DataFrame:
    """Fetch, store and verify every manifest file; one status row per file.

    The result is lazy and fetches again each time it is computed: store
    it (for example with ``create_table_as``) before using it twice.
    ``dest`` is an address that every executor can write to.
    """
    if dest.startswith("file:"):
        dest = dest[len("file:"):]
        dest = "/" + dest.lstrip("/")

    def fetch_batches(batches):
        import time

        import pandas as pd

        for pdf in batches:
            out = []
            for name, url in zip(pdf["file_name"], pdf["url"]):
                size, attempts, status, error = None, 0, "failed", None
                while attempts < retries and status == "failed":
                    if attempts:
                        time.sleep(delay_seconds)
                    attempts += 1
                    try:
                        size, status, error = copy_file(url, dest, name, timeout_seconds), "stored", None
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                out.append((name, url, size, attempts, status, error))
            yield pd.DataFrame(out, columns=["file_name", "url", "bytes", "attempts", "status", "error"]).astype({"bytes": "Int64"})

    # A stated number of partitions keeps adaptive execution from merging a short list into one task.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = manifest.select("file_name", "url").repartition(tasks, F.col("file_name"))
    return spread.mapInPandas(fetch_batches, STATUS_SCHEMA)
