"""WARC files of web pages, and an index of where each record lies.

Each record is a gzip member of its own, so it can be read alone by its place in the file.
Tasks write whole files under names of their own to a folder that all executors share. The
returned index lists the records of the attempts that succeeded. A null address or page is
written as empty, repeated rows as records of their own.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.token_shards import open_store

#: A file is closed once it is this long.
FILE_BYTES = 64 << 20
INDEX = "file string, ordinal long, offset long, length long, page_id long"


def record(uri: str, page: bytes) -> bytes:
    """One resource record. Its id follows from its content, so a repeated task writes the same."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{uri} {len(page)}")
    uri = uri.replace("\r", "%0D").replace("\n", "%0A")
    head = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{name}>\r\n"
            f"WARC-Target-URI: {uri}\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nContent-Type: text/html\r\n"
            f"Content-Length: {len(page)}\r\n\r\n")
    return head.encode() + page + b"\r\n\r\n"


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as WARC files in ``folder``; returns the stored index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        out, name, offset, ordinal = None, "", 0, 0
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or offset > FILE_BYTES:
                    if out is None:
                        store.create_dir(root, recursive=True)
                    else:
                        out.close()
                    name, offset, ordinal = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress(record(url or "", (html or "").encode()), mtime=0)
                out.write(data)
                rows.append((name, ordinal, offset, len(data), page_id))
                offset, ordinal = offset + len(data), ordinal + 1
            if rows:
                names = ("file", "ordinal", "offset", "length", "page_id")
                yield pa.RecordBatch.from_pydict({
                    n: pa.array(v, pa.string() if n == "file" else pa.int64()) for n, v in zip(names, zip(*rows))})
        if out is not None:
            out.close()

    spark = pages.sparkSession
    pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")
