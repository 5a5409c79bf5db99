"""Search-index documents and bulk delivery.

Each text value becomes the document ``{"data": value}``.  Delivery uses the
bulk API: every partition is sent as newline-delimited action/document pairs
in chunks, from the executors (no data passes through the driver).  Any
failed request or item raises, so the Spark task and then the job fail.
An optional id column makes retries idempotent (a retried task overwrites
instead of adding copies).
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def index_documents(df: DataFrame, value: str) -> DataFrame:
    """(data, doc): the value and its JSON document text."""
    return df.select(F.col(value).alias("data"), F.to_json(F.struct(F.col(value).alias("data"))).alias("doc"))


def bulk_body(docs: list[str], index: str, ids: list[str | None] | None = None) -> bytes:
    lines = []
    for i, doc in enumerate(docs):
        action = {"index": {"_index": index}}
        if ids is not None and ids[i] is not None:
            action["index"]["_id"] = ids[i]
        lines.append(json.dumps(action))
        lines.append(doc)
    return ("\n".join(lines) + "\n").encode("utf-8")


def http_bulk(base_url: str, timeout_s: float = 60.0) -> Callable[[bytes], None]:
    """A transport that posts each body to ``base_url``'s bulk endpoint and raises if any item is refused."""
    url = f"{base_url.rstrip('/')}/_bulk"

    def post(body: bytes) -> None:
        request = urllib.request.Request(url, data=body, method="POST", headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            result = json.loads(response.read().decode("utf-8"))
        if result.get("errors"):
            raise RuntimeError(f"bulk indexing rejected items: {str(result)[:500]}")

    return post


def send_to_index(docs: DataFrame, transport: Callable[[bytes], None], index: str, chunk: int = 1000, id_col: str | None = None) -> None:
    """Deliver the ``doc`` column of ``docs`` in bulk bodies of ``chunk`` documents through ``transport``.

    ``transport`` runs on the executors and is called once for each body; what it raises
    fails the job.  With ``id_col`` a repeated task replaces its documents instead of adding copies.
    """
    def send(rows: Iterator[Row]) -> None:
        while held := list(islice(rows, chunk)):
            transport(bulk_body([r["doc"] for r in held], index, [str(r[id_col]) for r in held] if id_col else None))

    docs.select("doc", *([id_col] if id_col else [])).foreachPartition(send)
