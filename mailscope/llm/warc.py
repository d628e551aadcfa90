"""Write pages as WARC archives, read archives back, and keep a sorted index of captures."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.common import saved
from mailscope.session import new_run_dir
from mailscope.sources.tables import read_table

INDEX = ("url_key string, captured_at string, capture_id long, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string, file string, offset long, length long")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Host parts from the last to the first, then the path: keeps a site's captures together."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return (url or "").lower()
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(capture_id: int, url: str | None, captured_at: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP head and names the record that holds the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = head if revisit else head + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:capture:{capture_id}>",
        f"WARC-Date: {captured_at}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        *([f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:capture:{refers_to}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Headers, block, offset and length of each record, places being those in the uncompressed archive."""
    at = 0
    while at < len(content):
        if not content.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + 4
        stop = start + int(headers["content-length"])
        if content[stop : stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} is cut short")
        yield headers, content[start:stop], at, stop + 4 - at
        at = stop + 4


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``capture_id, url, captured_at, payload`` to gzipped archives under ``path``.

    ``payload`` is text (null: empty) and is stored in UTF-8; ``captured_at``
    is a timestamp. Of rows with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the largest id is written whole
    and the others as revisits of it. Rows with a null id cannot be named and
    are left out; repeated rows are written once each.
    """
    rows = pages.where("capture_id is not null").select(
        F.col("capture_id").cast("bigint"), F.col("url").cast("string"),
        F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
        F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("sha", F.sha1(F.col("payload").cast("binary")))
    # Whole payloads meet their neighbours by id only, so a payload that very
    # many pages share gathers no more than its digests, summed up per task.
    sums = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("capture_id", "sha")
    whole = sums.groupBy("sha").agg(F.max("capture_id").alias("refers_to"))
    revisits = sums.join(whole, "sha").where("capture_id < refers_to").distinct()
    rows = rows.join(revisits, ["capture_id", "sha"], "left").drop("sha")

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            made = [record(i, u, t or "1970-01-01T00:00:00Z", p.encode("utf-8", "surrogatepass"), None if pd.isna(r) else int(r))
                    for i, u, t, p, r in zip(f["capture_id"], f["url"], f["captured_at"], f["payload"], f["refers_to"])]
            # The text writer ends each row with a line feed: the record's own last byte.
            yield pd.DataFrame({"value": [r[:-1] for r in made]})

    made = rows.mapInPandas(records, "value binary").select(F.col("value").cast("string"))
    made.write.option("lineSep", "\n").option("maxRecordsPerFile", 10_000).option("compression", "gzip").text(path)


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser of its match, the root the next row."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        k = len(runs)
        self.losers = [-1] * k
        winners = [-1] * k + list(range(k))
        for node in range(k - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if k > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None
        return self.heads[a] <= self.heads[b]

    def __iter__(self) -> Iterator[tuple]:
        k = len(self.runs)
        while k and self.heads[self.winner] is not None:
            top = self.winner
            yield self.heads[top]
            self.heads[top] = next(self.runs[top], None)
            node = (top + k) // 2
            while node:
                if self._before(self.losers[node], top):
                    top, self.losers[node] = self.losers[node], top
                node //= 2
            self.winner = top


def sorted_runs(keys: list[tuple]) -> list[list[tuple]]:
    """Cut keys, each numbered by its place, where their order breaks."""
    runs: list[list[tuple]] = []
    for at, key in enumerate(keys):
        if not runs or key < runs[-1][-1][0]:
            runs.append([])
        runs[-1].append((key, at))
    return runs


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``, in order of URL key, time and id.

    Every archive gives one locally sorted run. Runs are cut at common key
    boundaries, and each key range merges its pieces, so rows are in order
    within and across the partitions of the result. Payload length and digest
    of a whole record come from its payload as read; a revisit has those of
    the record it refers to.
    """

    def entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, content in zip(frame["path"], frame["content"]):
                rows = []
                content = gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content
                for headers, block, offset, length in parse_archive(content):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["warc-type"] == "revisit"
                    size = int(re.search(rb"(?i)content-length: *([0-9]+)", head)[1]) if revisit else len(payload)
                    name = headers["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload)
                    refers = int(headers["warc-refers-to"].strip("<>").rpartition(":")[2]) if revisit else None
                    rows.append((url_key(headers["warc-target-uri"]), headers["warc-date"],
                                 int(headers["warc-record-id"].strip("<>").rpartition(":")[2]),
                                 headers["warc-type"], refers, size, name, file, offset, length))
                rows.sort(key=lambda r: r[:3])
                columns = [c.split()[0] for c in INDEX.split(", ")]
                yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(frames)
        if held:
            rows = pd.concat(held, ignore_index=True)
            keys = list(zip(rows["url_key"], rows["captured_at"], rows["capture_id"]))
            yield rows.iloc[[at for _, at in LoserTree(sorted_runs(keys))]]

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    runs = saved(files.mapInPandas(entries, INDEX), "capture-runs")
    return runs.repartitionByRange("url_key", "captured_at", "capture_id").mapInPandas(merged, INDEX)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every stored page, read the archives back, and list the captures.

    The table has no capture times; ids count captures, so they serve as seconds.
    """
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("capture_id"), "url", F.timestamp_seconds("page_id").alias("captured_at"),
        F.col("html").alias("payload"))
    path = new_run_dir(spark, "archives")
    write_archives(pages, path)
    return read_index(spark, path).select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", "refers_to", "url_key", "captured_at")
