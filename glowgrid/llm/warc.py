"""Web archives: write pages as WARC records, read them back, and merge a global capture index.

Pages with equal content are stored once; the others become revisit records
that refer to the stored one. Every archive file yields a run of captures
sorted by URL key and time. The runs are merged, range by range, with a loser
tree, which gives one index in global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.session import prepare

END = "\r\n"
HTTP_HEAD = re.compile(rb"Content-Length: (\d+)\r\n")
CAPTURES = (
    "run string, url_key string, captured_at string, page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, record_offset bigint, record_bytes bigint"
)


def write_archives(pages: DataFrame, out_dir: str, captured_at: str = "2000-01-01T00:00:00Z", date_col: str | None = None,
                   least_shared: int = 1000) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) into gzip files in ``out_dir``, a new folder.

    The payload is the html in UTF-8 (null: empty). Of rows whose payloads
    are equal and hold at least ``least_shared`` bytes, the one with the
    largest page_id is stored as a response and the others as revisits of it;
    smaller payloads are always stored. ``date_col`` names a column with
    capture times as text; without it, or where it is null, a record is dated
    ``captured_at``. Other columns are ignored; no rows give no records.
    """
    prepare(pages.sparkSession)
    date = F.coalesce(F.col(date_col).cast("string"), F.lit(captured_at)) if date_col else F.lit(captured_at)
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F<>]", "_").alias("url"),
        F.regexp_replace(date, r"\s+", "T").alias("date"), F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1("html")).withColumn("bytes", F.octet_length("html"))
    stored = (
        rows.filter(F.col("bytes") >= least_shared).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").select("digest", "original")
    )
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("page_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), "bytes", F.lit(END * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    head = F.concat_ws(
        END, F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.format_string("WARC-Record-ID: <urn:page:%d>", "page_id"), F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Date: "), "date"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.format_string(
            f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}WARC-Refers-To: <urn:page:%d>", "original")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    # A record ends with two line ends, which Spark's text writer puts behind every row.
    (rows.join(stored, "digest", "left").withColumn("block", block)
     .select(F.concat(head, F.lit(END * 2), "block").alias("value"))
     .write.option("lineSep", END * 2).option("compression", "gzip").text(out_dir))


def url_key(url: str) -> str:
    """Sort key of a URL: host name parts from the right, then path and query, in lower case."""
    try:
        parts = urlsplit(url.lower())
        host = parts.hostname or ""
    except ValueError:  # such as a broken IPv6 host
        return url.lower()
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}){rest}"


def records(data: io.BufferedIOBase) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """The records of one uncompressed archive stream: offset, length, header fields and block."""
    at = 0
    while data.readline().startswith(b"WARC/"):
        fields, size = {}, 10
        while (line := data.readline()) not in (b"\r\n", b""):
            size += len(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = data.read(int(fields["content-length"]))
        data.read(4)
        size += 2 + len(block) + 4
        yield at, size, fields, block
        at += size


def read_captures(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every record of the archives in a folder as one capture; each file's captures are a run sorted by URL key, time and page.

    ``payload_bytes`` and ``payload_digest`` are measured on stored payloads;
    revisits, which hold none, report those of the payload they stand for.
    """
    prepare(spark)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for offset, size, f, block in records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = f["warc-type"] == "revisit"
                    rows.append((
                        path, url_key(f["warc-target-uri"]), f["warc-date"], _page(f["warc-record-id"]), f["warc-target-uri"], f["warc-type"],
                        _page(f["warc-refers-to"]) if revisit else None,
                        int(HTTP_HEAD.search(head + b"\r\n")[1]) if revisit else len(payload),
                        f["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha1(payload).hexdigest(), offset, size,
                    ))
                rows.sort(key=lambda r: r[1:4])
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in CAPTURES.split(", ")])
                yield out.astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archive_dir)
    return files.select("path", "content").mapInPandas(parse, CAPTURES)


def _page(record_id: str) -> int:
    return int(record_id.strip("<>").rpartition(":")[2])


class LoserTree:
    """Merge sorted iterators: inner nodes keep the loser of each match, so a new head is replayed on one path only."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for i in range(len(runs)):
            self._replay(i)

    def _beats(self, a: int, b: int) -> bool:
        """Whether run a's head comes before run b's; an ended run comes last, ties go to the earlier run."""
        x, y = self.heads[a], self.heads[b]
        if x is None or y is None:
            return y is None and (x is not None or a < b)
        return (x, a) < (y, b)

    def _replay(self, i: int) -> None:
        node = (i + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other == -1:  # the first to arrive waits for its opponent
                self.losers[node] = i
                return
            if self._beats(other, i):
                self.losers[node], i = i, other
            node //= 2
        self.winner = i

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            self.heads[self.winner] = next(self.runs[self.winner], None)
            self._replay(self.winner)


def merge_captures(captures: DataFrame) -> DataFrame:
    """Merge the sorted runs into one index, in global order of URL key, capture time and page.

    Ranges of the key are merged in parallel; as time and page belong to the
    key, a URL with very many captures is split between ranges too.
    """
    keys = ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)  # one range of the index
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        runs = [zip(g["url_key"], g["captured_at"], g["page_id"], g.index) for _, g in rows.groupby("run", sort=False)]
        order = [head[3] for head in LoserTree(runs)]
        yield rows.iloc[order].astype({"refers_to": "Int64"})

    return captures.repartitionByRange(*keys).sortWithinPartitions("run", *keys).mapInPandas(merge, CAPTURES)
