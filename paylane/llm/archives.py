"""Web archives: WARC writing with revisits, reading, and a merged index of captures."""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.session import Staging

#: Most bytes of records in an archive file, before compression; only a longer record has a file of its own that exceeds it.
FILE_BYTES = 16 << 20
#: The head of every captured response, which web archives keep before the payload.
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Captures per range of the merged index, on average, until there are ``MOST_RANGES``.
RANGE_CAPTURES, MOST_RANGES = 2_000, 10_000


def write_archives(spark: SparkSession, pages: DataFrame, path: str, crawl_time: datetime, least_bytes: int = 100,
                   id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> None:
    """Write one WARC record per row of ``pages`` below ``path``, each a gzip member that can be opened alone.

    The payload is the body in UTF-8 (null: empty). Of records with equal payloads of at least
    ``least_bytes``, the one with the smallest id is a response with the payload; the others are
    revisits that name it and carry no payload. All records have ``crawl_time`` as their date. Rows
    that repeat an id are captures of their own; one without an id is always a response. Other
    columns are not read.

    Spark's text writer writes the files, so archives are committed like any Spark output and may go
    to any of its file systems. That writer also names them: they end in ``.txt``, not ``.warc.gz``.
    """
    staging = Staging(spark, "archives")
    body = F.coalesce(F.col(body_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                         body.alias("body"), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("bytes"))
    keys = pages.where(F.col("bytes") >= least_bytes).select("id", F.unhex("digest").alias("digest"))
    firsts = keys.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first <> last").drop("last")
    # Few rows compared with the pages: Spark knows their size and broadcasts them where that pays.
    revisits = staging.table("revisits", keys.join(firsts, "digest").where("id <> first").select(
        "id", F.lower(F.hex("digest")).alias("digest"), "first").distinct())

    crlf = "\r\n"
    revisit = F.col("first").isNotNull()
    block = F.concat(F.lit(_HTTP_HEAD), F.when(revisit, "").otherwise(F.col("body")))
    head = F.concat_ws(
        crlf, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.lit(f"WARC-Date: {crawl_time.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("bytes")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_SAME_PAYLOAD}{crlf}WARC-Refers-To: "), _record_id(F.col("first")))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    record = F.concat(head, F.lit(crlf * 2), block, F.lit(crlf * 2))
    most = FILE_BYTES

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for value in batch["record"]:
                content = value.as_py()
                if members and size + len(content) > most:
                    yield _archive(members)
                    members, size = [], 0
                members.append(_gzip(content))
                size += len(content)
        if members:
            yield _archive(members)

    files = pages.join(revisits, ["id", "digest"], "left").select(record.cast("binary").alias("record")).mapInArrow(compress, "value binary")
    (files.select(F.col("value").cast("string")).write
     .option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", 1).text(path))


def _gzip(content: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(content) + packer.flush()


def _archive(members: list[bytes]) -> pa.RecordBatch:
    """One file's content without its last byte, a zero, which the text writer adds as the end of the row.

    A gzip member ends with the high byte of its content's length: zero below 16 MiB. After a longer
    record an empty member supplies the zero.
    """
    if members[-1][-1]:
        members.append(_gzip(b""))
    return pa.RecordBatch.from_pydict({"value": [b"".join(members)[:-1]]})


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


_CAPTURE = ("run string, url_key string, captured_at timestamp, page_id long, url string, payload_bytes long, "
            "payload_digest string, record_type string, refers_to long, record_start long, record_bytes long")


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``; each file's captures form a sorted run.

    Rows have the run (its file), ``url_key`` (host labels from last to first, then the path),
    ``captured_at``, ``page_id``, url, payload size and digest, type, ``refers_to``, and
    ``record_start`` and ``record_bytes``: the part of the file that is this record's gzip member. A response whose payload doesn't
    have the digest that its header states is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "timestamp": pa.timestamp("us", "UTC")}[t])
                            for n, t in (c.split() for c in _CAPTURE.split(", "))])
        for batch in batches:
            for run, content in zip(batch["path"].to_pylist(), batch["content"]):
                captures = sorted(_records(content.as_py()), key=_order)
                yield from pa.Table.from_pylist([{"run": run, **r} for r in captures], schema).to_batches()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path)
    return files.select("path", "content").mapInArrow(read, _CAPTURE)


def _order(capture: dict) -> tuple:
    """Captures sort by URL key, time and page; one without a page id comes first."""
    return capture["url_key"], capture["captured_at"], -1 if capture["page_id"] is None else capture["page_id"]


def _members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Start, length and content of each gzip member."""
    view, at = memoryview(data), 0
    while at < len(data):
        start, parts, unpacker = at, [], zlib.decompressobj(31)
        while not unpacker.eof:
            piece = view[at:at + 65_536]
            if not piece:
                raise ValueError(f"archive ends inside the record at {start}")
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield start, at - start, b"".join(parts)


def _records(data: bytes) -> Iterator[dict]:
    for start, size, record in _members(data):
        if not record:
            continue
        stop = record.index(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in record[:stop].decode().split("\r\n")[1:])
        payload = record[stop + 4:stop + 4 + int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        response = fields["WARC-Type"] == "response"
        if response and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        url = fields["WARC-Target-URI"]
        yield {"url_key": url_key(url), "captured_at": datetime.fromisoformat(fields["WARC-Date"]),
               "page_id": _page(fields["WARC-Record-ID"]), "url": url,
               "payload_bytes": len(payload) if response else int(fields["WARC-Payload-Length"]), "payload_digest": digest,
               "record_type": fields["WARC-Type"], "refers_to": None if response else _page(fields["WARC-Refers-To"]),
               "record_start": start, "record_bytes": size}


def _page(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def url_key(url: str) -> str:
    """Sort key that puts a site's pages together: ``com,example,www)/path``."""
    host, slash, path = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def merge_runs(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Merge sorted runs of captures into one order by URL key, time and page.

    Adds ``history_range`` and ``history_position``; sorted by these two, all captures are in global
    order. Range borders are captures at even steps of a sorted sample, so they split one URL's
    history if it is long. In each range a loser tree merges the runs' parts.
    """
    total = runs.count()
    ranges = min(MOST_RANGES, max(1, -(-total // RANGE_CAPTURES)))
    keys = ("url_key", "captured_at", "page_id")
    sample = sorted(_order(r.asDict()) for r in runs.select(*keys).sample(min(1.0, 20 * ranges / max(total, 1)), seed=1).collect())
    borders = [(key, at.astimezone(timezone.utc), page) for key, at, page in sample[::max(1, len(sample) // ranges)][1:]]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = [bisect_right(borders, _order(r)) for r in batch.select(keys).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64())], [*batch.schema.names, "history_range"])

    def merge(part: pa.Table) -> pa.Table:
        runs_here: dict[str, list[tuple]] = {}
        for i, row in enumerate(part.select(["run", *keys]).to_pylist()):
            runs_here.setdefault(row["run"], []).append((*_order(row), i))
        # A run's rows come in order unless Spark fetched them in pieces; sorting a sorted list is one pass.
        order = [row[-1] for row in merge_sorted([sorted(run) for run in runs_here.values()])]
        return part.take(pa.array(order, pa.int64())).append_column("history_position", pa.array(range(len(order)), pa.int64()))

    placed = runs.mapInArrow(assign, f"{_CAPTURE}, history_range long")
    return placed.groupBy("history_range").applyInArrow(merge, f"{_CAPTURE}, history_range long, history_position long")


def merge_sorted(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted lists with a tree of losers: each output costs one match per level."""
    size = len(runs)
    heads = [iter(r) for r in runs]
    front: list[tuple | None] = [next(h, None) for h in heads]

    def beats(a: int, b: int) -> bool:
        if front[a] is None or front[b] is None:
            return front[b] is None
        return front[a] <= front[b]

    # Leaves are size..2*size-1; an inner node keeps the loser of its match and sends the winner up.
    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while size and front[best] is not None:
        yield front[best]
        front[best] = next(heads[best], None)
        node = (best + size) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def archive_pages(spark: SparkSession, pages: DataFrame, crawl_time: datetime, path: str | None = None) -> DataFrame:
    """Write ``pages`` as archives, read these back and return their captures in merged order."""
    staging = Staging(spark, "captures")
    path = path or f"{staging.path}/warc"
    write_archives(spark, pages, path, crawl_time)
    return merge_runs(spark, staging.table("runs", read_captures(spark, path)))
