"""Write pages as WARC archives, read them back, and merge their indexes into capture histories.

A payload that several pages share is stored once: the page with the largest id
has the response, the others revisit it. Every archive file is a run sorted by
URL key and time. The global index takes each range of URL keys from all runs at
once and merges them with a loser tree, so a URL's captures stand together in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.storage import stored
from chartwise.llm.tables import read_table
from chartwise.session import run_dir

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Records per archive file: a reader holds one packed file in memory, and unpacks it in pieces of so many bytes.
RECORDS, PIECE = 2000, 1 << 20
#: Captures that one task merges.
CAPTURES = 50_000
INDEX = "archive string, url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
ORDER = ["url_key", "captured_at", "page_id"]


def _base32(hex_digest: str) -> str:
    """SQL for the 32 letters of a SHA-1 digest in hexadecimal: each 5 digits make 4 letters."""
    letters = ", ".join(f"substr('{BASE32}', (shiftright(v, {shift}) & 31) + 1, 1)" for shift in (15, 10, 5, 0))
    return f"array_join(transform(transform(sequence(0, 7), g -> cast(conv(substr({hex_digest}, g * 5 + 1, 5), 16, 10) AS int)), v -> concat({letters})), '')"


#: host labels from the top down, then the rest of the address: captures of one site sort together
URL_KEY = r"""concat(array_join(reverse(split(lower(regexp_extract(url, '://([^/?#:]*)', 1)), '[.]')), ','), ')', regexp_extract(url, '://[^/?#]*([^#]*)', 1))"""


def write_archives(pages: DataFrame, path: str, shared_from: int = 0) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) into new files under ``path``.

    NULL html is an empty payload. Payloads of at least ``shared_from`` bytes are
    stored once. A timestamp column ``fetched_at`` gives the time of capture; without
    it, page ids count as seconds. A NULL url is written as an empty one. Rows that
    repeat a page id, or have none, get a record each; other columns are ignored.
    """
    time = "fetched_at" if "fetched_at" in pages.columns else "timestamp_seconds(coalesce(page_id, 0))"
    rows = pages.selectExpr("page_id", "regexp_replace(coalesce(url, ''), '[\\\\x00-\\\\x20]', '%20') AS url", "coalesce(html, '') AS html", f"date_format({time}, \"yyyy-MM-dd'T'HH:mm:ss'Z'\") AS time")
    rows = rows.withColumns({"digest": F.sha1(F.encode("html", "UTF-8")), "bytes": F.octet_length("html")})
    same = rows.where(F.col("bytes") >= shared_from).select("page_id", "digest", "bytes")
    kept = same.groupBy("digest", "bytes").agg(F.max("page_id").alias("response"))
    revisits = same.join(kept, ["digest", "bytes"]).where("page_id != response").select("page_id", "digest", "response").distinct()
    head = "concat('HTTP/1.1 200 OK\\r\\nContent-Type: text/html; charset=utf-8\\r\\nContent-Length: ', bytes, '\\r\\n\\r\\n')"
    record = f"""concat(
        'WARC/1.1\\r\\nWARC-Type: ', if(response IS NULL, 'response', 'revisit'),
        '\\r\\nWARC-Record-ID: <urn:page:', coalesce(string(page_id), ''), '>\\r\\nWARC-Date: ', time, '\\r\\nWARC-Target-URI: ', url,
        '\\r\\nWARC-Payload-Digest: sha1:', {_base32("digest")},
        if(response IS NULL, '', concat('\\r\\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\\r\\nWARC-Refers-To: <urn:page:', response, '>')),
        '\\r\\nContent-Type: application/http; msgtype=response\\r\\nContent-Length: ', octet_length(head) + if(response IS NULL, bytes, 0),
        '\\r\\n\\r\\n', head, if(response IS NULL, html, ''))"""
    runs = rows.join(revisits, ["page_id", "digest"], "left").withColumns({"url_key": F.expr(URL_KEY), "head": F.expr(head)})
    records = runs.sortWithinPartitions("url_key", "time", "page_id").select(F.expr(record).alias("value"))
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": RECORDS}
    records.write.options(**options).text(path)


def url_key(url: str) -> str:
    host, _, rest = url.partition("://")[2].partition("/")
    name = host.partition("?")[0].partition(":")[0]
    return ",".join(reversed(name.lower().split("."))) + ")" + (f"/{rest}" if rest else host[len(name) :]).partition("#")[0]


def _page_number(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _fields(archive: BinaryIO) -> tuple[dict[str, str], int]:
    """The header fields up to the next empty line, and the bytes that they take with it."""
    fields, size = {}, 0
    while line := archive.readline():
        size += len(line)
        if line == b"\r\n":
            break
        name, _, value = line.decode("utf-8", "replace").rstrip("\r\n").partition(":")
        fields[name] = value.strip()
    return fields, size


def _payload_digest(archive: BinaryIO, length: int) -> str:
    """The SHA-1 of the next ``length`` bytes, read piece by piece."""
    digest = hashlib.sha1()
    while length > 0 and (piece := archive.read(min(length, PIECE))):
        digest.update(piece)
        length -= len(piece)
    if length:
        raise EOFError("the archive ends within a record")
    return base64.b32encode(digest.digest()).decode()


def read_records(archive: BinaryIO) -> Iterator[dict[str, object]]:
    """The records of one unpacked archive; a response's payload is measured, a revisit's taken from its headers."""
    while archive.readline():  # the version
        fields, _ = _fields(archive)
        http, head = _fields(archive)
        length = int(fields["Content-Length"]) - head
        digest = _payload_digest(archive, length)
        if fields["WARC-Type"] == "revisit":
            length, digest = int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        yield {"url_key": url_key(fields.get("WARC-Target-URI", "")), "captured_at": fields["WARC-Date"], "page_id": _page_number(fields.get("WARC-Record-ID")), "payload_bytes": length, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": _page_number(fields.get("WARC-Refers-To"))}
        archive.read(4)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, INDEX.split(", "))])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            with gzip.open(pa.BufferReader(content.as_buffer())) as archive:  # one member, or one for each record
                yield pa.RecordBatch.from_pylist([{"archive": path.as_py(), **r} for r in read_records(archive)], schema)


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node remembers the run that lost there.

    Replacing the winner replays only its path to the root, one comparison per level.
    """
    heads = [iter(run) for run in runs]
    keys = [next(head, None) for head in heads]
    k = len(runs)

    def beats(a: int, b: int) -> bool:
        return keys[a] is not None and (keys[b] is None or (keys[a], a) < (keys[b], b))

    losers = [-1] * k  # node i has the children 2i and 2i + 1; leaf r is node k + r
    for run in range(k):
        winner, node = run, (k + run) // 2
        while node > 0:
            if losers[node] < 0:
                losers[node], winner = winner, -1
                break
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        if winner >= 0:
            losers[0] = winner
    while k and keys[winner := losers[0]] is not None:
        yield keys[winner]
        keys[winner] = next(heads[winner], None)
        node = (k + winner) // 2
        while node > 0:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs that meet in one range of URL keys."""
    found = [batch for batch in batches if len(batch)]
    if not found:
        return
    table = pa.Table.from_batches(found)
    names, first = table["archive"].to_pylist(), [*(table[c].to_pylist() for c in ORDER)]
    runs: dict[str, list[tuple]] = {}
    for row, (archive, key, time, page) in enumerate(zip(names, *first, strict=True)):
        runs.setdefault(archive, []).append((key, time, -1 if page is None else page, row))
    yield from table.take(pa.array([row for *_, row in merge_runs([*runs.values()])], pa.int64())).combine_chunks().to_batches()


def capture_histories(spark: SparkSession, path: str, captures: int = CAPTURES) -> DataFrame:
    """The index of all archives under ``path``, in the order of URL key, time and page id.

    The index is written once and then cut into ranges of about ``captures`` rows,
    so a merge never holds more, however many captures an address has. Repeated
    rows are captures of their own; archives without records add nothing.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    index = stored(archives.mapInArrow(_indexed, INDEX), "capture-index")
    ranges = index.repartitionByRange(1 + index.count() // captures, *ORDER).sortWithinPartitions("archive", *ORDER)
    return ranges.mapInArrow(_merged, INDEX)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and return what their archives hold of each, in the order of the histories."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return capture_histories(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive")
