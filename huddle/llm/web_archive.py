"""Write web pages as ZIP-packaged WARC archives and read single records back.

An archive is a ZIP file with two stored members: the records, gzipped one by
one, and an index that gives each record's place and page. Readers fetch the ZIP's
directory from the end of the file, then the index, then the byte ranges of the
records they want; nothing is unpacked. Sizes and digests of what was read are taken
from the payload itself, so a damaged one doesn't go unnoticed.

Spark's text writer stores the archives, so they can lie in any store that Spark
writes to and tasks may be repeated. It ends each row with a line feed; the byte
stream is therefore handed over in rows that stop before a line feed of its own.
Reading needs a store that ``pyarrow.fs`` opens (HDFS, S3, GCS, ABFS or a mount).
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.config import run_dir
from huddle.llm.staging import Scratch
from huddle.sources.tables import read_table

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
REVISIT_FROM = 1000     # bytes of a payload worth storing once only
ROW = 1 << 20           # bytes, about, that are written or read at a time
ZIP64_FROM = 0xFFFFFFFF

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: str | None, url: str | None, html: str | None, digest: str, refers_to: str | None) -> bytes:
    """One gzipped WARC record: a response, or a revisit of the page ``refers_to``."""
    payload = (html or "").encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": _urn(page_id), "WARC-Target-URI": "".join((url or "").split()),
              "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if refers_to is not None:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _urn(refers_to)}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _urn(page_id: str | None) -> str:
    """A record id that carries the page's number; one with only the top bit set stands for none."""
    return f"<{uuid.UUID(int=1 << 127 if page_id is None else int(page_id) % (1 << 64)).urn}>"


def _page_of(urn: str | None) -> int | None:
    number = uuid.UUID(urn.strip("<>")).int if urn else 1 << 127
    return None if number == 1 << 127 else number - (number >> 63 << 64)


def archive(records: Iterable[tuple[int | None, bytes]], zip64_from: int = ZIP64_FROM) -> Iterator[bytes]:
    """The bytes of one archive of (page number, record), which ends in a line feed (the ZIP file's comment)."""
    at, directory, places = 0, [], []
    for name in (RECORDS, INDEX):
        start, crc, size, title = at, 0, 0, name.encode()
        # Sizes follow the data (flag 8), since records are not known beforehand.
        yield struct.pack("<4s5H3L2H", b"PK\3\4", 45, 8, 0, 0, 33, 0, 0, 0, len(title), 0) + title
        at += 30 + len(title)
        for part in records if name == RECORDS else (json.dumps(p).encode() + b"\n" for p in places):
            if name == RECORDS:
                page, part = part
                places.append([size, len(part), page])
            crc, size = zlib.crc32(part, crc), size + len(part)
            yield part
        at += size
        large = size >= zip64_from or start >= zip64_from
        yield struct.pack("<4sL2Q" if large else "<4s3L", b"PK\7\x08", crc, size, size)
        at += 24 if large else 16
        extra = struct.pack("<2H3Q", 1, 24, size, size, start) if large else b""
        shown = (0xFFFFFFFF,) * 3 if large else (size, size, start)
        directory.append(struct.pack("<4s6H3L5H2L", b"PK\1\2", 45, 45, 8, 0, 0, 33, crc, *shown[:2], len(title), len(extra),
                                     0, 0, 0, 0, shown[2]) + title + extra)
    entries = b"".join(directory)
    yield entries
    large = at >= zip64_from
    if large:
        yield struct.pack("<4sQ2H2L4Q", b"PK\6\6", 44, 45, 45, 0, 0, 2, 2, len(entries), at)
        yield struct.pack("<4sLQL", b"PK\6\7", 0, at + len(entries), 1)
    yield struct.pack("<4s4H2LH", b"PK\5\6", 0, 0, 2, 2, len(entries), 0xFFFFFFFF if large else at, 1) + b"\n"


def rows_of(parts: Iterable[bytes]) -> Iterator[bytes]:
    """Cut a byte stream that ends in a line feed before line feeds, every megabyte or so."""
    rest = bytearray()
    for part in parts:
        if len(rest) >= ROW and (end := rest.rfind(b"\n")) >= 0:
            yield bytes(rest[:end])
            del rest[:end + 1]
        rest += part
    yield bytes(rest[:-1])


def members(file) -> dict[str, tuple[int, int]]:
    """Start and size of the stored members of a ZIP file, from its directory."""
    length = file.size()
    tail_at = max(0, length - 66_000)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rindex(b"PK\5\6")
    size, start = struct.unpack_from("<2L", tail, end + 12)
    if start == 0xFFFFFFFF or size == 0xFFFFFFFF:
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        size, start = struct.unpack("<2Q", file.read(56)[40:])
    file.seek(start)
    directory, at, out = file.read(size), 0, {}
    while at < len(directory):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, size = struct.unpack_from("<2L", directory, at + 20)
        offset, = struct.unpack_from("<L", directory, at + 42)
        title, extra, comment = struct.unpack_from("<3H", directory, at + 28)
        name = directory[at + 46:at + 46 + title].decode()
        more, k = directory[at + 46 + title:at + 46 + title + extra], 0
        while k < len(more):
            kind, width = struct.unpack_from("<2H", more, k)
            if kind == 1:       # ZIP64: only the numbers that didn't fit, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", more, k + 4))
                size = next(wide) if size == 0xFFFFFFFF else size
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            k += 4 + width
        if method == 0:
            file.seek(offset + 26)
            out[name] = offset + 30 + sum(struct.unpack("<2H", file.read(4))), size
        at += 46 + title + extra + comment
    return out


def _open(path: str):
    store, inner = pyarrow.fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def index_entries(path: str) -> Iterator[list[tuple[int, int, int | None]]]:
    """Place in the file, size and page of every record of an archive, part by part."""
    with _open(path) as file:
        found = members(file)
        data_at, (index_at, left) = found[RECORDS][0], found[INDEX]
        file.seek(index_at)
        rest = b""
        while left:
            part = file.read(min(left, ROW))
            left -= len(part)
            *lines, rest = (rest + part).split(b"\n")
            yield [(data_at + place, size, page) for place, size, page in map(json.loads, lines)]


def read_record(data: bytes) -> tuple:
    """(page_id, url, record_type, refers_to, stated_digest, payload) of one gzipped record; a revisit has no payload."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    length = int(fields["Content-Length"])
    response = fields["WARC-Type"] == "response"
    return (_page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], _page_of(fields.get("WARC-Refers-To")),
            base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            block[:length].partition(b"\r\n\r\n")[2] if response else None)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) to one archive per partition in the new ``folder``.

    Of pages with the same payload of at least 1000 bytes, the one with the
    largest page_id is stored in full and the others refer to it. Null html
    counts as empty. Pages without an id are always stored in full.
    """
    scratch = Scratch(pages.sparkSession, "web-archive-links")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    # Copies are matched by number and digest alone; pages meet the result by their own number.
    large = scratch.stage(pages.where((F.octet_length("html") >= REVISIT_FROM) & F.col("page_id").isNotNull()).select("page_id", "digest"))
    firsts = scratch.stage(large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    links = scratch.stage(large.join(firsts, "digest").where("page_id <> refers_to").distinct())
    linked = pages.join(links, ["page_id", "digest"], "left")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = ((None if row[0] is None else int(row[0]), record(*row)) for frame in frames for row in frame.itertuples(index=False))
        for row in rows_of(archive(records)):
            yield pd.DataFrame({"value": [row]})

    # Numbers go as text, which pandas doesn't turn into floats where some are null.
    rows = linked.select(F.col("page_id").cast("string"), "url", "html", "digest", F.col("refers_to").cast("string")).mapInPandas(pack, "value binary")
    rows.select(F.col("value").cast("string").alias("value")).write.text(folder)
    scratch.keep()


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """(path, start, size, page_id) of every record of the archives in ``folder``; no record is read."""
    def entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                for found in index_entries(path):
                    if found:       # an archive may be without records
                        start, size, page = zip(*found)
                        yield pd.DataFrame({"path": path, "start": start, "size": size, "page_id": pd.array(page, "Int64")})

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path")
    return files.repartition("path").mapInPandas(entries, "path string, start long, size long, page_id long")


def read_records(index: DataFrame) -> DataFrame:
    """(page_id, url, record_type, refers_to, stated_digest, payload) of the records that ``index`` lists.

    ``index`` is what :func:`read_index` gives, or a choice of its rows. Only these
    records are read, neighbours together. The payload of a revisit is null.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, group in frame.groupby("path"):
                with _open(path) as file:
                    for start, sizes in _neighbours(group["start"].tolist(), group["size"].tolist()):
                        file.seek(start)
                        page, url, kind, first, digest, payload = zip(*(read_record(file.read(size)) for size in sizes))
                        yield pd.DataFrame({"page_id": pd.array(page, "Int64"), "url": url, "record_type": kind,
                                            "refers_to": pd.array(first, "Int64"), "stated_digest": digest, "payload": payload})

    block = F.floor(F.col("start") / (8 * ROW))
    return index.repartition("path", block).sortWithinPartitions("path", "start").select("path", "start", "size").mapInPandas(
        read, "page_id long, url string, record_type string, refers_to long, stated_digest string, payload binary")


def _neighbours(starts: list[int], sizes: list[int]) -> Iterator[tuple[int, list[int]]]:
    """Runs of records that follow each other in the file, up to a megabyte or so."""
    first = 0
    for k in range(1, len(starts) + 1):
        if k == len(starts) or starts[k] != starts[k - 1] + sizes[k - 1] or starts[k] - starts[first] > ROW:
            yield starts[first], sizes[first:k]
            first = k


def read_pages(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """(page_id, url, html, record_type, refers_to, intact) of the archived pages, or of those in ``wanted`` (page_id).

    A revisit gets the html of the response it refers to. ``intact`` says whether the
    html has the digest that the record states; html that is missing isn't intact.
    """
    index = read_index(spark, folder)
    chosen = index if wanted is None else index.join(wanted.select("page_id"), "page_id", "left_semi")
    scratch = Scratch(spark, "web-archive-pages")
    records = scratch.stage(read_records(chosen))
    revisits = records.where("record_type = 'revisit'").drop("payload")
    originals = read_records(index.join(revisits.select(F.col("refers_to").alias("page_id")), "page_id", "left_semi")).select(
        F.col("page_id").alias("refers_to"), "stated_digest", "payload").dropDuplicates(["refers_to", "stated_digest"])
    whole = records.where("record_type = 'response'").unionByName(revisits.join(originals, ["refers_to", "stated_digest"], "left"))
    return whole.select("page_id", "url", F.decode("payload", "UTF-8").alias("html"), "record_type", "refers_to",
                        F.coalesce(F.sha1("payload") == F.col("stated_digest"), F.lit(False)).alias("intact"))


def archived_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of all archived pages, measured on what was read.

    A revisit has the values of the response it refers to; they are null if that is missing or has another digest than it states.
    """
    scratch = Scratch(spark, "web-archive-payloads")
    read = scratch.stage(read_records(read_index(spark, folder)).select(
        "page_id", "record_type", "refers_to", "stated_digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest")))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = read.where("record_type = 'response'")
    originals = scratch.stage(responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct())
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(
        originals.withColumn("stated_digest", F.col("payload_digest")), ["refers_to", "stated_digest"], "left")
    return responses.select(*columns).unionByName(revisits.select(*columns))


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to archives in the shared folder and read their records back."""
    target = run_dir(spark, "web-archive")
    write_archives(read_table(spark, folder, "pages"), target)
    return archived_payloads(spark, target)
