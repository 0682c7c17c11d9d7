"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle is a
file of such frames with a seek table at its end (a skippable frame, so any
Zstandard reader can still unpack the whole file). The index maps a record to
its bundle, frame and offset within the frame; reading one record costs one
frame. Pages with equal payloads are stored once and revisited by the others.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitcast.session import ship_package

FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 1 << 26
#: Smallest payload that is stored once and revisited.
LEAST_REVISITED = 1000
#: Seek table of the seekable Zstandard format: skippable frame and footer marks.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, url string")


def open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict, bytes, int]:
    """Headers, payload and end of the record that begins at ``at``."""
    limit = data.index(b"\r\n\r\n", at)
    lines = data[at:limit].decode("utf-8", "surrogatepass").split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError(f"no WARC record at {at}")
    head = dict(line.split(": ", 1) for line in lines[1:])
    begin = limit + 4
    end = begin + int(head["Content-Length"])
    body = data.index(b"\r\n\r\n", begin) + 4
    head["http"] = data[begin:body].decode()
    return head, data[body:end], end + 4


class BundleWriter:
    """Writes records into frames and bundles of a folder; ``add`` returns the index rows of full frames."""

    def __init__(self, folder: str):
        self.files, self.path = open_folder(folder)
        self.folder, self.name, self.out = folder.rstrip("/"), None, None
        self.waiting: list[tuple[int, bytes]] = []
        self.held, self.sizes = 0, []

    def add(self, page_id: int, record: bytes) -> list[tuple]:
        self.waiting.append((page_id, record))
        self.held += len(record)
        return self.end_frame() if self.held >= FRAME_BYTES else []

    def end_frame(self) -> list[tuple]:
        if not self.waiting:
            return []
        if self.out is None:
            self.name, self.sizes = f"{uuid.uuid4().hex}.warc.zst", []
            self.out = self.files.open_output_stream(f"{self.path}/{self.name}", compression=None)
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(r for _, r in self.waiting))
        self.out.write(packed)
        rows, offset = [], 0
        for page_id, record in self.waiting:
            rows.append((page_id, f"{self.folder}/{self.name}", len(self.sizes), offset, len(record)))
            offset += len(record)
        self.sizes.append((len(packed), self.held))
        self.waiting, self.held = [], 0
        if sum(size for size, _ in self.sizes) >= BUNDLE_BYTES:
            self.end_bundle()
        return rows

    def end_bundle(self) -> None:
        if self.out is not None:
            table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
            table += struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
            self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            self.out.close()
            self.out = None


def bundle_frames(bundle: str, wanted: set[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """Unpacked frames of a bundle, or only those wanted, found through its seek table."""
    files, path = open_folder(bundle)
    with files.open_input_file(path) as file:
        size = file.size()
        count, _, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        table = file.read_at(8 * count, size - 9 - 8 * count)
        at = 0
        for frame, (packed, unpacked) in enumerate(struct.iter_unpack("<II", table)):
            if wanted is None or frame in wanted:
                yield frame, zstandard.ZstdDecompressor().decompress(file.read_at(packed, at), max_output_size=unpacked)
            at += packed


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, digest, bytes, refers_to)`` of payloads that a page with a larger id holds as well.

    ``pages`` has the ``digest`` and ``bytes`` of each payload, which tell rows apart that share an id.
    """
    marked = pages.select("page_id", "digest", "bytes").where(F.col("bytes") >= LEAST_REVISITED)
    holders = (marked.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    return (marked.join(holders, ["digest", "bytes"]).where("page_id < refers_to")
            .select("page_id", "digest", "bytes", "refers_to").distinct())


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    Returns the index: ``(page_id, bundle, frame, offset, length)``. It must be
    stored before use: each evaluation writes bundles anew. Bundles have unique
    names, so a task that runs twice leaves one that no index row names. Equal
    payloads of at least ``LEAST_REVISITED`` bytes are stored with the largest
    page id. A null html is an empty payload, a null url an empty one.
    """
    ship_package(pages.sparkSession)
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)

    def run(batches):
        writer = BundleWriter(folder)

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [dict(zip(("page_id", "bundle", "frame", "offset", "length"), r)) for r in found],
                pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()),
                           ("offset", pa.int64()), ("length", pa.int64())]))

        for batch in batches:
            found = []
            for page_id, url, html, refers_to in zip(*batch.columns):
                payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
                found += writer.add(page_id.as_py(), record_bytes(
                    page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date))
            yield rows(found)
        yield rows(writer.end_frame())
        writer.end_bundle()

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.withColumns({"digest": F.sha1(payload), "bytes": F.octet_length(payload)})
    return pages.join(revisits(pages), ["page_id", "digest", "bytes"], "left").select(
        "page_id", "url", "html", "refers_to").mapInArrow(run, INDEX)


def read_archive(index: DataFrame) -> DataFrame:
    """Read every record that an index names.

    Digest and length of a response come from the payload itself, and a digest
    that differs from the record's header is an error; those of a revisit come
    from its headers. Only frames that the index names are unpacked.
    """
    ship_package(index.sparkSession)

    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def run(batches):
        for batch in batches:
            for bundle, frames in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for _, data in bundle_frames(bundle, set(frames)):
                    rows, at = [], 0
                    while at < len(data):
                        head, payload, at = parse_record(data, at)
                        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        size = int(re.search(r"Content-Length: (\d+)", head["http"])[1])
                        if head["WARC-Type"] == "response" and (
                                len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"damaged payload of {head['WARC-Record-ID']} in {bundle}")
                        rows.append({"page_id": number(head["WARC-Record-ID"]), "payload_bytes": size,
                                     "payload_digest": digest, "record_type": head["WARC-Type"],
                                     "refers_to": number(head.get("WARC-Refers-To")), "url": head["WARC-Target-URI"]})
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([
                        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]))

    frames = index.groupBy("bundle").agg(F.collect_set("frame").alias("frames"))
    # One row per bundle is little data but much work: deal the bundles out over as many tasks.
    return frames.repartition(max(1, index.select("bundle").distinct().count())).mapInArrow(run, RECORDS)
