"""Web pages as WARC archives, and a sequential reader of such archives.

Each record is a gzip member of its own. A page whose payload another page already has becomes a revisit
record that refers to it. The reader takes a file piece by piece: it inflates one member after the other,
cuts records by their stated content length and checks their digests.
"""

from __future__ import annotations

import base64
import hashlib
import time
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.shared import file_system, new_file, saved
from nextword.plans.workspace import new_run_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VISIBLE = "".join(map(chr, range(0x21, 0x7F)))
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    header = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page_id), "WARC-Date": date}
    if refers_to is None:
        block += payload
    else:
        header |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": PROFILE}
    if url is not None:
        header["WARC-Target-URI"] = quote(url, safe=VISIBLE)
    header |= {"WARC-Payload-Digest": f"sha1:{_digest(payload)}", "WARC-Block-Digest": f"sha1:{_digest(block)}"}
    header |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(text.encode() + block + b"\r\n\r\n") + member.flush()


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write `pages(page_id, url, html)` as archives under `folder`, one for each partition; returns their list (file).

    Of pages with equal payloads of at least `least` bytes, the one with the smallest page_id is a response and
    the others revisit it. A null html is an empty payload. Pages without an id are responses, as are repeated
    rows of a response. A null url is left out; white space, control and non-ASCII characters in one are percent-encoded.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("payload"))
    large = pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least).select("page_id", "payload")
    first = large.groupBy("payload").agg(F.min("page_id").alias("refers_to"))
    again = large.join(first, "payload").where("page_id <> refers_to").distinct()
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            if out is None:
                name = new_file(folder, "warc.gz")
                system, path = file_system(name)
                out = system.open_output_stream(path, compression=None)
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                out.write(_record(*(x.as_py() for x in row), date))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["file"])

    return saved(pages.join(again, ["page_id", "payload"], "left").mapInArrow(write, "file string"), f"{folder}/files")


def _inflated(stream, piece: int) -> Iterator[tuple[bytes, bool]]:
    """The content of a gzip file's members in pieces, each with whether its member ends there."""
    member, data, within = zlib.decompressobj(31), b"", False
    while data := data or stream.read(piece):
        found = member.decompress(data)
        data, within = member.unused_data, not member.eof
        yield found, member.eof
        if member.eof:
            member = zlib.decompressobj(31)
    if within:
        raise EOFError("the archive ends within a record")


def read_records(stream, piece: int = 1 << 16) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an open archive.

    Raises ValueError where a record's length or digest is not as stated, EOFError where the file is cut off.
    """
    held = []
    for found, ended in _inflated(stream, piece):
        held.append(found)
        if not ended:
            continue
        record, held = b"".join(held), []
        head, _, rest = record.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(fields.get("content-length", -1))
        block = rest[:length]
        if not version.startswith("WARC/") or length < 0 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"not one record with its stated length: {fields.get('warc-record-id')}")
        if "warc-block-digest" in fields and fields["warc-block-digest"] != f"sha1:{_digest(block)}":
            raise ValueError(f"wrong digest: {fields['warc-record-id']}")
        yield fields, block


def _page(fields: dict[str, str], block: bytes) -> tuple:
    number = lambda field: int(x) if (x := fields.get(field, "").removeprefix("<urn:page:").removesuffix(">")) else None
    head, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
    if kind == "response" and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"wrong payload: {fields['warc-record-id']}")
    return number("warc-record-id"), fields.get("warc-target-uri"), size, digest, kind, number("warc-refers-to"), payload.decode() if kind == "response" else None


def read_archives(files: DataFrame, payload: bool = True) -> DataFrame:
    """The pages of the archives in `files(file)`, with their html if `payload` (null for revisits)."""
    names = [x.split()[0] for x in RECORDS.split(",")] + ["html"] * payload
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()] + [pa.string()] * payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for name in (x.as_py() for b in batches for x in b["file"]):
            system, path = file_system(name)
            with system.open_input_stream(path, compression=None) as stream:
                rows, size = [], 0
                for fields, block in read_records(stream):
                    rows.append(_page(fields, block)[: len(names)])
                    size += len(block) * payload + 200
                    if size > 4 << 20:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    # A task for each file or so: a list of names is so small that it would otherwise end up in one task.
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORDS + ", html string" * payload)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return read_archives(write_archives(pages, new_run_folder(spark, "warc")), payload=False).drop("url")
