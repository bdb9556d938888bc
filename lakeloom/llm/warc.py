"""Web archives in Zstandard-compressed WARC files.

The first frame of an archive is skippable and holds the dictionary with which
the others are compressed; each further frame is one record. The reader checks
frames, headers, lengths and digests, and reports a bad record instead of
stopping.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.files import create_file, open_stream
from lakeloom.llm.storage import stored
from lakeloom.session import run_folder

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, "
    "refers_to string, payload binary, archive string, frame int, error string"
)


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` it is a revisit, which keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:record:{quote(record_id, safe='')}>",
        f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if uri is not None:
        head.append(f"WARC-Target-URI: {quote(uri, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{quote(refers_to, safe='')}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def trained_dictionary(samples: list[bytes], size: int = 32_768) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like ``samples``, or None where they are too few or too alike to train one."""
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, date: str = "2000-01-01T00:00:00Z", archive_bytes: int = 256 << 20, dictionary_samples: int = 500) -> DataFrame:
    """Write a record for each row of ``pages`` (id, uri, payload, refers_to); returns the list of archives.

    One row per file: path, n_records. A null payload is empty. Each task trains a dictionary on its first
    ``dictionary_samples`` records, or the first 16 MB of them, and starts a new file once one holds
    ``archive_bytes`` of records.
    """
    folder = run_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for k in range(batch.num_rows):
                    key, uri, payload, refers_to = (batch[c][k].as_py() for c in ("id", "uri", "payload", "refers_to"))
                    payload = payload or b""
                    yield record_bytes(str(key), uri, payload, hashlib.sha256(payload).hexdigest(), refers_to, date)

        def archive(first: list[bytes], rest: Iterator[bytes], dictionary: zstandard.ZstdCompressionDict | None) -> dict:
            compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
            stream, path = create_file(folder, ".warc.zst")
            count = held = 0
            with stream:
                if dictionary:
                    content = dictionary.as_bytes()
                    stream.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
                while held < archive_bytes:
                    record = first.pop(0) if first else next(rest, None)
                    if record is None:
                        break
                    stream.write(compressor.compress(record))
                    count, held = count + 1, held + len(record)
            return {"path": path, "n_records": count}

        rest = records()
        ahead, room = [], 16 << 20
        while len(ahead) < dictionary_samples and room > 0 and (record := next(rest, None)):
            ahead.append(record)
            room -= len(record)
        dictionary = trained_dictionary([r[:100_000] for r in ahead])
        while ahead:
            yield pa.RecordBatch.from_pylist([archive(ahead, rest, dictionary)])
            ahead = ahead or [r for r, _ in zip(rest, range(1))]

    rows = pages.select(F.col("id").cast("string"), "uri", F.col("payload").cast("binary"), F.col("refers_to").cast("string"))
    return stored(rows.mapInArrow(write, "path string, n_records long"), "archive-list")


def frames(stream: BinaryIO, chunk: int = 1 << 20) -> Iterator[tuple[bytes, str | None]]:
    """Decoded frames of an archive, each with an error or None.

    After a frame that cannot be decoded, reading goes on at the next place where one may begin.
    """
    held = stream.read(chunk)
    dictionary = None

    def need(size: int) -> bool:
        nonlocal held
        while len(held) < size and (more := stream.read(max(chunk, size - len(held)))):
            held += more
        return len(held) >= size

    def next_frame(data: bytes) -> bytes:
        """What follows the first four bytes of ``data``, from the next frame's mark on; empty if there is none."""
        data = data[4:]
        while (at := data.find(zstandard.FRAME_HEADER)) < 0 and (more := stream.read(chunk)):
            data = data[-3:] + more
        return data[at:] if at >= 0 else b""

    while need(1):
        need(4)
        if (magic := int.from_bytes(held[:4], "little")) in SKIPPABLE:
            if not need(8) or not need(8 + (size := int.from_bytes(held[4:8], "little"))):
                yield b"", "the archive ends inside a frame"
                held = next_frame(held)
                continue
            content, held = held[8 : 8 + size], held[8 + size :]
            if magic == DICTIONARY_FRAME and dictionary is None:
                if content[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            continue
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts, seen, error = [], [], None
        try:
            while not decoder.eof:
                if not held and not (held := stream.read(chunk)):
                    error = "the archive ends inside a frame"
                    break
                seen.append(held)
                parts.append(decoder.decompress(held))
                held = decoder.unused_data if decoder.eof else b""
        except zstandard.ZstdError as problem:
            error = f"a frame cannot be decoded: {problem}"
        yield b"".join(parts), error
        if error:
            held = next_frame(b"".join(seen))


def parsed_record(data: bytes) -> dict:
    """Fields of one record (see RECORD); ``error`` says what is wrong with it."""
    head, found, body = data.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}

    def key(name: str) -> str | None:
        value = fields.get(name)
        return value and unquote(value.strip("<>").removeprefix("urn:record:"))

    record = {"record_id": key("warc-record-id"), "record_type": fields.get("warc-type"), "refers_to": key("warc-refers-to"), "target_uri": fields.get("warc-target-uri")}
    length = fields.get("content-length", "")
    if not found or not lines[0].startswith("WARC/1."):
        return record | {"error": "no WARC header"}
    if missing := [name for name in REQUIRED if not fields.get(name)]:
        return record | {"error": f"missing {', '.join(missing)}"}
    if not re.fullmatch("[0-9]+", length) or len(body) != int(length) + 4 or not body.endswith(b"\r\n\r\n"):
        return record | {"error": f"Content-Length is {length}, the block has {max(len(body) - 4, 0)} bytes"}
    payload, digest = body[:-4], fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        declared = re.search(rb"(?im)^content-length:[ \t]*([0-9]+)", http)
        size = int(declared[1]) if declared else len(payload)
    if record["record_type"] != "revisit":
        if size != len(payload):
            return record | {"error": f"the payload has {len(payload)} bytes, not {size}"}
        own = hashlib.sha256(payload).hexdigest()
        if digest and re.fullmatch("[0-9a-f]{64}", digest) and digest != own:
            return record | {"error": "the payload does not match its digest"}
        digest = digest or own
    return record | {"payload_bytes": size, "payload_digest": digest, "payload": None if record["record_type"] == "revisit" else payload}


def _records(batches: Iterator[pa.RecordBatch], payloads: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            rows, held = [], 0
            with open_stream(path) as stream:
                for number, (data, error) in enumerate(frames(stream)):
                    row = {"error": error} if error else parsed_record(data)
                    if not payloads:
                        row.pop("payload", None)
                    rows.append(row | {"archive": path, "frame": number})
                    held += len(data) if payloads else 500
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the archives in column ``path``; see RECORD for the columns.

    A bad record has a non-null ``error``. ``payload`` is null for revisits and if ``payloads`` is false.
    """
    text = {name: pa.string() for name in ("record_id", "record_type", "target_uri", "payload_digest", "refers_to", "archive", "error")}
    kinds = text | {"payload_bytes": pa.int64(), "payload": pa.binary(), "frame": pa.int32()}
    schema = pa.schema([(part.split()[0], kinds[part.split()[0]]) for part in RECORD.split(", ")])
    # An archive fills a task well; beyond a number that Spark schedules well, tasks take several.
    spread = archives.select("path").repartition(min(max(archives.count(), 1), 20_000))
    return spread.mapInArrow(partial(_records, payloads=payloads, schema=schema), RECORD)


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``pages`` (id, uri, payload) with refers_to: the smallest id with an equal payload, null for that row itself.

    Payloads under ``least_bytes`` refer to none. Rows that share the smallest id all stay responses.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary"))
    known = pages.withColumns({"digest": F.sha2(payload, 256), "size": F.octet_length(payload)})
    first = known.where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("same")).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    first = stored(first.where("n > 1").drop("n"), "first-copies")
    refers_to = F.when(F.col("first_id") != F.col("id"), F.col("first_id"))
    return known.join(first, known.digest == first.same, "left").select("id", "uri", "payload", refers_to.alias("refers_to"))
