"""The records of WARC files (ISO 28500), written and read one at a time inside a task."""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

from reelgate.arrow_files import resolve_filesystem

DAMAGED = "damaged"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 1
_READ_BYTES = 1 << 20


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def write_file(path: str, records: Iterable[bytes]) -> int:
    """Write each record as a gzip member of its own, and count them. The file appears whole or not at all."""
    system, target = resolve_filesystem(path)
    folder, _, name = target.rpartition("/")
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    count = 0
    with system.open_output_stream(
        draft, compression=None, buffer_size=_READ_BYTES
    ) as file:
        for record in records:
            file.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
            count += 1
    system.move(draft, target)
    return count


def read_file(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Stream the fields and block of each record of a plain or gzipped file.

    Field names are in lower case, and the values of a repeated field are joined by spaces. Whatever cannot
    be read comes as a record of the type ``DAMAGED``; reading goes on at the next record if there is one.
    """
    system, source = resolve_filesystem(path)
    with io.BufferedReader(
        system.open_input_stream(source, compression=None), _READ_BYTES
    ) as file:
        try:
            yield from _records(
                gzip.GzipFile(fileobj=file, mode="rb")
                if file.peek(2)[:2] == _GZIP_MAGIC
                else file
            )
        except (EOFError, gzip.BadGzipFile, zlib.error) as fault:
            yield _damaged_record(str(fault))


def _damaged_record(reason: str) -> tuple[dict[str, str], bytes]:
    return {"warc-type": DAMAGED}, reason.encode()


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    lost = False
    while line := stream.readline(_READ_BYTES):
        fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
        if fields.get("content-length", "").isdecimal():
            lost = False
            yield fields, _read_block(stream, int(fields["content-length"]))
        elif line.strip() and not lost:
            lost = True
            yield _damaged_record("no record with a length starts here")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] not in " \t":
            name, _, line = line.partition(":")
            name = name.lower()
        fields[name] = (
            f"{fields[name]} {line.strip()}".lstrip()
            if name in fields
            else line.strip()
        )
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read in steps, so that a wrong length cannot claim more memory than the file has bytes."""
    parts = []
    while length:
        parts.append(stream.read(min(length, _READ_BYTES)))
        if not parts[-1]:
            raise EOFError("the file ends within a record")
        length -= len(parts[-1])
    return b"".join(parts)
