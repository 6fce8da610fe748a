"""Split a CSV file of any size into chunks that each fit in a DataFrame row.

Every chunk starts with the file's header and ends at a record boundary, so it can be read as a
standalone file. Cell parsing is left to the shared CSV parser.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

from pyarrow import fs

from smeltery.functions.csv_text import BYTE_ORDER_MARK

# A record longer than this is assumed to contain an unclosed quote.
MAX_RECORD_BYTES = 256 << 20

_CELL = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_RECORD = rb'(?:[^"\n]*+\n|%b(?:,%b)*+\n)' % (_CELL, _CELL)
_HEADER = re.compile(rb"(?:%b)?+(?:\r?\n)*+%b" % (BYTE_ORDER_MARK.encode(), _RECORD))
_RECORDS = re.compile(_RECORD + b"*+")

# Codecs for Hadoop file extensions that PyArrow does not detect automatically.
_CODECS = {"deflate": "gzip", "snappy": "snappy"}


class Chunk(NamedTuple):
    """Complete CSV records and the byte length of the repeated header (0 for a file's first chunk)."""

    content: bytes
    repeated_bytes: int


def read_file_chunks(
    store: fs.FileSystem, path: str, chunk_bytes: int
) -> Iterator[Chunk]:
    """Yield the chunks of a plain or compressed file. An empty file yields one empty chunk."""
    with store.open_input_stream(
        path, _CODECS.get(path.rpartition(".")[2], "detect")
    ) as stream:
        yield from split_at_record_boundaries(
            iter(partial(stream.read, chunk_bytes), b"")
        )


def read_range_chunks(
    store: fs.FileSystem, path: str, start: int, stop: int, chunk_bytes: int
) -> Iterator[Chunk]:
    """Yield chunks of the lines that start within a byte range of an uncompressed file.

    Cells must not contain line breaks.
    """
    with io.BufferedReader(store.open_input_file(path)) as file:
        header = b""
        while not _HEADER.match(header) and (line := file.readline()):
            header += line

        def align_to_line_start(offset: int) -> int:
            file.seek(max(offset, len(header)) - 1)
            return file.tell() + len(file.readline())

        stop, start = align_to_line_start(stop), start and align_to_line_start(start)
        file.seek(start)
        blocks = (
            file.read(min(chunk_bytes, stop - offset))
            for offset in range(start, stop, chunk_bytes)
        )
        yield from split_at_record_boundaries(blocks, header if start else b"")


def split_at_record_boundaries(
    blocks: Iterable[bytes], header: bytes = b""
) -> Iterator[Chunk]:
    """Regroup consecutive file blocks into record-aligned chunks. Pass ``header`` if the blocks start after it."""
    buffer = header
    for index, block in enumerate(blocks):
        header_match = _HEADER.match(buffer) if index else None
        if header_match and (
            end := _RECORDS.match(buffer, header_match.end()).end()
        ) > len(header):
            yield Chunk(buffer[:end], len(header))
            header = header_match[0]
            buffer = header_match[0] + buffer[end:]
        if len(buffer) > MAX_RECORD_BYTES:
            raise ValueError(
                f"a CSV record does not end within {MAX_RECORD_BYTES} bytes; is a quote left open?"
            )
        buffer += block
    yield Chunk(buffer, len(header))
