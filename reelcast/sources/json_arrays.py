"""Split large JSON array files into smaller arrays without loading whole files into memory."""

import io
import json
import re
from collections.abc import Iterable, Iterator
from typing import TextIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from reelcast.shipping import ship_package

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")

# The decoder reports a truncated literal, such as "fals", at most this far from the buffer's end.
_MAX_LITERAL_LENGTH = len("-Infinity")


def split_json_arrays(files_df: DataFrame, chunk_chars: int) -> DataFrame:
    """Split the file at each ``uri`` into JSON arrays of about ``chunk_chars`` characters.

    Each output row has ``file_name``, ``first_record_no`` (the index of the chunk's first element)
    and ``file_text``. A file that is not a single complete array of objects yields one row with
    null text. Executors read the files with PyArrow, so its filesystems must have access to them.
    """
    ship_package(files_df.sparkSession)

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            for first_record_no, text in _iter_validated_parts(
                file["uri"], chunk_chars
            ):
                columns = [
                    [file["file_name"]],
                    [first_record_no],
                    pa.array([text], pa.string()),
                ]
                yield pa.record_batch(
                    columns, ["file_name", "first_record_no", "file_text"]
                )

    num_partitions = int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = files_df.select("uri", "file_name").repartition(
        num_partitions, "uri"
    )
    return repartitioned_df.mapInArrow(
        split_files, "file_name string, first_record_no long, file_text string"
    )


def _iter_validated_parts(
    uri: str, chunk_chars: int
) -> Iterator[tuple[int, str | None]]:
    """Validate the whole file, then reread it and yield its chunks.

    Two passes are needed because corruption at the end of a file invalidates all of its records.
    """
    filesystem, path = fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe="%/:@")
    )
    try:
        for _ in _parts(filesystem, path, chunk_chars):
            pass
    except (ValueError, RecursionError):
        yield 0, None
    else:
        yield from _parts(filesystem, path, chunk_chars)


def _parts(
    filesystem: fs.FileSystem, path: str, chunk_chars: int
) -> Iterator[tuple[int, str]]:
    byte_stream = filesystem.open_input_stream(path, compression=None)
    with io.TextIOWrapper(
        byte_stream, "utf-8", errors="replace", newline=""
    ) as text_stream:
        first_record_no, elements, size = 0, [], 0
        for element in _JsonArrayReader(text_stream, chunk_chars).objects():
            if size >= chunk_chars:
                yield first_record_no, f"[{','.join(elements)}]"
                first_record_no, elements, size = first_record_no + len(elements), [], 0
            elements.append(element)
            size += len(element)
        yield first_record_no, f"[{','.join(elements)}]"


class _JsonArrayReader:
    """Incremental JSON array parser that buffers one chunk plus any element overlapping it."""

    def __init__(self, source: TextIO, chunk_chars: int):
        self._source = source
        self._chunk_chars = chunk_chars
        self._buffer, self._at = "", 0
        self._decoder = json.JSONDecoder(parse_int=str, parse_float=str)

    def objects(self) -> Iterator[str]:
        """Yield each element's text; raise ``ValueError`` unless the input is one array of objects."""
        self._expect("[")
        if self._peek() != "]":
            yield self._object()
            while self._peek() == ",":
                self._expect(",")
                yield self._object()
        self._expect("]")
        self._expect("")

    def _object(self) -> str:
        if self._peek() != "{":
            raise ValueError("An element is no object.")
        while True:
            try:
                start, self._at = (
                    self._at,
                    self._decoder.raw_decode(self._buffer, self._at)[1],
                )
                return self._buffer[start : self._at]
            except json.JSONDecodeError as error:
                near_buffer_end = len(self._buffer) - error.pos <= _MAX_LITERAL_LENGTH
                if (
                    not (near_buffer_end or error.msg.startswith("Unterminated"))
                    or not self._read_on()
                ):
                    raise

    def _expect(self, token: str) -> None:
        if self._peek() != token:
            raise ValueError(f"Expected {token or 'the end'}.")
        self._at += 1

    def _peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at EOF."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._buffer, self._at).end()
            if self._at < len(self._buffer) or not self._read_on():
                return self._buffer[self._at : self._at + 1]

    def _read_on(self) -> bool:
        chunk = self._source.read(self._chunk_chars)
        self._buffer, self._at = self._buffer[self._at :] + chunk, 0
        return bool(chunk)
