"""File I/O for inspecting CSVs, writing whole or split CSVs to an inbox, and sharing models."""

import csv
import io
import re
import string
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import feather, fs
from pyspark.sql import Row

from undertone.tasks.batches import Batches

EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
QUOTE = b'"'
# Compressed files are not seekable, and Arrow supports only some of the codecs.
COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_CODECS = {"gz": "gzip", "gzip": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}


def corpus_folder(inbox: str, corpus: str) -> str:
    """Return a corpus's partition path in an inbox, escaped so Spark reads the same name back."""
    escaped = re.sub(
        r"[^\w\x80-\U0010ffff-]", lambda match: f"%{ord(match[0]):02X}", corpus
    )
    return f"{inbox}/corpus={escaped or EMPTY_PARTITION_VALUE}"


def write_files(inbox_uri: str, files: Iterable[Row]) -> None:
    """Write each ``(file_id, corpus, csv_text)`` row to a CSV file named after its ID."""
    filesystem, inbox = _resolve_uri(inbox_uri)
    for file_id, corpus, csv_text in files:
        _write_atomically(
            filesystem,
            corpus_folder(inbox, corpus),
            f"{file_id}.csv",
            csv_text.encode(),
        )


def read_headers(escape: str, files: Batches) -> Batches:
    """Add each ``uri``'s ``header``, or null if the file is empty or uses a Hadoop-only codec."""
    for batch in files:
        headers = [_read_header(uri, escape) for uri in batch["uri"].to_pylist()]
        yield batch.append_column("header", pa.array(headers, pa.list_(pa.string())))


def count_quotes(escape: bytes, byte_ranges: Batches) -> Batches:
    """Add a ``quotes`` count for the byte range from ``start`` to ``end`` of the file at ``uri``.

    The ``sound`` column holds two flags for whether every quote opens or closes a field: the first
    assumes the range starts outside a quoted field, and the second assumes it starts inside one.
    """
    boundary_bytes = list(b",\n" + QUOTE * (escape == QUOTE))
    for batch in byte_ranges:
        counts, validity = [], []
        for row in batch.to_pylist():
            start, end = row["start"], row["end"]
            with _open(row["uri"]) as file:
                padded_range = _read_with_escapes_masked(
                    file, max(start - 1, 0), end + 2, escape
                )
            data = np.frombuffer(
                b"\n" * (start == 0) + padded_range + b"\n\n", np.uint8
            )
            offsets = np.flatnonzero(data[1 : end - start + 1] == ord(QUOTE)) + 1
            can_open = np.isin(data[offsets - 1], boundary_bytes)
            before_crlf = (data[offsets + 1] == ord("\r")) & (
                data[offsets + 2] == ord("\n")
            )
            can_close = np.isin(data[offsets + 1], boundary_bytes) | before_crlf
            counts.append(len(offsets))
            validity.append(
                [can_open[n::2].all() and can_close[1 - n :: 2].all() for n in (0, 1)]
            )
        with_counts = batch.append_column("quotes", pa.array(counts, pa.int64()))
        yield with_counts.append_column(
            "sound", pa.array(validity, pa.list_(pa.bool_()))
        )


def write_splits(inbox_uri: str, escape: bytes, byte_ranges: Iterable[Row]) -> None:
    """Write the records starting in each byte range, keeping the source file's header and name."""
    filesystem, inbox = _resolve_uri(inbox_uri)
    for row in byte_ranges:
        with _open(row.uri) as file:
            header = _read_range(file, 0, _find_next_record_offset(file, 0, 0, escape))
            start = _find_next_record_offset(file, row.start, row.quotes_before, escape)
            end = _find_next_record_offset(
                file, row.end, row.quotes_before + row.quotes, escape
            )
            content = header + _read_range(file, start, end)
        folder = f"{corpus_folder(inbox, row.corpus)}/piece={row.piece}"
        _write_atomically(
            filesystem, folder, _resolve_uri(row.uri)[1].rpartition("/")[2], content
        )


def read_shared_table(folder_uri: str) -> Batches:
    """Yield all record batches of a Parquet table in shared storage, in file path order."""
    filesystem, folder = _resolve_uri(folder_uri)
    files = filesystem.get_file_info(fs.FileSelector(folder))
    for path in sorted(file.path for file in files if file.extension == "parquet"):
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            yield from file.iter_batches(use_threads=False)


def write_vectors(uri: str, vectors: dict[str, np.ndarray]) -> None:
    """Write equal-length vectors as the columns of an Arrow file."""
    filesystem, path = _resolve_uri(uri)
    table = pa.table(vectors)
    buffer = pa.BufferOutputStream()
    feather.write_feather(table, buffer, compression="lz4", chunksize=len(table))
    folder, _, name = path.rpartition("/")
    _write_atomically(filesystem, folder, name, buffer.getvalue())


def read_vectors(uri: str, *names: str) -> dict[str, np.ndarray]:
    """Read the named vectors written by ``write_vectors``, or all of them if no names are given."""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        table = feather.read_table(file, columns=list(names) or None, use_threads=False)
    return {name: table[name].to_numpy() for name in table.column_names}


def _read_header(uri: str, escape: str) -> list[str] | None:
    suffix = re.search(COMPRESSED_FILE_PATTERN, uri)
    codec = suffix and _CODECS.get(suffix[1].lower())
    if suffix and not codec:
        return None
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_stream(path, codec) as stream:
        text = io.TextIOWrapper(
            io.BufferedReader(stream), "utf-8-sig", "replace", newline=""
        )
        lines = (line for line in text if line.strip())
        return next(
            csv.reader(lines, escapechar=None if escape == '"' else escape), None
        )


def _find_next_record_offset(
    file: io.BufferedReader, offset: int, quotes_before: int, escape: bytes
) -> int:
    """Return the start of the next record after ``offset``, just past an unquoted line break."""
    file.seek(offset)
    while line := file.readline():
        quotes_before += _read_with_escapes_masked(
            file, offset, offset + len(line), escape
        ).count(QUOTE)
        offset += len(line)
        if quotes_before % 2 == 0 and line.strip():
            break
    return offset


def _read_with_escapes_masked(
    file: io.BufferedReader, start: int, end: int, escape: bytes
) -> bytes:
    """Read a byte range, masking escapes with spaces. Doubled quotes preserve parity and remain."""
    if escape == QUOTE:
        return _read_range(file, start, end)
    read_start = start
    while read_start and _read_range(file, read_start - 1, read_start) == escape:
        read_start -= 1
    masked = (
        _read_range(file, read_start, end)
        .replace(escape * 2, b"  ")
        .replace(escape + QUOTE, b"  ")
    )
    return masked[start - read_start :]


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", quote(uri, safe=string.punctuation))
    )


def _open(uri: str) -> io.BufferedReader:
    filesystem, path = _resolve_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path))


def _read_range(file: io.BufferedReader, start: int, end: int) -> bytes:
    file.seek(start)
    return file.read(end - start)


def _write_atomically(
    filesystem: fs.FileSystem, folder: str, name: str, content: bytes
) -> None:
    """Write to a temp file and rename it, so streams and retried tasks never see a partial file."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{folder}/{name}")
