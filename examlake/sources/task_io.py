"""Low-level file I/O that runs inside Spark tasks, for cases Spark has no reader or writer for.

This module is pickled by value and shipped with the tasks, so executors do not need the package
installed. It must not import anything else from the package.
"""

import io
import json
import lzma
import os
import posixpath
import re
import shutil
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Suffix of files that are still being written and do not count as uploads yet.
IN_PROGRESS_SUFFIX = ".uploading"

# Spark's directory name for an empty partition value, and the characters it escapes in others.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

# Name prefix of the marker that an overwrite leaves in a truncated directory.
EMPTIED_MARKER = "_emptied"

# Matches the paths of files created by ``write_drafts``. These have no checksum sidecar file.
TASK_FILE_PATTERN = r"/part-[0-9a-f]{32}-[0-9]+\.snappy\.parquet$"

# Matches the file names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")

# Read buffer size in bytes. Smaller files are fetched in a single request.
_READ_BYTES = 1 << 20

# Bytes of rows that a task buffers before flushing them as one row group.
_ROW_GROUP_BYTES = 32 << 20

# Up to this many rows, dictionary encoding and statistics cost more than they save.
_TINY_FILE_MAX_ROWS = 100

# Row and byte thresholds at which a task yields the data buffered from files to Spark.
_BATCH_ROWS, _BATCH_BYTES = 8192, 8 << 20

_LISTING_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "size_bytes": pa.int64(),
        "micros": pa.int64(),
        "file_stamp": pa.string(),
    }
)

# Errors raised when opening or decompressing a corrupt, encrypted or non-ZIP file.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage failure. It does not imply a corrupt file, so the task fails and is retried."""


class FileSystemCache:
    """Per-task cache of Arrow file systems for fully qualified Hadoop URIs."""

    def __init__(self, s3_options: Mapping[str, str]) -> None:
        self.s3_options = s3_options
        self._systems: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to its file system and the path within it."""
        scheme, host, path = re.fullmatch(
            "([^:]+):(//[^/]*|)(.*)", uri, re.DOTALL
        ).groups()
        base_uri = f"{re.sub('^s3[an]$', 's3', scheme)}:{host}/"
        if base_uri not in self._systems:
            if base_uri.startswith("s3:") and self.s3_options:
                self._systems[base_uri] = fs.S3FileSystem(**self.s3_options), host[2:]
            else:
                self._systems[base_uri] = fs.FileSystem.from_uri(base_uri)
        filesystem, root = self._systems[base_uri]
        return filesystem, root.rstrip("/") + path

    def stamp(self, uri: str) -> str | None:
        """Return a file's current ``file_stamp``, as a listing would, or None if it is missing."""
        filesystem, path = self.locate(uri)
        return _get_file_stamp(filesystem, filesystem.get_file_info(path))

    def open(self, uri: str) -> BinaryIO:
        """Open a file as a seekable stream. A missing file reads as empty."""
        filesystem, path = self.locate(uri)
        try:
            file = filesystem.open_input_file(path)
        except FileNotFoundError:
            return io.BytesIO()
        if file.size() > _READ_BYTES:
            return io.BufferedReader(_RangeReader(file), _READ_BYTES)
        with io.BufferedReader(_RangeReader(file), file.size() + 1) as reader:
            return io.BytesIO(reader.read(file.size()))

    def make_folder(self, uri: str) -> None:
        """Create a directory and its parents if they do not exist."""
        filesystem, path = self.locate(uri)
        filesystem.create_dir(path)

    @contextmanager
    def create(self, uri: str) -> Iterator[BinaryIO]:
        """Open a stream to a temporary file that is moved into place once fully written."""
        filesystem, path = self.locate(uri)
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, path)


class _RangeReader(io.RawIOBase):
    """A reader that distinguishes storage failures from invalid offsets in a corrupt archive."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("an offset before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._size - self._position)
        try:
            content = (
                self._file.read_at(num_bytes, self._position) if num_bytes > 0 else b""
            )
        except OSError as exc:
            raise StorageError(str(exc)) from exc
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def close(self) -> None:
        self._file.close()
        io.RawIOBase.close(self)


def _get_file_stamp(filesystem: fs.FileSystem, file_info: fs.FileInfo) -> str | None:
    """Return a fingerprint that changes on rewrite, even if a local file's mtime is preserved."""
    if not file_info.is_file:
        return None
    ctime_ns = (
        os.stat(file_info.path).st_ctime_ns if filesystem.type_name == "local" else ""
    )
    return f"{file_info.size}@{file_info.mtime_ns}@{ctime_ns}"


def list_folder(
    batches: Iterator[pa.RecordBatch], storage: FileSystemCache, folder: str
) -> Iterator[pa.RecordBatch]:
    """List files recursively, skipping in-progress files and Hadoop's local checksum files."""
    filesystem, root = storage.locate(folder)
    for _ in batches:
        rows = [
            (
                file.path[len(root) + 1 :],
                file.size,
                file.mtime_ns // 1000,
                _get_file_stamp(filesystem, file),
            )
            for file in filesystem.get_file_info(
                fs.FileSelector(root, True, recursive=True)
            )
            if file.is_file
            and not file.base_name.endswith(IN_PROGRESS_SUFFIX)
            and not re.fullmatch(r"\..*\.crc", file.base_name)
        ]
        listing = pa.Table.from_struct_array(pa.array(rows, pa.struct(_LISTING_SCHEMA)))
        yield from listing.to_batches(max_chunksize=10_000)


def _open_archive(content: pa.Scalar, storage: FileSystemCache) -> BinaryIO:
    """Open an archive given as either raw bytes or a file URI."""
    value = content.as_py()
    return storage.open(value) if isinstance(value, str) else io.BytesIO(value)


def list_intact(
    content: pa.Scalar, storage: FileSystemCache, block_bytes: int
) -> list[tuple[int, str, int]] | None:
    """Return each entry's ordinal, name and uncompressed size; None unless all checksums pass."""
    if not content.is_valid:
        return None
    with _open_archive(content, storage) as file:
        try:
            with zipfile.ZipFile(file) as archive:
                entries = archive.infolist()
                for entry in entries:
                    with archive.open(entry) as stream:
                        while stream.read(block_bytes):
                            pass
        except _CORRUPT_ARCHIVE_ERRORS:
            return None
    return [
        (ordinal, entry.filename, entry.file_size)
        for ordinal, entry in enumerate(entries)
    ]


def _iter_line_blocks(
    archive: zipfile.ZipFile, ordinal: int, block_bytes: int
) -> Iterator[pa.Array]:
    """Yield an entry's lines in lists of about ``block_bytes``, or one empty list if it has none."""
    entry = archive.infolist()[ordinal]
    if entry.filename.endswith("/") or not entry.file_size:
        yield pa.array([[]], pa.list_(pa.binary()))
        return
    with archive.open(entry) as stream:
        while block := stream.read(block_bytes) + stream.readline():
            text = block.replace(b"\r\n", b"\n").removesuffix(b"\n")
            yield pc.split_pattern(pa.array([text], pa.binary()), b"\n")


def inflate(
    batches: Iterator[pa.RecordBatch], storage: FileSystemCache, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decompress the requested ``members`` of each ``content`` into one row per block of lines.

    Files whose ``file_stamp`` has changed since they were listed are skipped.
    """

    def iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, pa.Array]]:
        ordinals = batch["members"].values.field("ordinal").to_pylist()
        spans = pairwise(batch["members"].offsets.to_pylist())
        for content, stamp, span in zip(batch["content"], batch["file_stamp"], spans):
            if stamp.is_valid and stamp.as_py() != storage.stamp(content.as_py()):
                continue
            with (
                _open_archive(content, storage) as file,
                zipfile.ZipFile(file) as archive,
            ):
                for member_index in range(*span):
                    first_line, line_blocks = 0, _iter_line_blocks(
                        archive, ordinals[member_index], block_bytes
                    )
                    for block_no, lines in enumerate(line_blocks):
                        yield member_index, block_no, first_line, lines
                        first_line += len(lines.values)

    def build_batch(batch: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
        member_indices, block_nos, first_lines, lines = zip(*buffer)
        return pa.record_batch(
            {
                "member": batch["members"].values.take(
                    pa.array(member_indices, pa.int64())
                ),
                "block_no": pa.array(block_nos, pa.int64()),
                "first_line": pa.array(first_lines, pa.int64()),
                "lines": pa.concat_arrays(lines),
            }
        )

    for batch in batches:
        buffer, num_bytes = [], 0
        for block in iter_blocks(batch):
            buffer.append(block)
            num_bytes += block[-1].get_total_buffer_size()
            if num_bytes >= block_bytes:
                yield build_batch(batch, buffer)
                buffer, num_bytes = [], 0
        if buffer:
            yield build_batch(batch, buffer)


def for_each_row(
    batches: Iterator[pa.RecordBatch],
    storage: FileSystemCache,
    action: Callable[..., None],
) -> Iterator[pa.RecordBatch]:
    """Call ``action`` for each row, passing ``storage`` and the row's values as keyword arguments."""
    for batch in batches:
        for index in range(len(batch)):
            action(storage, **batch.slice(index, 1).to_pylist()[0])
        yield batch.select(["file_uri"])


def put_file(storage: FileSystemCache, file_uri: str, content: bytes) -> None:
    """Write ``content`` to a single file."""
    with storage.create(file_uri) as stream:
        stream.write(content)


def move_file(
    storage: FileSystemCache, file_uri: str, file_stamp: str, kept_uri: str
) -> None:
    """Move a file without overwriting an existing one.

    Skips a missing file (moved by an earlier attempt) or one with a new stamp (a new upload).
    """
    if storage.stamp(file_uri) != file_stamp:
        return
    (filesystem, source_path), (_, target_path) = map(
        storage.locate, (file_uri, kept_uri)
    )
    source, target = filesystem.get_file_info([source_path, target_path])
    if target.type == fs.FileType.NotFound:
        filesystem.create_dir(posixpath.dirname(target.path))
        filesystem.move(source.path, target.path)
    elif target.size != source.size:
        raise FileExistsError(f"{kept_uri} is in the way of {file_uri}")


def leave_out_lines(
    storage: FileSystemCache,
    file_uri: str,
    is_archive: bool,
    ids: list[bytes],
    verbatim: str,
) -> None:
    """Rewrite a file, dropping the lines whose first field is in ``ids``.

    In an archive, each member's header is preserved, as are members with ``verbatim`` in their name.
    """
    delete_ids = set(ids)

    def copy_lines(source: BinaryIO, target: BinaryIO) -> None:
        while lines := source.readlines(1 << 20):
            fields = (re.split(rb"[|;]|\r?\n", line, maxsplit=1)[0] for line in lines)
            target.write(
                b"".join(
                    line
                    for line, field in zip(lines, fields)
                    if field not in delete_ids
                )
            )

    with storage.create(file_uri) as target, storage.open(file_uri) as source:
        if not is_archive:
            copy_lines(source, target)
            return
        with (
            zipfile.ZipFile(source) as source_zip,
            zipfile.ZipFile(target, "w") as target_zip,
        ):
            for entry in source_zip.infolist():
                new_entry = zipfile.ZipInfo(entry.filename, entry.date_time)
                new_entry.compress_type = entry.compress_type
                with (
                    source_zip.open(entry) as reader,
                    target_zip.open(new_entry, "w", force_zip64=True) as writer,
                ):
                    if verbatim in entry.filename:
                        shutil.copyfileobj(reader, writer)
                    else:
                        writer.write(reader.readline())
                        copy_lines(reader, writer)


def write_drafts(
    batches: Iterator[pa.RecordBatch],
    storage: FileSystemCache,
    root: str,
    drafts: str,
    keys: list[str],
    max_rows: int,
    compression: str,
    are_grouped: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Write rows to staging files; ``are_grouped`` means they arrive grouped by partition ``keys``.

    Yields one row unless the input is empty: the ``file_uri`` of this attempt's manifest, and
    ``replaces``, the number of staged files whose partition directory already exists.
    """
    filesystem, table_path = storage.locate(root)
    attempt_id, manifest = uuid.uuid4().hex, []
    _, attempt_dir = storage.locate(f"{drafts}/{attempt_id}")
    batches = batches if are_grouped else _group_by_partition(batches, keys)
    for (values, _), slices in groupby(
        _iter_file_slices(batches, keys, max_rows), itemgetter(0)
    ):
        if not manifest:
            filesystem.create_dir(attempt_dir)
        name = f"part-{attempt_id}-{len(manifest):05d}.{compression}.parquet"
        staged_path = f"{attempt_dir}/{name}"
        folder = "/".join([table_path, *map(_format_partition_dir, keys, values)])
        _write_parquet(filesystem, staged_path, map(itemgetter(1), slices), compression)
        exists = filesystem.get_file_info(folder).type != fs.FileType.NotFound
        manifest.append(
            {"draft": staged_path, "folder": folder, "values": values, "exists": exists}
        )
    if manifest:
        file_uri = f"{drafts}/{attempt_id}/list"
        num_existing = sum(entry["exists"] for entry in manifest)
        put_file(storage, file_uri, json.dumps(manifest).encode())
        yield pa.record_batch({"file_uri": [file_uri], "replaces": [num_existing]})


def _write_parquet(
    filesystem: fs.FileSystem,
    path: str,
    batches: Iterator[pa.RecordBatch],
    compression: str,
) -> None:
    row_groups = _iter_row_groups(batches)
    row_group = next(row_groups)
    is_large = len(row_group) > _TINY_FILE_MAX_ROWS
    options = {
        "use_dictionary": is_large,
        "write_statistics": is_large,
        "store_schema": False,
    }
    with (
        filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 16
        ) as stream,
        pq.ParquetWriter(
            stream, row_group.schema, compression=compression, **options
        ) as writer,
    ):
        for row_group in filter(len, chain([row_group], row_groups)):
            writer.write_table(row_group)


def leave_out_rows(
    storage: FileSystemCache, file_uri: str, unwanted: list[dict], drafts: str
) -> None:
    """Rewrite a Parquet file, dropping the rows that match all values of an ``unwanted`` record.

    The file is replaced atomically, and only if it contains a match. This is idempotent.
    """
    filesystem, path = storage.locate(file_uri)
    _, staging_dir = storage.locate(f"{drafts}/{os.getpid()}")
    staged_path = f"{staging_dir}/{uuid.uuid4().hex}"
    delete_keys = pa.RecordBatch.from_pylist(unwanted)
    with filesystem.open_input_file(path) as source:
        read_batches = partial(
            pq.ParquetFile(source).iter_batches, _BATCH_ROWS, use_threads=False
        )
        if not any(
            _is_in(batch, delete_keys).true_count
            for batch in read_batches(columns=delete_keys.schema.names)
        ):
            return
        filesystem.create_dir(staging_dir)
        filtered_batches = (
            batch.filter(pc.invert(_is_in(batch, delete_keys)))
            for batch in read_batches()
        )
        _write_parquet(filesystem, staged_path, filtered_batches, "snappy")
    filesystem.move(staged_path, path)


def _is_in(batch: pa.RecordBatch, value_set: pa.RecordBatch) -> pa.BooleanArray:
    """Return a mask of the rows that match a row of ``value_set`` on its string columns."""
    return pc.is_in(
        *(
            _build_composite_key(side, value_set.schema.names)
            for side in (batch, value_set)
        )
    )


def _build_composite_key(
    batch: pa.RecordBatch | pa.Table, columns: list[str]
) -> pa.Array | pa.ChunkedArray:
    """Text columns joined by a byte that no text has, so that different rows differ in it."""
    binary_columns = (batch[name].cast(pa.binary()) for name in columns)
    return pc.binary_join_element_wise(*binary_columns, pa.scalar(b"\xff", pa.binary()))


def occupied_partitions(
    batches: Iterator[pa.RecordBatch], storage: FileSystemCache, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the keys of existing partitions that have staged files in ``write_drafts`` manifests."""
    row_type = pa.struct(dict.fromkeys(keys, pa.string()))
    for batch in batches:
        for file_uri in batch["file_uri"].to_pylist():
            with storage.open(file_uri) as manifest:
                existing_keys = [
                    tuple(entry["values"])
                    for entry in json.load(manifest)
                    if entry["exists"]
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(existing_keys, row_type))


def mark_whole_folders(
    batches: Iterator[pa.RecordBatch],
    storage: FileSystemCache,
    root: str,
    keys: list[str],
) -> Iterator[pa.RecordBatch]:
    """Add ``_whole``: whether a directory contains only the listed partitions of the last key."""
    *parent_keys, leaf_key = keys

    def is_fully_selected(row: dict) -> bool:
        folder = "/".join(
            [root, *(_format_partition_dir(key, row[key]) for key in parent_keys)]
        )
        selected_dirs = {
            _format_partition_dir(leaf_key, value) for value in row[leaf_key]
        }
        other_names = {
            entry.base_name for entry in _list_directory(storage, folder)
        } - selected_dirs
        return all(name.lstrip(".").startswith(EMPTIED_MARKER) for name in other_names)

    for batch in batches:
        yield batch.append_column(
            "_whole", pa.array(map(is_fully_selected, batch.to_pylist()), pa.bool_())
        )


def place_drafts(storage: FileSystemCache, file_uri: str) -> None:
    """Move the files in a ``write_drafts`` manifest into their partitions. This is idempotent."""
    filesystem, _ = storage.locate(file_uri)
    with storage.open(file_uri) as manifest:
        for entry in json.load(manifest):
            target = f"{entry['folder']}/{posixpath.basename(entry['draft'])}"
            if not filesystem.get_file_info(target).is_file:
                filesystem.create_dir(entry["folder"])
                filesystem.move(entry["draft"], target)


def _format_partition_dir(key: str, value: str) -> str:
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{key}={escaped or HIVE_DEFAULT_PARTITION}"


def _group_by_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Group rows by partition, buffering one row group at a time."""
    for row_group in _iter_row_groups(batches):
        encoded_keys = pc.dictionary_encode(
            _build_composite_key(row_group, keys).combine_chunks()
        )
        partition_ids = encoded_keys.indices.to_numpy()
        if (np.diff(partition_ids) < 0).any():
            row_group = row_group.take(np.argsort(partition_ids, kind="stable"))
        yield from row_group.to_batches()


def _iter_file_slices(
    batches: Iterator[pa.RecordBatch], keys: list[str], max_rows: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield batch slices without partition columns, keyed by partition values and file index."""
    partition, rows_written = None, 0
    for batch in batches:
        run_ends = (pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys)
        data, key_columns = batch.drop_columns(keys), [
            batch[key].cast(pa.binary()) for key in keys
        ]
        for start, end in pairwise(sorted({0}.union(*run_ends))):
            values = tuple(
                column[start].as_py().decode(errors="replace") for column in key_columns
            )
            if values != partition:
                partition, rows_written = values, 0
            while start < end:
                num_rows = min(end - start, max_rows - rows_written % max_rows)
                yield (partition, rows_written // max_rows), data.slice(start, num_rows)
                start, rows_written = start + num_rows, rows_written + num_rows


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        num_bytes += batch.nbytes
        if num_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def partition_folders(storage: FileSystemCache, folder: str, key: str) -> list[str]:
    """Return the URIs of the subdirectories of ``folder`` for the partition column ``key``."""
    names = (
        entry.base_name
        for entry in _list_directory(storage, folder)
        if not entry.is_file
    )
    return [f"{folder}/{name}" for name in names if name.startswith(f"{key}=")]


def list_data_files(
    batches: Iterator[pa.RecordBatch], storage: FileSystemCache, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """List the files visible to readers under each ``file_uri``, partitioned by ``keys``."""

    def walk(folder: str, remaining_keys: list[str]) -> Iterator[tuple[int, str]]:
        if remaining_keys:
            for subfolder in partition_folders(storage, folder, remaining_keys[0]):
                yield from walk(subfolder, remaining_keys[1:])
            return
        for entry in _list_directory(storage, folder):
            if (
                entry.is_file
                and entry.size
                and not _HIDDEN_FILE_PATTERN.search(entry.base_name)
            ):
                yield entry.size, f"{folder}/{entry.base_name}"

    row_type = pa.struct({"length": pa.int64(), "file_uri": pa.string()})
    for batch in batches:
        files = (
            file
            for folder in batch["file_uri"].to_pylist()
            for file in walk(folder, keys)
        )
        while chunk := list(islice(files, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def read_files(
    batches: Iterator[pa.RecordBatch],
    storage: FileSystemCache,
    stored: pa.Schema,
    copied: list[str],
) -> Iterator[pa.RecordBatch]:
    """Read each Parquet ``file_uri``'s ``stored`` columns and append its input row's ``copied`` ones."""

    def build_batch(
        files: pa.RecordBatch, buffer: list[tuple[int, int, list]]
    ) -> pa.RecordBatch:
        file_indices, row_counts, chunks = zip(*buffer)
        take_indices = pa.array(np.repeat(file_indices, row_counts))
        columns = [
            *map(pa.concat_arrays, zip(*chunks)),
            *(files[c].take(take_indices) for c in copied),
        ]
        return pa.record_batch(columns, names=[*stored.names, *copied])

    column_types = {field.name.lower(): field.type for field in stored}
    for files in batches:
        buffer, num_rows, num_bytes = [], 0, 0
        for file_index, uri in enumerate(files["file_uri"].to_pylist()):
            filesystem, path = storage.locate(uri)
            with filesystem.open_input_file(path) as source:
                is_small = source.size() <= _READ_BYTES
                content = pa.BufferReader(source.read_buffer()) if is_small else source
                parquet_file = pq.ParquetFile(content, coerce_int96_timestamp_unit="us")
                projection = [
                    name
                    for name in parquet_file.schema_arrow.names
                    if name.lower() in column_types
                ]
                for batch in parquet_file.iter_batches(
                    _BATCH_ROWS, columns=projection, use_threads=False
                ):
                    buffer.append(
                        (
                            file_index,
                            len(batch),
                            _conform_to_schema(batch, column_types, uri),
                        )
                    )
                    num_rows, num_bytes = (
                        num_rows + len(batch),
                        num_bytes + batch.get_total_buffer_size(),
                    )
                    if num_rows >= _BATCH_ROWS or num_bytes >= _BATCH_BYTES:
                        yield build_batch(files, buffer)
                        buffer, num_rows, num_bytes = [], 0, 0
        if buffer:
            yield build_batch(files, buffer)


def _conform_to_schema(
    batch: pa.RecordBatch, column_types: Mapping[str, pa.DataType], uri: str
) -> list:
    """Cast columns like Spark's scan: missing ones are null, and casts to or from text are errors."""
    columns_by_name = dict(zip(map(str.lower, batch.schema.names), batch.columns))
    columns = []
    for name, data_type in column_types.items():
        values = (
            columns_by_name[name]
            if name in columns_by_name
            else pa.nulls(len(batch), data_type)
        )
        if values.type != data_type:
            if _is_string_or_binary(values.type) != _is_string_or_binary(data_type):
                raise TypeError(
                    f"{uri}: {name} should be {data_type}, not {values.type}"
                )
            values = values.cast(data_type)
        columns.append(values)
    return columns


def _is_string_or_binary(data_type: pa.DataType) -> bool:
    data_type = data_type.value_type if pa.types.is_dictionary(data_type) else data_type
    return data_type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def _list_directory(storage: FileSystemCache, folder: str) -> list[fs.FileInfo]:
    filesystem, path = storage.locate(folder)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def read_layouts(
    batches: Iterator[pa.RecordBatch], storage: FileSystemCache
) -> Iterator[pa.RecordBatch]:
    """Add each Parquet file's schema as a ``layout`` string, reading only the footer."""

    def read_schema_string(uri: str) -> str:
        filesystem, path = storage.locate(uri)
        return repr(
            [
                (field.name, field.type)
                for field in pq.read_schema(path, filesystem=filesystem)
            ]
        )

    for batch in batches:
        schemas = pa.array(
            map(read_schema_string, batch["file_uri"].to_pylist()), pa.string()
        )
        yield batch.append_column("layout", schemas)
