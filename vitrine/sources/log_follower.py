"""A Spark data source that tails text logs and handles log rotation.

Spark's built-in file source reads each file once and misses later appends. This source uses the size of
every log as its stream offset, so the checkpoint records how far each one has been read.
A line belongs to the byte range that contains its newline. A partial line is therefore deferred to
a later batch, and a large log can be split at any byte and read by parallel tasks.

Logs are identified by inode, where available, and by a checksum of the first and last bytes read, rather than
by name. A log rotated by rename or copy, to a name like ``shop.log.1`` or ``shop.log-0522``, is read to the end
under its new name, and its replacement is read from the start. Compress or delete a log only once it is fully read.
"""

import os
import posixpath
import time
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from vitrine.schema import LOG_LINE_SCHEMA
from vitrine.session import register_pickle_by_value

RANGE_BYTES = 32 * 2**20
LOOKBACK_BYTES = 64 * 2**10
CHECKSUM_BYTES = 2**10
COMPRESSED_EXTENSIONS = (".bz2", ".gz", ".xz", ".zip", ".zst")

register_pickle_by_value(__name__)


class LogSnapshot(NamedTuple):
    """Point-in-time metadata for a log file."""

    name: str
    inode: int | None
    size: int
    checksum: int


@dataclass
class ByteRange(InputPartition):
    """An input partition covering the log lines whose newline falls in ``[start, end)``."""

    log: LogSnapshot
    start: int
    end: int
    seen_at_micros: int


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the start offset of the line containing the byte at ``offset``."""
    while offset > 0:
        chunk_start = max(offset - LOOKBACK_BYTES, 0)
        newline_index = file.read_at(offset - chunk_start, chunk_start).rfind(b"\n")
        if newline_index >= 0:
            return chunk_start + newline_index + 1
        offset = chunk_start
    return 0


def _checksum_head_and_tail(file: pa.NativeFile, size: int) -> int:
    sample_size = min(size, CHECKSUM_BYTES)
    return zlib.crc32(
        file.read_at(sample_size, 0) + file.read_at(sample_size, size - sample_size)
    )


def _matches_snapshot(file: pa.NativeFile, log: LogSnapshot) -> bool:
    return (
        file.size() >= log.size
        and _checksum_head_and_tail(file, log.size) == log.checksum
    )


class _BaseLogReader:
    """File listing and reading logic shared by the batch and stream readers."""

    def __init__(self, options: Mapping[str, str]):
        path = options["path"]
        self._files, self._folder = fs.FileSystem.from_uri(
            path if ":/" in path else os.path.abspath(path)
        )
        self._patterns = [
            options.get("pattern", "*") + suffix for suffix in ("", "[-._]*")
        ]
        self._range_bytes = int(options.get("rangeBytes", RANGE_BYTES))
        self._now_micros = options.get("nowMicros")

    def position(self) -> dict:
        """Snapshot all logs as a stream offset. It includes the time so that a replayed batch keeps its arrival day."""
        for retries_left in (2, 1, 0):
            try:
                logs = [self._look_at(name) for name in self._names()]
                return {
                    "logs": logs,
                    "seen_at_micros": int(self._now_micros or time.time_ns() // 1000),
                }
            except FileNotFoundError:  # A log was rotated between listing and opening.
                if not retries_left:
                    raise

    def ranges(self, start: dict, end: dict) -> list[ByteRange]:
        start_logs, end_logs = (
            [LogSnapshot(*log) for log in offset["logs"]] for offset in (start, end)
        )
        bytes_read = self._bytes_read(start_logs, end_logs)
        return [
            ByteRange(
                log,
                range_start,
                min(range_start + self._range_bytes, log.size),
                end["seen_at_micros"],
            )
            for log in end_logs
            for range_start in range(
                bytes_read.get(log, 0), log.size, self._range_bytes
            )
        ]

    def read(self, partition: ByteRange | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with self._open(partition.log) as file:
            start = _find_line_start(file, partition.start)
            *lines, _partial_line = file.read_at(partition.end - start, start).split(
                b"\n"
            )
        lengths = np.array([len(line) + 1 for line in lines], dtype=np.int64)
        yield pa.record_batch(
            {
                "log_file": pa.repeat(partition.log.name, len(lines)),
                "byte_offset": start + lengths.cumsum() - lengths,
                "received_at": pa.repeat(
                    pa.scalar(partition.seen_at_micros, pa.timestamp("us", "UTC")),
                    len(lines),
                ),
                "line": pa.array(
                    [line.decode(errors="replace") for line in lines], pa.string()
                ),
            }
        )

    def _bytes_read(
        self, start_logs: list[LogSnapshot], end_logs: list[LogSnapshot]
    ) -> dict[LogSnapshot, int]:
        """Map logs in ``end_logs`` to the bytes already read. Each of ``start_logs`` matches at most one log."""
        bytes_read = {log: log.size for log in set(start_logs).intersection(end_logs)}
        for previous in sorted(
            set(start_logs).difference(end_logs), key=lambda log: (-log.size, log.name)
        ):
            candidates = [
                log
                for log in end_logs
                if log not in bytes_read and log.size >= previous.size
            ]
            same_file = [
                log
                for log in candidates
                if log.inode == previous.inode
                and (log.inode or log.name == previous.name)
            ]
            siblings = [
                log
                for log in candidates
                if log.name != previous.name
                and _have_same_parent(log.name, previous.name)
            ]
            for log in (*same_file, *siblings) if previous.size else ():
                with self._open(log) as file:
                    if _matches_snapshot(file, previous):
                        bytes_read[log] = previous.size
                        break
        return bytes_read

    def _names(self) -> list[str]:
        entries = self._files.get_file_info(
            fs.FileSelector(self._folder, recursive=True)
        )
        uncompressed = (
            entry
            for entry in entries
            if entry.is_file and not entry.path.endswith(COMPRESSED_EXTENSIONS)
        )
        logs = (
            entry
            for entry in uncompressed
            if any(fnmatchcase(entry.base_name, pattern) for pattern in self._patterns)
        )
        return sorted(
            entry.path.removeprefix(self._folder).lstrip("/") for entry in logs
        )

    def _look_at(self, name: str) -> LogSnapshot:
        with self._files.open_input_file(f"{self._folder}/{name}") as file:
            size = file.size()
            return LogSnapshot(
                name, self._inode(name), size, _checksum_head_and_tail(file, size)
            )

    def _inode(self, name: str) -> int | None:
        return (
            os.stat(f"{self._folder}/{name}").st_ino
            if isinstance(self._files, fs.LocalFileSystem)
            else None
        )

    def _open(self, log: LogSnapshot) -> pa.NativeFile:
        """Open the file matching ``log``, which may have been rotated since the snapshot was taken."""

        def iter_candidates() -> Iterator[tuple[str, bool]]:
            yield log.name, False
            siblings = [
                name for name in self._names() if _have_same_parent(name, log.name)
            ]
            yield from (
                (name, allow_copy) for allow_copy in (False, True) for name in siblings
            )

        for name, allow_copy in iter_candidates():
            with suppress(FileNotFoundError):
                file = self._files.open_input_file(f"{self._folder}/{name}")
                if (allow_copy or self._inode(name) == log.inode) and _matches_snapshot(
                    file, log
                ):
                    return file
                file.close()
        raise OSError(f"log {log.name} was removed or cut short before it was read")


def _have_same_parent(path: str, other_path: str) -> bool:
    return posixpath.dirname(path) == posixpath.dirname(other_path)


class _BatchReader(_BaseLogReader, DataSourceReader):
    def partitions(self) -> list[ByteRange]:
        return self.ranges({"logs": []}, self.position())


class _StreamReader(_BaseLogReader, DataSourceStreamReader):
    _latest: dict | None = None

    def initialOffset(self) -> dict:
        return {"logs": []}

    def latestOffset(self) -> dict:
        current_offset = self.position()
        if self._latest is None or current_offset["logs"] != self._latest["logs"]:
            self._latest = current_offset
        return self._latest

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        return self.ranges(start, end)


class LogTailDataSource(DataSource):
    """Tails the logs under ``path``. Options: file name ``pattern``, ``rangeBytes`` per task, fixed ``nowMicros``."""

    @classmethod
    def name(cls) -> str:
        return "followed_logs"

    def schema(self) -> str:
        return LOG_LINE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)
