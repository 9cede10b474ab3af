"""Access to shared storage from Python workers on executors, where Spark's own readers are unavailable.

File names on a mounted disk may contain arbitrary bytes, so functions that handle user files take locations as bytes.
"""

import os
import posixpath
import re
import stat
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs


class FileStatus(NamedTuple):
    """File metadata reported by the file system.

    `edition` changes when the file is written, touched or replaced, but on a mounted disk not when it is
    renamed. `version` changes on any modification, including a rename.
    """

    size: int
    modified_ms: int
    edition: bytes
    version: bytes


def get_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and the path within it for a Hadoop-style location (not percent-encoded)."""
    if path := get_mounted_path(location.encode()):
        return pyarrow.fs.LocalFileSystem(), path.decode()
    base_uri, path = re.fullmatch(
        "(?s)([^/]*(?://[^/]*)?)(.*)", re.sub("^s3[an]:", "s3:", location)
    ).groups()
    fs, root = pyarrow.fs.FileSystem.from_uri(f"{base_uri}/")
    return fs, root.rstrip("/") + path


def get_mounted_path(location: bytes) -> bytes | None:
    """Return the OS path for a location on a mounted disk, or None for any other location."""
    match = re.fullmatch(b"(?s)(?:file:/*)?(/.*)", location)
    return match and match[1]


def resolve_location(location: bytes) -> bytes:
    """Resolve symlinks and `.` and `..` segments on a mounted disk. Other locations are returned unchanged."""
    path = get_mounted_path(location)
    return b"file:" + os.path.realpath(path) if path else location


def get_file_type(location: bytes) -> pyarrow.fs.FileType:
    """Return whether a location is a `Directory`, is `NotFound`, or is another file type."""
    types = pyarrow.fs.FileType
    if path := get_mounted_path(location):
        return (
            types.Directory
            if os.path.isdir(path)
            else types.File if os.path.lexists(path) else types.NotFound
        )
    fs, fs_path = get_file_system(location.decode())
    return fs.get_file_info(fs_path).type


def list_entries(directory: bytes) -> Iterator[tuple[bytes, bool]]:
    """Yield the name of each file, symlink and subdirectory, and whether it resolves to a directory."""
    if path := get_mounted_path(directory):
        with os.scandir(path) as entries:
            for entry in entries:
                if entry.is_symlink():
                    yield entry.name, os.path.isdir(entry.path)
                elif entry.is_dir() or entry.is_file():
                    yield entry.name, entry.is_dir()
    else:
        fs, fs_path = get_file_system(directory.decode())
        for info in fs.get_file_info(pyarrow.fs.FileSelector(fs_path)):
            yield posixpath.basename(info.path).encode(), not info.is_file


def get_file_status(location: bytes) -> FileStatus:
    """Return the status of a regular file. Raise `OSError` for anything else."""
    if path := get_mounted_path(location):
        stat_result = os.stat(path)
        is_file = stat.S_ISREG(stat_result.st_mode)
        size = stat_result.st_size
        modified_ns = stat_result.st_mtime_ns
        identity = stat_result.st_ino
        changed_ns = stat_result.st_ctime_ns
    else:
        fs, fs_path = get_file_system(location.decode())
        info = fs.get_file_info(fs_path)
        is_file = info.is_file
        size = info.size
        modified_ns = info.mtime_ns or 0
        identity, changed_ns = location, modified_ns
    if not is_file:
        raise OSError("No such file, or not a regular one")
    edition = repr((identity, size, modified_ns)).encode()
    return FileStatus(
        size,
        modified_ns // 1_000_000,
        edition,
        b"%b %d %b" % (edition, changed_ns, resolve_location(location)),
    )


def open_file(location: bytes) -> pa.NativeFile:
    """Open a file for random-access reading."""
    if path := get_mounted_path(location):
        return pa.OSFile(path)
    fs, fs_path = get_file_system(location.decode())
    return fs.open_input_file(fs_path)
