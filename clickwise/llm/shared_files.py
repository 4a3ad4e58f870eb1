"""Files that tasks write for each other, on storage that every executor reaches."""

from __future__ import annotations

import os
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


# Hadoop's names for object stores, and the names under which Arrow knows the same stores.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(folder: str) -> str:
    """A folder's URI as Arrow wants it, from the URI that Spark uses; paths stay as they are."""
    scheme, mark, rest = folder.partition("://")
    return ARROW_SCHEMES.get(scheme, scheme) + mark + rest if mark else folder


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the folder's path in it."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(folder)
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(arrow_uri(folder))


@contextmanager
def writing(folder: str, name: str):
    """A new file in the folder, open for writing bytes."""
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield out


def mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file's content as an array: memory-mapped where the storage is mounted, else read."""
    system, path = file_system(folder)
    if isinstance(system, fs.LocalFileSystem):
        buffer = pa.memory_map(f"{path}/{name}").read_buffer()
    else:
        with system.open_input_file(f"{path}/{name}") as content:
            buffer = content.read_buffer()
    return np.frombuffer(buffer, kind)


def reader(folder: str, name: str) -> pa.NativeFile:
    """The file, open for reads at any position."""
    system, path = file_system(folder)
    return system.open_input_file(f"{path}/{name}")
