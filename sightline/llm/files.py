"""Flat binary files in a folder that all executors reach, read through memory maps."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache
from typing import IO

import numpy as np
from pyarrow import fs


def write_array(folder: str, name: str, array: np.ndarray) -> str:
    """Write an array's bytes to a new file; returns its full path.

    Each call makes a file of its own, so a task that runs twice leaves two and
    only the one whose path is returned to the job counts.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(os.path.dirname(inner), recursive=True)
    with system.open_output_stream(inner, compression=None) as out:
        out.write(np.ascontiguousarray(array).data.cast("B") if array.size else b"")
    return path


@lru_cache(maxsize=4096)
def _local_copy(path: str) -> IO[bytes]:
    """A nameless local file with the bytes of a file on a remote store; it goes when the process drops it."""
    system, inner = fs.FileSystem.from_uri(path)
    local = tempfile.TemporaryFile()
    with system.open_input_stream(inner, compression=None) as source:
        while block := source.read(1 << 24):
            local.write(block)
    local.flush()
    return local


def map_array(path: str, dtype: type) -> np.ndarray:
    """The file's values as an array that the system reads in as they are used.

    They count toward the process's memory only as long as the array is held;
    mapping a file again is cheap. A file on a remote store is copied once.
    """
    system, inner = fs.FileSystem.from_uri(path)
    if system.get_file_info(inner).size == 0:
        return np.zeros(0, dtype=dtype)
    return np.memmap(inner if isinstance(system, fs.LocalFileSystem) else _local_copy(path), dtype=dtype, mode="r")


def read_array(path: str, dtype: type) -> np.ndarray:
    """The values of a file that is small enough to be held in memory."""
    system, inner = fs.FileSystem.from_uri(path)
    with system.open_input_stream(inner, compression=None) as source:
        return np.frombuffer(source.read(), dtype=dtype)
