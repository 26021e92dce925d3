"""A file format for named arrays, written by executors and read through memory mapping.

A file contains the magic bytes `SMELTARR`, the JSON header length as an 8-byte little-endian
integer, the header, and the arrays. The header lists each array's name, NumPy dtype and length.
The header and arrays are each padded to a multiple of eight bytes.

Paths are opened with PyArrow, so they must be on a mounted file system, HDFS, S3 or GCS.
"""

import json
import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

_MAGIC = b"SMELTARR"

Arrays = Mapping[str, np.ndarray]


def write_arrays(folder: str, prefix: str, arrays: Arrays) -> str:
    """Write the arrays to a new file in an existing folder and return the filename.

    Each call generates a unique filename, so a retried task never overwrites a file. Only the
    file reported by the successful attempt is ever read.
    """
    filename = f"{prefix}-{uuid.uuid4().hex}.bin"
    header = json.dumps(
        [[key, array.dtype.str, len(array)] for key, array in arrays.items()]
    )
    header_parts = [_MAGIC, len(header).to_bytes(8, "little"), header.encode()]
    filesystem, path = _resolve_filesystem(f"{folder}/{filename}")
    with filesystem.open_output_stream(path) as file:
        for part in (*header_parts, *(array.tobytes() for array in arrays.values())):
            file.write(part)
            file.write(bytes(-len(part) % 8))
    return filename


def mmap_arrays(location: str) -> Arrays:
    """Return a file's arrays as memory-mapped views. Remote files are read into memory instead."""
    filesystem, path = _resolve_filesystem(location)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with open_file(path) as file:
        contents = file.read_buffer()
    if contents[:8].to_pybytes() != _MAGIC:
        raise ValueError(f"{location} is not an array file")
    end = 16 + int.from_bytes(contents[8:16].to_pybytes(), "little")
    arrays = {}
    for key, dtype, length in json.loads(contents[16:end].to_pybytes()):
        start = end + -end % 8
        arrays[key] = np.frombuffer(contents, dtype, length, start)
        end = start + arrays[key].nbytes
    return arrays


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
