"""Binary files in the shared folder, written and read by tasks on any machine.

Paths are URIs; Arrow's file systems open them, so a folder may lie on a shared
disk or in an object store. A writer's file name is new for each attempt, and only
the rows of attempts that succeeded name their files, so a lost executor or a
second attempt leaves no file that a reader would take.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file in ``folder``; returns its name and the open file."""
    system, path = _at(folder)
    system.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + suffix
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def read_range(folder: str, name: str, offset: int, length: int) -> bytes:
    """``length`` bytes of a file from ``offset`` on."""
    system, path = _at(folder)
    with system.open_input_file(f"{path}/{name}") as file:
        return file.read_at(length, offset)


def file_size(folder: str, name: str) -> int:
    """Bytes in a file."""
    system, path = _at(folder)
    return system.get_file_info(f"{path}/{name}").size
