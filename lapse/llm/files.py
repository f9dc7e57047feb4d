"""Files that tasks write into a shared folder and read back."""

from __future__ import annotations

import uuid

from pyarrow import fs


def put_file(folder: str, name: str, data: bytes) -> str:
    """Write a file into a shared folder; a task that is tried again leaves no half-written file."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        out.write(data)
    store.move(part, f"{root}/{name}")
    return f"{folder}/{name}"


def get_file(path: str) -> bytes:
    """The whole content of a file."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name, compression=None) as source:
        return source.read()


def get_range(path: str, start: int, size: int) -> bytes:
    """Some bytes of a file; a negative start counts from its end."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as source:
        source.seek(start if start >= 0 else source.size() + start)
        return source.read(size)
