"""Binary files that tasks write to and read from a store that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def create_file(folder: str, suffix: str) -> tuple[NativeFile, str]:
    """A new file below ``folder`` (a path or URI) and its path; a repeated task never meets an earlier try's file."""
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    # Bytes are written and read as they are, whatever the name ends in.
    return store.open_output_stream(f"{path}/{name}", compression=None), f"{folder.rstrip('/')}/{name}"


def open_stream(uri: str) -> NativeFile:
    store, path = FileSystem.from_uri(uri)
    return store.open_input_stream(path, compression=None)


def open_random(uri: str) -> NativeFile:
    store, path = FileSystem.from_uri(uri)
    return store.open_input_file(path)
