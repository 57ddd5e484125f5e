"""Write files directly from tasks, for formats that have no Spark writer."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `uri` on success.

    A failed task leaves no partial output visible to readers, and its retry uses the same `uri`.
    """
    file_system, path = FileSystem.from_uri(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)
