"""Binary files in a shared folder, written and read by tasks.

A task writes under a passing name and renames at the end, so that a task that is run
again after a lost executor replaces its file with the same content and readers never
see half a file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@contextmanager
def written(path: str) -> Iterator[pa.NativeFile]:
    """A new file that appears at ``path`` once the block ends well."""
    system, name = _located(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    passing = f"{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(passing, compression=None) as out:
        yield out
    system.move(passing, name)


def stream(path: str) -> pa.NativeFile:
    """The file's bytes from the first to the last."""
    system, name = _located(path)
    return system.open_input_stream(name, compression=None)


def random_access(path: str) -> pa.NativeFile:
    system, name = _located(path)
    return system.open_input_file(name)
