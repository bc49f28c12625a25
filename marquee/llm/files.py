"""Binary files that tasks write to and read from the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file, local or remote."""
    return fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


@contextmanager
def new_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write ``name`` below ``folder`` so that it appears whole or not at all: an
    attempt that dies leaves only its own temporary file, and a repeated attempt
    replaces the file by the same content."""
    system, root = opened(folder)
    system.create_dir(root, recursive=True)
    draft = f"{root}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        yield out
    system.move(draft, f"{root}/{name}")


@contextmanager
def existing_file(folder: str, name: str) -> Iterator[BinaryIO]:
    system, root = opened(folder)
    with system.open_input_stream(f"{root}/{name}") as file:
        yield file
