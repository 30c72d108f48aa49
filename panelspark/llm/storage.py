"""Files that tasks write themselves in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI (file, hdfs, s3 or gs)."""
    if "://" not in root:
        root = root.removeprefix("file:")
    return fs.FileSystem.from_uri(root)


@contextmanager
def committed(store: fs.FileSystem, folder: str, name: Callable[[], str] | str) -> Iterator:
    """A stream to a file that gets its name only once it is complete.

    A task that fails or runs twice leaves no partial file under the final name.
    """
    store.create_dir(folder, recursive=True)
    temporary = f"{folder}/.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary) as out:
        yield out
    store.move(temporary, f"{folder}/{name() if callable(name) else name}")
