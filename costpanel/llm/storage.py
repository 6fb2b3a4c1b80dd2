"""Opening files in shared storage from tasks, by the same URIs that Spark uses."""

from __future__ import annotations

import re

from pyarrow import fs


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"^[a-zA-Z][\w+.-]*:", uri):
        # Hadoop prints file:/x where the URI standard wants file:///x
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return fs.LocalFileSystem(), uri


def create(uri: str):
    """A new file for writing bytes, its folders made as needed."""
    store, path = _resolve(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path)


def open_stream(uri: str):
    """A file for reading from its start."""
    store, path = _resolve(uri)
    return store.open_input_stream(path)


def open_random(uri: str):
    """A file for reading at any position."""
    store, path = _resolve(uri)
    return store.open_input_file(path)
