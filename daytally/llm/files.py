"""Plain files in the cluster's shared storage, for formats Spark has no writer for.

Paths are what Spark uses (a local path or a URI such as ``hdfs://`` or ``s3://``).
A task writes under a name of its own, so a repeated attempt never touches the file
of another; only files listed in a table that Spark committed count as written.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def create(path: str):
    """A writable stream; missing parent folders are made."""
    store, name = _locate(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)  # else chosen by the ending


def open_seekable(path: str):
    store, name = _locate(path)
    return store.open_input_file(name)


def own_name(folder: str, kind: str, part: int, ending: str) -> str:
    """A new file name for this attempt at partition ``part``."""
    return f"{folder.rstrip('/')}/{kind}-{part:06d}-{uuid.uuid4().hex[:12]}{ending}"
