"""Binary files on the shared store that tasks write and read themselves."""

from __future__ import annotations

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI such as file:///..., hdfs://... or s3://..."""
    return fs.FileSystem.from_uri(uri)
