"""Files that tasks write and read themselves, in any storage that pyarrow knows."""

from __future__ import annotations

from pyarrow import fs


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the folder's path there."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
