"""Plain files under the shared folder, written and read inside tasks."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it.

    ``file:`` and bare paths are a mounted file system; any other scheme is
    left to Arrow (``s3``, ``gs``, ``abfs``, ``hdfs``).
    """
    scheme = urlparse(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(urlparse(uri).path) if scheme else uri
    return fs.FileSystem.from_uri(uri)
