"""Binary files that executors write and read in a shared folder."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs


def plain_uri(path: str) -> str:
    """A path as Spark writes it, in the form that pyarrow opens: ``s3a://`` as ``s3://``, ``file:/a`` as ``/a``."""
    scheme, colon, rest = path.partition(":")
    if scheme in ("s3a", "s3n") and colon:
        return f"s3:{rest}"
    if scheme == "dbfs" and colon:
        # The folder under which this store is mounted on every machine of a cluster that has it.
        return "/dbfs/" + rest.lstrip("/")
    return rest if path.startswith("file:/") and not path.startswith("file://") else path


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path on it."""
    return fs.FileSystem.from_uri(plain_uri(path))


def new_file(folder: str, ending: str) -> str:
    """A path in ``folder`` that no other task or attempt uses; creates the folder."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return posixpath.join(folder, f"{uuid.uuid4().hex}{ending}")
