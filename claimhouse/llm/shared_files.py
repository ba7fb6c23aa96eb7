"""Direct file access from tasks, on storage shared by all executors."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and a path on it."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
