"""Shared storage access for Python code running inside tasks, which cannot use Spark's own file systems."""

import re
import uuid
from types import TracebackType

from pyarrow import fs


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a mounted path or a URI (``hdfs:``, ``s3a:``, ``gs:``, etc.) to an Arrow file system and a path in it."""
    if not re.match(r"(?!file:)\w+:/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


class Spill:
    """Named spill files in a temporary directory on shared storage, created on first write and deleted on exit."""

    def __init__(self, shared_dir: str) -> None:
        self._path = f"{shared_dir}/fleetmeter/spill-{uuid.uuid4().hex}"
        self._files = None

    def __enter__(self) -> "Spill":
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if self._files is not None:
            self._files.delete_dir(self._path)

    def write(self, name: str, data: bytes) -> None:
        """Write ``data`` under ``name``, overwriting any existing file."""
        if self._files is None:
            self._files, self._path = open_storage(self._path)
            self._files.create_dir(self._path)
        with self._files.open_output_stream(
            f"{self._path}/{name}", compression="zstd"
        ) as file:
            file.write(data)

    def read(self, name: str) -> bytes:
        """Return the bytes stored under ``name``."""
        with self._files.open_input_stream(
            f"{self._path}/{name}", compression="zstd"
        ) as file:
            return file.read()
