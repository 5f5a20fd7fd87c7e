"""Multi-member gzip files that tasks write, and read by byte range, on any Arrow filesystem."""

import gzip
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_GZIP_WBITS = 31


class GzipMemberWriter:
    """Appends independently readable gzip members that together form a valid gzip file."""

    def __init__(self, name: str, stream: pa.NativeFile, level: int):
        self.name = name
        self.size = 0
        self._stream = stream
        self._level = level

    def add(self, content: bytes) -> tuple[int, int]:
        """Write one member and return its offset and length."""
        member = gzip.compress(content, self._level, mtime=0)
        self._stream.write(member)
        self.size += len(member)
        return self.size - len(member), len(member)


@contextmanager
def new_member_file(folder: str, suffix: str, level: int) -> Iterator[GzipMemberWriter]:
    """Open a uniquely named file so that a task retry never overwrites an earlier attempt."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = uuid.uuid4().hex + suffix
    with filesystem.open_output_stream(
        f"{path}/{name}", None, buffer_size=1 << 20
    ) as stream:
        yield GzipMemberWriter(name, stream, level)


class MemberReader:
    """Reads gzip members by byte range from one folder, keeping the most recent file open."""

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._name, self._file = None, None

    def __enter__(self) -> "MemberReader":
        return self

    def __exit__(self, *_: object) -> None:
        if self._file is not None:
            self._file.close()

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.__exit__()
            self._name, self._file = name, self._system.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path."""
    return fs.FileSystem.from_uri(quote(folder, safe=":/@").replace("s3a://", "s3://"))
