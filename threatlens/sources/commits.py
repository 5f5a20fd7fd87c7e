"""Commit log that tracks a table's data directories. Lookups never list the log directory."""

import json
import re
from os.path import commonprefix
from typing import NamedTuple

from threatlens.sources.files import FileSystem


class Part(NamedTuple):
    """A data directory and the maximum value (``highest``) of its tracked column."""

    path: str
    highest: int | str | None = None


class Commit(NamedTuple):
    """Table snapshot after a write of ``n_rows`` input rows to the ``added`` parts."""

    number: int = 0
    parts: tuple[Part, ...] = ()
    schema: str | None = None
    key: tuple[str, ...] = ()
    last_id: int | None = None
    tag: str = ""
    added: tuple[Part, ...] = ()
    n_rows: int = 0


class CommitLog:
    """A log of small, immutable JSON files in ``log_dir``, numbered consecutively from 1.

    Each entry is a delta against a base commit, whose version is the entry's with the lowest set
    bit cleared. This keeps appends small, and any snapshot can be rebuilt from O(log n) entries.
    """

    def __init__(self, filesystem: FileSystem, log_dir: str, initial: Commit):
        self._files = filesystem
        self._folder = log_dir
        self._initial = self._latest = initial

    def latest(self) -> Commit:
        """Find the latest commit by exponential search from the last known version."""
        version, step = self._latest.number, 1
        while step:
            if self._files.exists(self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._latest = self.at(version)
        return self._latest

    def at(self, version: int) -> Commit:
        if version in (0, self._latest.number):
            return self._latest if version else self._initial
        fields = json.loads(self._files.read_text(self._path(version)))
        delta_parts, added_parts = (
            tuple(Part(p[0], p[-1]) for p in fields[name])
            for name in ("parts", "added")
        )
        n_shared = fields.get("n_shared")
        shared_parts = (
            self.at(version & version - 1).parts[:n_shared] if n_shared else ()
        )
        fields |= {
            "parts": shared_parts + delta_parts,
            "added": added_parts,
            "key": tuple(fields["key"]),
        }
        return Commit(*(fields[name] for name in Commit._fields))

    def tagged(self, tag: str | None) -> Commit | None:
        """Find the commit with ``tag``, if any, using the version marker left by each attempt."""
        if not tag:
            return None
        if not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(
                f"A tag may hold only letters, digits, '_' and '-', not {tag!r}."
            )
        markers = self._files.glob(f"{self._folder}/tags/{tag}/*")
        versions = [int(marker.rpartition("/")[2]) for marker in markers]
        candidates = (
            self.at(version) for version in versions if version <= self.latest().number
        )
        return next((commit for commit in candidates if commit.tag == tag), None)

    def add(self, commit: Commit) -> None:
        if commit.tag:
            self._files.make_folder(f"{self._folder}/tags/{commit.tag}/{commit.number}")
        base_commit = self.at(commit.number & commit.number - 1)
        n_shared = len(commonprefix([base_commit.parts, commit.parts]))
        fields = {
            **commit._asdict(),
            "n_shared": n_shared,
            "parts": commit.parts[n_shared:],
        }
        self._files.create_text(self._path(commit.number), json.dumps(fields))
        self._latest = commit

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"
