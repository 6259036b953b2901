"""Storage for immutable, numbered versions of a small JSON document."""

from __future__ import annotations

import json
import re

from tallyhouse.sources.storage import Location


class VersionStore:
    """Stores document versions in a shared folder, numbered from 1."""

    def __init__(self, folder: Location):
        self._folder = folder

    def latest(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        matches = (
            re.fullmatch(r"(\d+)\.json", name) for name in self._folder.children()
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def read(self, version: int) -> dict:
        return json.loads(self._file(version).read_text())

    def write(self, version: int, content: dict) -> None:
        """Write a new version atomically. Raises if another writer has already created it."""
        self._file(version).create_text(json.dumps(content, separators=(",", ":")))

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:06}.json"
