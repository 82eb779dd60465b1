"""Commit log that tracks the active data directories under a root directory."""

import json

from pyspark.sql import SparkSession

from watchpost.sources.files import FileSystem


class CommitLog:
    """Versioned JSON files in ``<root>/commits``. The latest holds the current ``state``.

    Creating a commit file atomically makes new data visible. If two writers start from the same
    ``version``, the second commit fails.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._files = FileSystem(spark, root)
        self._folder = f"{root}/commits"
        self.version, _ = self._search()
        self.state = {}
        if self.version:
            self.state = json.loads(self._files.read_text(self._path(self.version)))

    def commit(self, state: dict) -> None:
        self._files.create_text(self._path(self.version + 1), json.dumps(state))
        self.version, self.state = self.version + 1, state

    def superseded(self) -> list[str]:
        """Return the commit files not needed to find the current or any later version."""
        latest_version, visited = self._search()
        paths = {
            f"{self._folder}/{name}" for name in self._files.list_names(self._folder)
        }
        return sorted(
            path for path in paths - visited if path < self._path(latest_version)
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"

    def _search(self) -> tuple[int, set[str]]:
        """Return the latest version and the commit paths visited while searching for it.

        Uses exponential search followed by binary search to avoid listing the directory.
        """
        versions = [0]
        while self._files.exists(self._path(doubled := max(2 * versions[-1], 1))):
            versions.append(doubled)
        for bit in reversed(range(versions[-1].bit_length() - 1)):
            if self._files.exists(self._path(candidate := versions[-1] | 1 << bit)):
                versions.append(candidate)
        return versions[-1], set(map(self._path, versions))
