"""Version manifests that list the data directories of a table."""

import json
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from wardlake.sources.location import Location


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `folders` maps each partition label to its data directories."""

    number: int = 0
    partition_by: str | None = None
    schema: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def folders_of(self, partitions: Collection[str] | None = None) -> set[str]:
        """Return the data directories of `partitions`, or of all partitions by default."""
        labels = self.folders if partitions is None else partitions
        return {
            data_dir for label in labels for data_dir in self.folders.get(label, ())
        }


class VersionLog:
    """A table's commit log. Versions are numbered consecutively from 1; version 0 is empty."""

    def __init__(self, location: Location):
        self.location = location
        self._last_seen = TableVersion()

    def latest(self) -> TableVersion:
        """Return the latest committed version, using binary search to avoid a directory listing."""

        def is_missing(version_number: int) -> bool:
            return not self._file(version_number).exists()

        cached_version, step = self._last_seen.number, 1
        while not is_missing(cached_version + step):
            step *= 2
        if num_newer := bisect_left(
            range(cached_version + 1, cached_version + step), True, key=is_missing
        ):
            self._last_seen = TableVersion(
                **json.loads(self._file(cached_version + num_newer).read_text())
            )
        return self._last_seen

    def commit(self, version: TableVersion) -> None:
        """Commit a version. Raises `FileExistsError` if another writer has used its number."""
        self._file(version.number).create_text(json.dumps(asdict(version)))
        self._last_seen = version

    def _file(self, version_number: int) -> Location:
        return self.location / f"versions/{version_number:010d}.json"
