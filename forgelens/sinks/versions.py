"""Versioned output folders with atomic commits.

A job writes its files to new folders under ``data/``, then commits a small manifest referencing
them under ``versions/``. Readers use the latest manifest, so they never see partial output and a
failed job leaves the previous version intact. Each folder supports one writer at a time.

An application deletes the data folders it created once they are superseded and outside the
retention window. Folders left by other applications are only listed, never deleted.
"""

import json
from collections import defaultdict
from uuid import uuid4

from pyspark.sql import SparkSession

from forgelens.files import HadoopDirectory

RETENTION_SETTING = "spark.forgelens.retainedVersions"
DEFAULT_RETENTION = 16

# Output path -> data folder created by this process -> last version that needed the folder.
_owned_folders: dict[str, dict[str, int | None]] = defaultdict(dict)


class VersionedFolder(HadoopDirectory):
    """A folder that keeps ``retention`` old versions readable, or more if set in the session config."""

    def __init__(
        self, spark: SparkSession, path: str, retention: int = DEFAULT_RETENTION
    ):
        super().__init__(spark, path)
        self._retention = retention

    def current(self) -> tuple[int, dict]:
        """Return the current version number and manifest, or ``(0, {})`` for a new folder."""
        name = self.last("versions/*.json")
        if name is None:
            return 0, {}
        return int(name.removesuffix(".json")), json.loads(
            self.read_text(f"versions/{name}")
        )

    def publish(self, version: int, manifest: dict, copy_as: str | None = None) -> None:
        """Commit a manifest. Raises ``FileExistsError`` if another job committed this version.

        ``copy_as`` names a file that mirrors the latest manifest, for readers that can't list files.
        """
        manifest_json = json.dumps(manifest, indent=1)
        self.create_text(f"versions/{version:010d}.json", manifest_json)
        if copy_as:
            self.replace_text(copy_as, manifest_json)
        self._free_own_folders(version, manifest_json)

    def unused_folders(self) -> list[str]:
        """List the data folders of earlier versions and interrupted runs, for manual cleanup.

        Only call this while no job is writing to the folder.
        """
        manifest_json = json.dumps(self.current()[1])
        return [
            self / f"data/{name}"
            for name in self.sizes("data/*")
            if name not in manifest_json
        ]

    def new_data_folder(self, label: str) -> str:
        """Return a unique relative path for data files that a manifest will reference."""
        name = uuid4().hex
        _owned_folders[self.path][name] = None
        return f"data/{name}/{label}"

    def _free_own_folders(self, version: int, manifest_json: str) -> None:
        retention = max(
            self._retention, int(self.spark.conf.get(RETENTION_SETTING, "0"))
        )
        owned = _owned_folders[self.path]
        for name, last_used_version in list(owned.items()):
            if last_used_version is None or name in manifest_json:
                owned[name] = version
            elif version - last_used_version > retention:
                self._system.delete(self._locate(f"data/{name}"), True)
                del owned[name]
