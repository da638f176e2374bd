"""Atomic, versioned output: each write goes to a new numbered folder and is committed with a marker file.

No data is overwritten or deleted, so a failed run leaves the previous output readable and active
readers never lose their files. Assumes a single writer per output.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from weekloom.sources.folders import Folder

FULL, APPEND, PATCH = "full", "append", "patch"

_COMPLETE_MARKER = "_COMPLETE"
# Points external tools to the latest full version's folder. The library itself relies only on the commit markers.
_LATEST = "_LATEST"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(\d{{8}})-({FULL}|{APPEND}|{PATCH})(?:-([\w.-]+))?", re.ASCII
)


class Version(NamedTuple):
    number: int
    kind: str
    label: str | None
    folder: Folder


class VersionLog:
    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)

    def _started(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self.root.names("[0-9]*"))
        )
        return [
            Version(int(match[1]), match[2], match[3], self.root / match[0])
            for match in matches
        ]

    def current(self) -> list[Version]:
        """Return the committed versions that make up the output: the latest full version and all later ones."""
        versions = []
        for version in reversed(self._started()):
            if version.folder.holds(_COMPLETE_MARKER):
                versions.insert(0, version)
                if version.kind == FULL:
                    break
        return versions

    def superseded(self) -> list[str]:
        """List the folders that new readers will not open, which a retention policy may delete."""
        current = self.current()
        older = [
            version
            for version in self._started()
            if current and version.number < current[-1].number
        ]
        return [version.folder.path for version in older if version not in current]

    def labelled(self, label: str) -> Version | None:
        """Return the committed version with this label, or None if there is none."""
        attempts = (version for version in self._started() if version.label == label)
        return next(
            (version for version in attempts if version.folder.holds(_COMPLETE_MARKER)),
            None,
        )

    def add(
        self, kind: str, write_fn: Callable[[Version], None], label: str | None = None
    ) -> None:
        """Write the next version with `write_fn` and commit it, unless this label is already committed."""
        if label is not None and self.labelled(label):
            return
        number = max((version.number for version in self._started()), default=0) + 1
        name = f"{number:08d}-{kind}" + ("" if label is None else f"-{label}")
        if not _VERSION_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-', not {label!r}"
            )
        version = Version(number, kind, label, self.root / name)
        write_fn(version)
        version.folder.mark(_COMPLETE_MARKER)
        if kind == FULL:
            self.root.put(_LATEST, f"{name}\n")
