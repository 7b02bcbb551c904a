"""A streaming source for text files of any name below a landing folder.

Spark's own file source skips files whose names begin with an underscore. This one
takes every file, once. Its offset is the newest change time it has seen and, since
files can appear late or share a time, the names of those that changed shortly before.
It stays small however many files there have been. A folder that ``pyarrow.fs`` opens is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

LATE_SECONDS = 3600     # a file may appear so long after its change time, if newer ones came meanwhile
FILES_PER_TASK = 64


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class LandingReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.folder = re.sub("^(file:)?/+", "file:///", options["path"])
        self.suffix = options.get("suffix", "").lower()
        self.late = int(float(options.get("lateseconds", LATE_SECONDS)) * 1e9)

    def _listed(self) -> dict[str, int]:
        """Change time, in nanoseconds, of every file that isn't empty and has the right ending."""
        from pyarrow import fs

        store, place = fs.FileSystem.from_uri(self.folder)
        found = store.get_file_info(fs.FileSelector(place, recursive=True, allow_not_found=True))
        return {f.path: f.mtime_ns or 0 for f in found
                if f.type == fs.FileType.File and f.size and f.path.lower().endswith(self.suffix)}

    def initialOffset(self) -> dict:
        return {"time": 0, "recent": []}

    def latestOffset(self) -> dict:
        files = self._listed()
        newest = max(files.values(), default=0)
        return {"time": newest, "recent": sorted(p for p, t in files.items() if t > newest - self.late)}

    def partitions(self, start: dict, end: dict) -> list[Files]:
        known, new = set(start["recent"]), set(end["recent"])
        paths = sorted(p for p, t in self._listed().items()
                       if t > start["time"] - self.late and p not in known and (p in new or t <= end["time"] - self.late))
        return [Files(paths[k:k + FILES_PER_TASK]) for k in range(0, len(paths), FILES_PER_TASK)]

    def read(self, partition: Files) -> Iterator[tuple[str, str]]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(self.folder)
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as file:
                yield path, file.read().decode("utf-8", "replace")


class LandingFiles(DataSource):
    """Format ``landing-files``: (path, value) for each file that isn't empty.

    Options: ``path``, ``suffix`` (the ending of names, in either case) and ``lateSeconds``.
    """

    @classmethod
    def name(cls) -> str:
        return "landing-files"

    def schema(self) -> str:
        return "path string, value string"

    def streamReader(self, schema) -> LandingReader:
        return LandingReader({k.lower(): v for k, v in self.options.items()})


def landing_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Every file below ``folder`` whose name ends in ``suffix``, as a stream of (path, value)."""
    spark.dataSource.register(LandingFiles)
    return spark.readStream.format(LandingFiles.name()).options(path=folder, suffix=suffix).load()
