"""A Spark data source for folders of Level 5 MAT recordings.

``spark.dataSource.register(RecordingFolder)`` makes the format ``recordings``
known. It serves batches and streams with the same rows::

    spark.read.format("recordings").load("hdfs://store/recordings")
    spark.readStream.format("recordings").option("channel", "FE_time").load(folder)

Every file is a partition of its own, so a task never holds more than one.
Options: ``channel``, the text that names the wanted variable (``DE_time``),
and ``suffix`` of the files to read (``.mat``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from sparkprep.sources.files import SAMPLE_ROWS, decoded_file


@dataclass
class RecordingFile(InputPartition):
    path: str


class _Folder:
    """The files of a folder, and the rows of each."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.channel = options.get("channel", "DE_time")
        self.suffix = options.get("suffix", ".mat")

    def _store(self):
        from pyarrow import fs
        if "://" in self.folder or self.folder.startswith("file:"):
            return fs.FileSystem.from_uri(self.folder)
        return fs.LocalFileSystem(), self.folder

    def files(self) -> list[tuple[int, str]]:
        """(time of the last change in ns, path) of each file, oldest first."""
        from pyarrow import fs
        store, folder = self._store()
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        return sorted((f.mtime_ns or 0, f.path) for f in found if f.type == fs.FileType.File and f.path.endswith(self.suffix))

    def read(self, partition: RecordingFile | None) -> Iterator:
        if partition is None:  # a folder without files
            return
        store, _ = self._store()
        with store.open_input_stream(partition.path) as file:
            content = file.read()
        yield from decoded_file(partition.path, content, self.channel)


class _BatchReader(_Folder, DataSourceReader):
    def partitions(self) -> list[RecordingFile]:
        return [RecordingFile(path) for _, path in self.files()]


class _StreamReader(_Folder, DataSourceStreamReader):
    """New files in order of their last change. The offset names the last file read.

    A file must appear whole, as by renaming it into the folder, and not with a
    time of change before that of a file already read.
    """

    def initialOffset(self) -> dict:
        return {"changed": -1, "path": ""}

    def latestOffset(self) -> dict:
        changed, path = max(self.files(), default=(-1, ""))
        return {"changed": changed, "path": path}

    def partitions(self, start: dict, end: dict) -> list[RecordingFile]:
        after, until = ((o["changed"], o["path"]) for o in (start, end))
        return [RecordingFile(path) for changed, path in self.files() if after < (changed, path) <= until]

    def commit(self, end: dict) -> None:
        """Nothing to release: files stay in the folder."""


class RecordingFolder(DataSource):
    @classmethod
    def name(cls) -> str:
        return "recordings"

    def schema(self) -> str:
        return SAMPLE_ROWS

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)
