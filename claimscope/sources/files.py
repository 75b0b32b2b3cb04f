"""Single files on the cluster's shared storage, for code inside Spark tasks."""

from __future__ import annotations

import json
import uuid

from pyarrow import fs


def file_at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class AnswerStore:
    """Answers that are costly to get, one small JSON file per key, each in place as soon as it is there.

    A task that runs again finds what the lost one had got. Files are written under another name first, so
    none is ever seen half-written.
    """

    def __init__(self, folder: str):
        self._system, self._root = file_at(folder)

    def _path(self, key: int) -> tuple[str, str]:
        folder = f"{self._root}/{key % 1000:03}"
        return folder, f"{folder}/{key}.json"

    def get(self, key: int) -> dict | None:
        path = self._path(key)[1]
        if self._system.get_file_info(path).type != fs.FileType.File:
            return None
        with self._system.open_input_stream(path) as file:
            return json.loads(file.read())

    def put(self, key: int, answer: dict) -> None:
        folder, path = self._path(key)
        self._system.create_dir(folder, recursive=True)
        draft = f"{folder}/_{uuid.uuid4().hex}"
        with self._system.open_output_stream(draft) as file:
            file.write(json.dumps(answer).encode())
        self._system.move(draft, path)
