"""A log of finished turns, so that a task that takes over from a lost one doesn't run them again.

A turn costs several calls to paid services, and a busy chat's turns run one after another for
hours. Spark keeps nothing of a task that fails, so the task writes what it has finished to
a shared folder itself. The next attempt, or the next run of the job, reads it there.
"""

from __future__ import annotations

import json
import time
import uuid

from pyarrow import fs


class TurnLog:
    """The finished turns of one task. Files appear in the folder whole and are never changed."""

    def __init__(self, folder: str, seconds: float):
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._seconds, self._written, self._open = seconds, time.monotonic(), []

    def read(self) -> dict[int, dict]:
        """The results so far by request_id."""
        found = {}
        for file in self._files.get_file_info(fs.FileSelector(self._folder, allow_not_found=True)):
            if file.path.endswith(".json"):
                with self._files.open_input_stream(file.path) as stream:
                    found |= {r["request_id"]: r for r in map(json.loads, stream.read().splitlines())}
        return found

    def add(self, result: dict) -> None:
        """Note a result. It is written at once, or with others if the last ones were written just before."""
        self._open.append(json.dumps(result))
        if time.monotonic() - self._written >= self._seconds:
            self.flush()

    def flush(self) -> None:
        if self._open:
            self._files.create_dir(self._folder)
            path = f"{self._folder}/{uuid.uuid4().hex}"
            with self._files.open_output_stream(f"{path}.part") as stream:
                stream.write("\n".join(self._open).encode())
            self._files.move(f"{path}.part", f"{path}.json")
        self._open, self._written = [], time.monotonic()
