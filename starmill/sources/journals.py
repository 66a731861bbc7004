"""A commit log that makes operations spanning multiple tables atomic."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from starmill.sources.folders import Folder

_FINISHED_SUFFIX = ".finished"


class Journal:
    """A folder of sequentially numbered log entries, each committed by an empty marker file."""

    def __init__(self, folder: Folder):
        self._folder = folder

    @contextmanager
    def step(self, load_id: str, payload: str = "") -> Iterator[None]:
        """Write an entry and commit it if the block exits without an error."""
        entry = f"{len(self._entries()) + 1:09d}-{load_id}"
        self._folder.touch(entry, payload.encode())
        yield
        self._folder.touch(entry + _FINISHED_SUFFIX)

    def record(self, load_id: str, payload: str) -> None:
        """Write an entry and commit it immediately."""
        with self.step(load_id, payload):
            pass

    def unfinished(self) -> str | None:
        """Return the load ID of the latest entry if it is uncommitted, otherwise None."""
        entry, is_committed = next(reversed(self._entries().items()), ("", True))
        return None if is_committed else entry.partition("-")[2]

    def last_note(self) -> str | None:
        """Return the payload of the latest committed entry, if any."""
        committed = [
            entry for entry, is_committed in self._entries().items() if is_committed
        ]
        return self._folder.read(committed[-1]).decode() if committed else None

    def _entries(self) -> dict[str, bool]:
        names = dict.fromkeys(self._folder.names())
        return {
            name: name + _FINISHED_SUFFIX in names
            for name in names
            if not name.endswith(_FINISHED_SUFFIX)
        }
