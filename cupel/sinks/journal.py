"""Assign sequence numbers to the batches written to a set of outputs, so that replayed batches are detected."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from cupel.locations import Location

# The seed batch initializes the outputs with pre-existing rows. It must be the first batch.
SEED_BATCH = 0
SEED_TOKEN = "seed"


class BatchOrderError(RuntimeError):
    """Raised when starting a batch would cause missing or miscounted rows in the outputs."""


class Batch(NamedTuple):
    """A batch's sequence number and whether all of its outputs have been written."""

    number: int
    is_done: bool


class Journal:
    """A commit log stored as one empty marker file per batch, named `<number>.<open or done>.<token>`."""

    def __init__(self, location: Location) -> None:
        self._location = location

    @contextmanager
    def batch(self, token: str) -> Iterator[Batch]:
        """Yield the batch identified by `token`, opening it if needed, and mark it done if the block succeeds."""
        entries = self._entries()
        entry = entries.get(token) or self._open(token, entries)
        yield entry
        if not entry.is_done:
            self._marker(entry.number, "open", token).move_to(
                self._marker(entry.number, "done", token)
            )

    def finished_before(self) -> int:
        """Return the exclusive upper bound of the completed batch numbers."""
        return max(
            (entry.number + 1 for entry in self._entries().values() if entry.is_done),
            default=SEED_BATCH,
        )

    def _open(self, token: str, entries: dict[str, Batch]) -> Batch:
        journal_path = self._location.path
        if open_tokens := [
            entry_token for entry_token, entry in entries.items() if not entry.is_done
        ]:
            raise BatchOrderError(
                f"batch {open_tokens[0]} in {journal_path} must be finished first"
            )
        if token == SEED_TOKEN and entries:
            raise BatchOrderError(
                f"the outputs of {journal_path} were started empty, and cannot be seeded now"
            )
        last_number = max(
            (entry.number for entry in entries.values()), default=SEED_BATCH
        )
        new_batch = Batch(
            SEED_BATCH if token == SEED_TOKEN else last_number + 1, is_done=False
        )
        self._marker(new_batch.number, "open", token).touch()
        # Concurrent writers with the same batch number would each skip outputs the other wrote, so abort on conflict.
        if self._entries() != {**entries, token: new_batch}:
            self._marker(new_batch.number, "open", token).move_to(
                self._location / f"withdrawn-{uuid.uuid4().hex}"
            )
            raise BatchOrderError(f"another writer is using {journal_path}")
        return new_batch

    def _marker(self, number: int, state: str, token: str) -> Location:
        return self._location / f"{number:010d}.{state}.{quote(token, safe='')}"

    def _entries(self) -> dict[str, Batch]:
        markers = (name.split(".", 2) for name in self._location.glob("[0-9]*"))
        return {
            unquote(token): Batch(int(number), state == "done")
            for number, state, token in markers
        }
