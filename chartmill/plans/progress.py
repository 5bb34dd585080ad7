"""Persist the progress of a refresh so that a later attempt can resume it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import Any
from urllib.parse import quote

from chartmill.errors import ConfigurationError
from chartmill.sources.files import Journal, unique_name
from chartmill.sources.warehouse import TableDraft, Warehouse

log = logging.getLogger(__name__)


class RunProgress:
    """Track one attempt of run ``run_id``, or of a new run, in a journal stored in the warehouse.

    ``inputs`` describes the run's inputs. An attempt is rejected if its inputs differ or if a
    completed step's tables have since been replaced, as resuming would mix tables from two runs.
    ``on_table`` is called with each table's name once it is committed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None,
        inputs: str,
        on_table: Callable[[str], None] | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._on_table = on_table
        run_id = run_id or unique_name("run")
        journal_dir = f"{warehouse.location}/_runs/{quote(run_id, safe='')}"
        self._journal = Journal(warehouse.spark, journal_dir)
        self._entries = self._journal.entries()
        if self._entries and self._entries[0]["inputs"] != inputs:
            raise ConfigurationError(
                f"Run {run_id} was started with other inputs. "
                "Give the same sources, date, rules, types and strictness, or use a new id."
            )
        current_paths = warehouse.released_folders()
        run_paths = {
            name: path
            for e in self._entries
            for name, path in e.get("folders", {}).items()
        }
        if replaced := sorted(
            name for name in run_paths if run_paths[name] != current_paths.get(name)
        ):
            raise ConfigurationError(
                f"Run {run_id} cannot be resumed, as {replaced} were replaced since. Use a new id."
            )
        self.attempt = 1 + sum("inputs" in entry for entry in self._entries)
        self._record(inputs=inputs)
        log.info("Run %s, attempt %d", run_id, self.attempt)

    def step(
        self,
        name: str,
        write_tables: Callable[[], Sequence[TableDraft]],
        *,
        atomic: bool = False,
    ) -> None:
        """Write and commit a step's tables, unless an earlier attempt completed the step.

        An interrupted step is rerun in full. With ``atomic``, its tables become visible together.
        """
        if any(entry.get("finished") == name for entry in self._entries):
            log.info("Step '%s' is already finished", name)
            return
        drafts = write_tables()
        if atomic:
            self._release(*drafts)
        else:
            for draft in drafts:
                self._release(draft)
        self._record(
            finished=name, folders={draft.name: draft.folder for draft in drafts}
        )

    def attempts_by_table(self) -> dict[str, int]:
        """Map each table in this run to the attempt that last wrote it."""
        return {
            name: e["attempt"] for e in self._entries for name in e.get("tables", ())
        }

    def _release(self, *drafts: TableDraft) -> None:
        self._warehouse.release(*drafts)
        self._record(tables=[draft.name for draft in drafts])
        if self._on_table:
            for draft in drafts:
                self._on_table(draft.name)

    def _record(self, **fields: Any) -> None:
        entry = {"attempt": self.attempt, **fields}
        self._journal.append(entry)
        self._entries.append(entry)
