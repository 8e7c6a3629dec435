"""The model registry: an append-only table of versions, and an alias to each symbol's serving version."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from tickloom.functions.governance import fill_required_tags
from tickloom.operators.versions import (
    RUN_KEYS,
    is_loadable,
    assign_next_versions,
    resolve_aliases,
)
from tickloom.session import materialize
from tickloom.sources.tables import AppendTable, SnapshotTable, upsert_by_key


class ModelRegistry:
    """A model registry stored under ``base_dir``. It extends ``earlier_runs`` without modifying them."""

    def __init__(self, earlier_runs: DataFrame, base_dir: str) -> None:
        spark = earlier_runs.sparkSession
        self.earlier_runs = earlier_runs
        self.versions = AppendTable(spark, base_dir, "model_versions")
        self.aliases = SnapshotTable(spark, base_dir, "model_aliases")
        self.candidates = AppendTable(spark, base_dir, "model_candidates")
        self.refused = AppendTable(spark, base_dir, "refused_runs")
        self.rollbacks = AppendTable(spark, base_dir, "alias_rollbacks")

    def runs(self) -> DataFrame:
        """Return the current state of every run."""
        if not self.versions.exists():
            return self.earlier_runs
        return upsert_by_key(*RUN_KEYS)(self.earlier_runs, self.versions.read())

    def aliased_runs(self) -> DataFrame:
        """Return the run that each symbol's alias points to."""
        return self.runs().join(self._current_aliases(), RUN_KEYS, "left_semi")

    def register(
        self, new_runs: DataFrame, label: str = "", order: str = "logged_at"
    ) -> DataFrame:
        """Store unregistered runs as READY versions with all required tags, then refresh the aliases.

        Versions are assigned by the ``order`` column. Unloadable runs are written to ``refused_runs`` instead.
        Returns the versions stored by this call, or by an earlier one with the same ``label``.
        """
        if self.versions.exists():
            new_runs = new_runs.join(self.versions.read(), RUN_KEYS, "left_anti")
        new_runs = materialize(new_runs.withColumn("loadable", is_loadable()))
        rejected_runs = new_runs.where("NOT loadable").selectExpr(
            *RUN_KEYS, "logged_at", "'unloadable' AS reason"
        )
        if not rejected_runs.isEmpty():
            self.refused.append_new(rejected_runs, RUN_KEYS)
        versioned_runs = assign_next_versions(
            new_runs.where("loadable"), self.runs(), order
        )
        ready_runs = versioned_runs.withColumns(
            {"status": lit("READY"), "tags": fill_required_tags()}
        )
        stored_versions = self.versions.append(
            ready_runs.select(self.earlier_runs.columns), label
        )
        self.refresh_aliases()
        return stored_versions

    def register_once(
        self, job_run_id: str, train_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Register the runs from ``train_fn``, or reuse those committed for ``job_run_id`` before a restart."""
        existing_commit = self.versions.find(job_run_id)
        if existing_commit is None:
            return self.register(train_fn(), job_run_id)
        self.refresh_aliases()
        return self.versions.read_commit(existing_commit)

    def refresh_aliases(self) -> DataFrame:
        """Point each alias at its symbol's latest READY version, and return the alias table.

        A rolled-back alias stays pinned until a newer version is registered.
        """
        return self.aliases.replace(self._current_aliases())

    def roll_back(self, rollbacks: DataFrame) -> None:
        """Log ``rollbacks`` (symbol, from_run_id, to_run_id, to_version, reason, ...), then update the aliases."""
        rollbacks = materialize(
            rollbacks.join(
                self.aliases.read().select("symbol", "newest_run_id", "n_ready"),
                "symbol",
            )
        )
        log_entries = rollbacks.drop("n_ready").withColumn(
            "moved_at", current_timestamp()
        )
        self.rollbacks.append_new(
            log_entries, ["symbol", "newest_run_id", "from_run_id", "to_run_id"]
        )
        eligible_runs = (
            self.runs()
            .join(rollbacks, "symbol")
            .where("(version, run_id) <= (to_version, to_run_id)")
        )
        updated_aliases = (
            resolve_aliases(eligible_runs)
            .drop("n_ready")
            .join(rollbacks.select("symbol", "n_ready", "newest_run_id"), "symbol")
        )
        self.aliases.upsert(updated_aliases, upsert_by_key("symbol"))

    def hold_for_approval(self, new_runs: DataFrame, label: str = "") -> DataFrame:
        """Store runs as candidates, skipping existing ones. Versions and aliases change only on registration."""
        if self.candidates.exists():
            new_runs = new_runs.join(self.candidates.read(), RUN_KEYS, "left_anti")
        pending_runs = new_runs.withColumns(
            {"status": lit("AWAITING_APPROVAL"), "tags": fill_required_tags()}
        )
        return self.candidates.append(
            pending_runs.select(self.earlier_runs.columns), label
        )

    def _current_aliases(self) -> DataFrame:
        latest = resolve_aliases(self.runs()).withColumn("newest_run_id", col("run_id"))
        if not (self.rollbacks.exists() and self.aliases.exists()):
            return latest
        rolled_back = self.aliases.read().where("run_id != newest_run_id")
        return upsert_by_key("symbol")(
            latest, rolled_back.join(latest, ["symbol", "newest_run_id"], "left_semi")
        )
