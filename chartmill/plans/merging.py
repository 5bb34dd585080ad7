"""Update stored tables incrementally from change records (CDC) instead of reloading the extracts.

Each target is a view that overlays the latest change per id, from ``<target>_newest``, on the base
snapshot, ``<target>_extract``. A batch therefore writes only its newer changes, in a single step.
An interrupted merge is safe to rerun, and a late-arriving change neither overwrites a newer one
nor restores a deleted row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
)

from chartmill.clinical.risk import compute_risk_scores, with_condition_flags
from chartmill.functions.text import named, quoted, sql_literal
from chartmill.models.entities import ENCOUNTERS, REASON_COLUMNS
from chartmill.operators import changes
from chartmill.operators.changes import VERSION_COLUMNS
from chartmill.operators.cleaning import nullify_tokens
from chartmill.operators.joins import size_aware_lookup
from chartmill.operators.tables import union_all
from chartmill.rules import MART, RuleSet
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import spill_to_parquet
from chartmill.sources.warehouse import QUARANTINE, Warehouse
from chartmill.streaming.sinks import BatchTable, UpsertTable

log = logging.getLogger(__name__)

ENCOUNTERS_TABLE = "merged_encounters"
PATIENTS_TABLE = "merged_patients"
REASONS_TABLE = "merged_reasons"
SCORES_TABLE = "merged_risk_scores"


class Merge:
    """Merge one batch of changes into a target initialized from ``extract``.

    ``winners`` holds the changes that are newer than the target's, at most one per id. Each removes
    all existing rows with its id and, unless it is a deletion, inserts its own row.
    """

    def __init__(
        self, warehouse: Warehouse, target: str, extract: DataFrame, updates: DataFrame
    ) -> None:
        self._warehouse, self._target = warehouse, target
        if not warehouse.exists(f"{target}_extract"):
            warehouse.replace(f"{target}_extract", extract)
        self._columns = warehouse.read(f"{target}_extract").columns
        self._newest = UpsertTable(
            warehouse,
            f"{target}_newest",
            updates.schema,
            ["id"],
            version=VERSION_COLUMNS,
        )
        self._rejected = changes.get_rejected_changes(updates)
        self.winners = spill_to_parquet(self._news(changes.get_latest_changes(updates)))

    def rows(self) -> DataFrame:
        """Define the target view and return its current contents."""
        table_names = (
            self._warehouse.qualified(f"{self._target}_{suffix}")
            for suffix in ("extract", "newest")
        )
        self._warehouse.define_view(self._target, self._overlay(*table_names))
        return self._warehouse.read(self._target)

    def commit(self) -> DataFrame:
        """Quarantine newly rejected changes, upsert any newer changes and return the target."""
        quarantine = BatchTable(
            self._warehouse, QUARANTINE + self._target, self._rejected.schema
        )
        rejected = changes.filter_new_rejections(self._rejected, quarantine.read())
        if count := rejected.count():
            quarantine.write(rejected, quarantine.next_id())
            log.warning("%d changes without an id went to %s", count, quarantine.name)
        if not self.winners.isEmpty():
            self._newest.upsert(self.winners)
        return self.rows()

    def _news(self, latest_changes: DataFrame) -> DataFrame:
        return changes.filter_newer_changes(latest_changes, self._newest.read())

    def _overlay(self, base_table: str, changes_table: str) -> str:
        columns = ", ".join(map(quoted, self._columns))
        return f"""
            SELECT {columns}, NULL AS update_id FROM {base_table} ANTI JOIN {changes_table} USING (id)
            UNION ALL
            SELECT {columns}, update_id FROM {changes_table} WHERE change_type IS DISTINCT FROM 'delete'"""


class Patch(Merge):
    """A partial upsert: each change updates only the string columns it provides, or inserts a row.

    Nulls also overwrite existing values. Changes are stored as maps so that each batch can have
    different columns; new columns are added to the target.
    """

    def __init__(
        self, warehouse: Warehouse, target: str, extract: DataFrame, updates: DataFrame
    ) -> None:
        self._patched = updates.drop("id", *VERSION_COLUMNS).columns
        values = array(*(named(name).cast("string") for name in self._patched))
        patch = map_from_arrays(lit(self._patched), values).alias("patch")
        super().__init__(
            warehouse, target, extract, updates.select("id", *VERSION_COLUMNS, patch)
        )

    def _news(self, latest_changes: DataFrame) -> DataFrame:
        previous_patches = self._newest.read().selectExpr("id", "patch AS earlier")
        retained_entries = map_filter(
            "earlier", lambda name, _: ~map_contains_key("patch", name)
        )
        patch = coalesce(map_concat("patch", retained_entries), "patch").alias("patch")
        return (
            super()
            ._news(latest_changes)
            .join(previous_patches, "id", "left")
            .select("id", *VERSION_COLUMNS, patch)
        )

    def _overlay(self, base_table: str, changes_table: str) -> str:
        stored_keys = (
            self._newest.read().select(explode(map_keys("patch"))).distinct().collect()
        )
        patched_cols = [*self._patched, *sorted(name for (name,) in stored_keys)]

        def build_expr(name: str, has_base_row: bool) -> str:
            quoted_name = quoted(name)
            old_value = (
                quoted_name
                if name == "id" or (has_base_row and name in self._columns)
                else "NULL"
            )
            key = sql_literal(name)
            new_value = (
                f"if(map_contains_key(n.patch, {key}), n.patch[{key}], {old_value})"
            )
            return (
                f"{new_value if name in patched_cols else old_value} AS {quoted_name}"
            )

        columns = dict.fromkeys([*self._columns, *patched_cols])
        update_exprs, insert_exprs = (
            ", ".join(build_expr(name, matched) for name in columns)
            for matched in (True, False)
        )
        return f"""
            SELECT {update_exprs} FROM {base_table} LEFT JOIN {changes_table} n USING (id)
            UNION ALL
            SELECT {insert_exprs} FROM {changes_table} n
            ANTI JOIN (SELECT DISTINCT id FROM {base_table}) USING (id)"""


def merge_encounter_updates(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge encounter updates, inserts and deletes into ``merged_encounters``.

    The table is initialized from the extract. ``update_id`` is null for unchanged rows.
    """
    extracts = Extracts(spark, data_dir)
    tables = (
        nullify_tokens(extracts.raw(name))
        for name in ("encounters", "encounter_updates")
    )
    return Merge(
        warehouse or Warehouse.scratch(spark), ENCOUNTERS_TABLE, *tables
    ).commit()


def merge_patient_updates(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert patient changes into ``merged_patients``, which is initialized from the extract.

    Columns missing from the changes keep their values, and new columns are added.
    """
    extracts = Extracts(spark, data_dir)
    tables = (
        nullify_tokens(extracts.raw(name)) for name in ("patients", "patient_updates")
    )
    return Patch(
        warehouse or Warehouse.scratch(spark), PATIENTS_TABLE, *tables
    ).commit()


def _compute_scores(reasons: DataFrame, rules: RuleSet) -> DataFrame:
    encounters = ENCOUNTERS.select(
        reasons.dropna(subset="patient"), ["patient_id", *REASON_COLUMNS]
    )
    return compute_risk_scores(with_condition_flags(encounters, rules), rules)


def incremental_risk_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RuleSet = MART,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update ``merged_risk_scores`` from encounter changes and return the scores that changed.

    The first run stores the extract's scores and the four columns they depend on. Later runs rescore
    only patients who lost or gained an encounter. Patients with no encounters have a null score.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    extracts = Extracts(spark, data_dir)
    columns = ENCOUNTERS.sources(["encounter_id", "patient_id", *REASON_COLUMNS])
    reasons = extracts.raw("encounters").select(*columns)
    updates = extracts.raw("encounter_updates").select(
        *VERSION_COLUMNS, "change_type", *columns
    )
    merge = Merge(
        warehouse, REASONS_TABLE, nullify_tokens(reasons), nullify_tokens(updates)
    )
    current_df = merge.rows()
    all_scores = _compute_scores(current_df, rules).withColumn("is_gone", lit(False))
    scores_table = UpsertTable(
        warehouse, SCORES_TABLE, all_scores.schema, ["patient_id"], hidden="is_gone"
    )
    if scores_table.is_new():
        scores_table.upsert(all_scores)

    # Write the scores first: until the merge is committed, a retry computes the same scores.
    rescored = spill_to_parquet(_recompute_scores(current_df, merge.winners, rules))
    new_score = col("readmission_risk_score")
    if not rescored.isEmpty():
        scores_table.upsert(
            rescored.withColumn("is_gone", new_score.isNull()).drop("old_score")
        )
    merge.commit()
    changed_scores = rescored.where(~col("old_score").eqNullSafe(new_score))
    return changed_scores.select(
        "patient_id", "old_score", new_score.alias("new_score")
    )


def _recompute_scores(
    current_df: DataFrame, latest_changes: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return the ``old_score`` and the new counts and score for each patient affected by the changes."""
    changed_ids = latest_changes.select("id")
    replaced_df = size_aware_lookup(current_df, changed_ids, ["id"], "semi")
    affected_patients = (
        union_all([replaced_df, latest_changes]).select("patient").dropna().distinct()
    )
    before_df = spill_to_parquet(
        size_aware_lookup(current_df, affected_patients, ["patient"], "semi")
    )
    after_df = union_all(
        [
            size_aware_lookup(before_df, changed_ids, ["id"], "anti"),
            latest_changes.where(~changes.is_deletion()),
        ]
    )
    old_scores = _compute_scores(before_df, rules).selectExpr(
        "patient_id", "readmission_risk_score AS old_score"
    )
    return old_scores.join(_compute_scores(after_df, rules), "patient_id", "full")
