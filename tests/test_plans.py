"""Physical plan tests for the jobs most prone to performance regressions."""

import re

import pytest

from chartmill.jobs import JOBS
from chartmill.plans.history import TRACKED_COLUMNS, build_version_history
from chartmill.sources.csv_blocks import scan_files
from chartmill.sources.extracts import Extracts
from tests.support import get_executed_plan


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("approx_")])
def test_approx_jobs_do_not_coalesce_partitions(spark, sample_dir, name):
    assert "Coalesce" not in get_executed_plan(JOBS[name](spark, sample_dir))


def test_chained_windows_over_unskewed_groups_share_one_shuffle(spark, sample_dir):
    assert count_shuffles(JOBS["care_episodes"](spark, sample_dir)) == 1
    updates_df = Extracts(spark, sample_dir).raw("patient_updates")
    assert count_shuffles(build_version_history(updates_df, TRACKED_COLUMNS)) == 1


def test_only_conflicting_values_are_shuffled(spark, sample_dir):
    plan = get_executed_plan(JOBS["conflicting_observations"](spark, sample_dir))
    assert "BroadcastHashJoin" in plan.rpartition("Exchange hashpartitioning")[2]


def test_csv_record_parsing_does_not_shuffle(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('a\n"two\nlines"\n')
    assert count_shuffles(scan_files(spark, str(tmp_path)).pieces) == 0
