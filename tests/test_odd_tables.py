"""Every batch job with a DuckDB statement, run over the small tables with nulls, repeated rows and repeated keys.

The regular comparisons run over well-formed tables; these catch jobs that
drop null keys, count copies once, or break ties differently when the input
holds the awkward rows a real landing area collects.
"""

import os

import pytest

from recordflow.plans import (
    customer_jobs,
    customer_sql,
    customer_sql_export,
    landing_jobs,
    landing_sql,
    pair_jobs,
    pair_sql,
    run_jobs,
    run_sql,
    table_jobs,
    table_sql,
)
from tests.conftest import assert_same_rows

CASES = [
    (pair_jobs.parse_int_pairs, pair_sql.PARSE_INT_PAIRS),
    (pair_jobs.quarantine_pair_lines, pair_sql.QUARANTINE_PAIR_LINES),
    (pair_jobs.pair_lines_summary, pair_sql.PAIR_LINES_SUMMARY),
    (pair_jobs.pair_file_line_counts, pair_sql.PAIR_FILE_LINE_COUNTS),
    (pair_jobs.dedupe_replayed_lines, pair_sql.DEDUPE_REPLAYED_LINES),
    (pair_jobs.late_pair_files, pair_sql.LATE_PAIR_FILES),
    (pair_jobs.write_lines, pair_sql.WRITE_LINES),
    (pair_jobs.secondary_sort, pair_sql.SECONDARY_SORT),
    (pair_jobs.sorted_groups, pair_sql.SORTED_GROUPS),
    (pair_jobs.pair_group_sizes, pair_sql.PAIR_GROUP_SIZES),
    (pair_jobs.shard_by_key, pair_sql.SHARD_BY_KEY),
    (pair_jobs.shard_load, pair_sql.SHARD_LOAD),
    (pair_jobs.secondary_sort_report, pair_sql.SECONDARY_SORT_REPORT),
    (pair_jobs.report_shard_sizes, pair_sql.REPORT_SHARD_SIZES),
    (pair_jobs.exact_range_shard_bounds, pair_sql.EXACT_RANGE_SHARD_BOUNDS),
    (pair_jobs.incremental_sorted_groups, pair_sql.INCREMENTAL_SORTED_GROUPS),
    (landing_jobs.file_inventory, landing_sql.FILE_INVENTORY),
    (landing_jobs.directory_sizes, landing_sql.DIRECTORY_SIZES),
    (landing_jobs.stale_staging_files, landing_sql.STALE_STAGING_FILES),
    (customer_jobs.dedupe_remote_rows, customer_sql.DEDUPE_REMOTE_ROWS),
    (customer_jobs.preview, customer_sql.PREVIEW),
    (customer_jobs.export_delimited, customer_sql_export.EXPORT_DELIMITED),
    (customer_jobs.write_key_values, customer_sql.WRITE_KEY_VALUES),
    (customer_jobs.write_compressed, customer_sql.WRITE_COMPRESSED),
    (table_jobs.overwrite_partition, table_sql.OVERWRITE_PARTITION),
    (table_jobs.append_to_partition, table_sql.APPEND_TO_PARTITION),
    (table_jobs.insert_dynamic, table_sql.INSERT_DYNAMIC),
    (table_jobs.replay_t1_statements, table_sql.REPLAY_T1_STATEMENTS),
    (table_jobs.t1_partition_counts, table_sql.T1_PARTITION_COUNTS),
    (run_jobs.replay_output_runs, run_sql.REPLAY_OUTPUT_RUNS),
    (run_jobs.save, run_sql.SAVE),
    (run_jobs.publish, run_sql.PUBLISH),
    (run_jobs.output_changes_since, run_sql.OUTPUT_CHANGES_SINCE),
    (run_jobs.rollback_last_run, run_sql.ROLLBACK_LAST_RUN),
    (run_jobs.run_outcomes, run_sql.RUN_OUTCOMES),
    (run_jobs.target_status, run_sql.TARGET_STATUS),
    (run_jobs.orphaned_staging_records, run_sql.ORPHANED_STAGING_RECORDS),
]


@pytest.fixture(scope="module")
def odd_base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_base, job, sql):
    assert_same_rows(job(spark, odd_base), sql, odd_base)
