"""Process and segment analyses against their reference SQL."""

import pytest

from cellscope import jobs
from cellscope.plans import process, segment
from conftest import assert_matches_sql, data_dir

CASES = [
    (jobs.process_summary, process.PROCESS_SUMMARY_SQL, True),
    (jobs.process_function_rates, process.PROCESS_FUNCTION_RATES_SQL, False),
    (jobs.process_abs_refs, process.PROCESS_ABS_REFS_SQL, False),
    (jobs.segment_volume_matrix, segment.SEGMENT_VOLUME_MATRIX_SQL, False),
    (jobs.segment_volume_stats, segment.SEGMENT_VOLUME_STATS_SQL, False),
    (jobs.segment_volume_stats_matrix, segment.SEGMENT_VOLUME_STATS_MATRIX_SQL, False),
    (jobs.segment_error_mix, segment.SEGMENT_ERROR_MIX_SQL, False),
    (jobs.purpose_error_mix, segment.PURPOSE_ERROR_MIX_SQL, False),
    (jobs.segment_complexity, segment.SEGMENT_COMPLEXITY_SQL, True),
    (jobs.segment_volatile_rates, segment.SEGMENT_VOLATILE_RATES_SQL, False),
    (jobs.segment_smell_summary, segment.SEGMENT_SMELL_SUMMARY_SQL, False),
    (jobs.segment_smell_top, segment.SEGMENT_SMELL_TOP_SQL, True),
    (jobs.segment_duplication, segment.SEGMENT_DUPLICATION_SQL, False),
    (jobs.segment_duplication_stats, segment.SEGMENT_DUPLICATION_STATS_SQL, False),
    (jobs.high_duplication_segments, segment.HIGH_DUPLICATION_SEGMENTS_SQL, False),
    (jobs.segment_volatile_abs, segment.SEGMENT_VOLATILE_ABS_SQL, False),
    (jobs.segment_volatile_abs_formula, segment.SEGMENT_VOLATILE_ABS_FORMULA_SQL, False),
    (jobs.length_bins_by_purpose, segment.LENGTH_BINS_BY_PURPOSE_SQL, False),
    (jobs.length_bins_left_closed, segment.LENGTH_BINS_LEFT_CLOSED_SQL, False),
    (jobs.op_bins_by_process, segment.OP_BINS_BY_PROCESS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, ordered):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), d, sql, ordered)
