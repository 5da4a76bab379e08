"""Worksheet and workbook analyses against their reference SQL."""

import pytest

from cellscope import jobs
from cellscope.plans import workbook, worksheet
from conftest import assert_matches_sql, data_dir

CASES = [
    (jobs.top_error_worksheets, worksheet.TOP_ERROR_WORKSHEETS_SQL, True),
    (jobs.worksheet_duplication, worksheet.WORKSHEET_DUPLICATION_SQL, False),
    (jobs.worksheet_duplication_stats, worksheet.WORKSHEET_DUPLICATION_STATS_SQL, False),
    (jobs.worksheet_duplication_histogram, worksheet.WORKSHEET_DUPLICATION_HISTOGRAM_SQL, False),
    (jobs.worksheet_duplication_density, worksheet.WORKSHEET_DUPLICATION_DENSITY_SQL, False),
    (jobs.worksheet_function_presence, worksheet.WORKSHEET_FUNCTION_PRESENCE_SQL, False),
    (jobs.worksheet_function_cooccurrence, worksheet.WORKSHEET_FUNCTION_COOCCURRENCE_SQL, False),
    (jobs.workbook_summary, workbook.WORKBOOK_SUMMARY_SQL, False),
    (jobs.workbook_abs_refs, workbook.WORKBOOK_ABS_REFS_SQL, False),
    (jobs.workbook_abs_refs_stats, workbook.WORKBOOK_ABS_REFS_STATS_SQL, False),
    (jobs.workbook_external_links, workbook.WORKBOOK_EXTERNAL_LINKS_SQL, False),
    (jobs.workbook_external_links_stats, workbook.WORKBOOK_EXTERNAL_LINKS_STATS_SQL, False),
    (jobs.workbook_unique_formulas, workbook.WORKBOOK_UNIQUE_FORMULAS_SQL, False),
    (jobs.workbook_unique_formulas_stats, workbook.WORKBOOK_UNIQUE_FORMULAS_STATS_SQL, False),
    (jobs.workbook_error_rate, workbook.WORKBOOK_ERROR_RATE_SQL, False),
    (jobs.workbook_error_histogram, workbook.WORKBOOK_ERROR_HISTOGRAM_SQL, False),
    (jobs.workbook_error_density, workbook.WORKBOOK_ERROR_DENSITY_SQL, False),
    (jobs.bad_workbook_count, workbook.BAD_WORKBOOK_COUNT_SQL, False),
    (jobs.top_error_workbooks, workbook.TOP_ERROR_WORKBOOKS_SQL, True),
    (jobs.top_error_workbooks_by_cells, workbook.TOP_ERROR_WORKBOOKS_BY_CELLS_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, ordered):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), d, sql, ordered)
