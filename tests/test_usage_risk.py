"""Function discovery, risk, advice and mapping checks against their reference SQL."""

import pytest

from cellscope import jobs
from cellscope.plans import mapping, risk, usage
from conftest import assert_matches_sql, data_dir

CASES = [
    (jobs.top_functions, usage.TOP_FUNCTIONS_SQL, True),
    (jobs.formula_function_cooccurrence, usage.FORMULA_FUNCTION_COOCCURRENCE_SQL, False),
    (jobs.segment_error_rate, risk.SEGMENT_ERROR_RATE_SQL, False),
    (jobs.segment_risk, risk.SEGMENT_RISK_SQL, True),
    (jobs.segment_risk_literal, risk.SEGMENT_RISK_LITERAL_SQL, True),
    (jobs.risk_hotspots, risk.RISK_HOTSPOTS_SQL, True),
    (jobs.hotspot_commentary, risk.HOTSPOT_COMMENTARY_SQL, False),
    (jobs.recommendations, risk.RECOMMENDATIONS_SQL, False),
    (jobs.validation_checks, risk.VALIDATION_CHECKS_SQL, False),
    (jobs.mapping_uniqueness_check, mapping.MAPPING_UNIQUENESS_CHECK_SQL, False),
    (jobs.mapping_coverage, mapping.MAPPING_COVERAGE_SQL, False),
    (jobs.mapping_disagreement, mapping.MAPPING_DISAGREEMENT_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, ordered):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), d, sql, ordered)
