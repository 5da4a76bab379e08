"""Whole-corpus analyses against their reference SQL, on a regular and an irregular
copy of the tables."""

import pytest

from cellscope import jobs
from cellscope.plans import corpus
from conftest import assert_matches_sql, data_dir

CASES = [
    (jobs.corpus_shape, corpus.CORPUS_SHAPE_SQL, False),
    (jobs.null_profile, corpus.NULL_PROFILE_SQL, True),
    (jobs.corpus_cardinality, corpus.CORPUS_CARDINALITY_SQL, False),
    (jobs.error_distribution, corpus.ERROR_DISTRIBUTION_SQL, True),
    (jobs.length_quantiles, corpus.LENGTH_QUANTILES_SQL, False),
    (jobs.length_histogram, corpus.LENGTH_HISTOGRAM_SQL, False),
    (jobs.length_density, corpus.LENGTH_DENSITY_SQL, False),
    (jobs.function_usage, corpus.FUNCTION_USAGE_SQL, True),
    (jobs.volatile_prevalence, corpus.VOLATILE_PREVALENCE_SQL, False),
    (jobs.op_count_stats, corpus.OP_COUNT_STATS_SQL, False),
    (jobs.op_count_histogram, corpus.OP_COUNT_HISTOGRAM_SQL, False),
    (jobs.error_rate_by_length, corpus.ERROR_RATE_BY_LENGTH_SQL, False),
    (jobs.top_formulas, corpus.TOP_FORMULAS_SQL, True),
    (jobs.formula_features, corpus.FORMULA_FEATURES_SQL, False),
    (jobs.stored_feature_check, corpus.STORED_FEATURE_CHECK_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, ordered):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), d, sql, ordered)
