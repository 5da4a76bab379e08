"""Every analysis as a job of ``(spark, tables_dir)``: it reads the tables it needs from
``tables_dir`` (one Parquet table per name, as ``sources.tables`` describes) and returns
the result as a DataFrame.

Jobs whose result is a saved output also write it into a new run folder of the job
(``session.new_run``) and mark the run complete, so the latest complete run replaces
earlier ones for readers (``sinks.latest_run``); they return the saved result. The result
is checkpointed once to the shared checkpoint folder, so writing and returning it do not
compute it twice.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cellscope.plans import corpus, label_variants as variants, layout, links, mapping, process, reports, reuse, risk, segment, usage, workbook, worksheet
from cellscope.session import checkpoint_dir, new_run
from cellscope.sources import sinks
from cellscope.sources import tables as tb
from cellscope.streaming import profile_stream


def _cells(spark, d):
    return tb.read_cells(spark, d)


def _meta(spark, d):
    return tb.read_meta(spark, d)


def _process_map(spark, d):
    return tb.read_process_map(spark, d)


def _saved(spark: SparkSession, df: DataFrame, job: str, name: str, kind: str = "parquet") -> DataFrame:
    """Write ``df`` as output ``name`` of ``job`` and return it from its checkpoint."""
    checkpoint_dir(spark)
    result = df.checkpoint()
    run = new_run(spark, job)
    path = os.path.join(run, name)
    if kind == "parquet":
        sinks.write_table(result, path)
    elif kind == "csv":
        sinks.write_csv(result, path)
    elif kind == "json":
        sinks.write_json_lines(result, path)
    elif kind == "markdown":
        sinks.write_markdown(result, path, "Top 5 Risk Hotspots")
    else:
        raise ValueError(f"unknown output kind {kind}")
    sinks.mark_complete(spark, run)
    return result


def _stored(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` of ``job`` and return the table; for results as large as
    the input, which are written once and not checkpointed."""
    run = new_run(spark, job)
    path = sinks.write_table(df, os.path.join(run, name))
    sinks.mark_complete(spark, run)
    return spark.read.parquet(path)


# Whole corpus


def corpus_shape(spark, d):
    return corpus.corpus_shape(_cells(spark, d))


def null_profile(spark, d):
    return corpus.null_profile(_cells(spark, d))


def corpus_cardinality(spark, d):
    return corpus.corpus_cardinality(_cells(spark, d))


def corpus_cardinality_approx(spark, d):
    return corpus.corpus_cardinality_approx(_cells(spark, d))


def clean_formula_table(spark, d):
    return _stored(spark, corpus.clean_formula_table(_cells(spark, d)), "clean_formula_table", "formula_cells")


def error_distribution(spark, d):
    return corpus.error_distribution(_cells(spark, d))


def length_quantiles(spark, d):
    return corpus.length_quantiles(_cells(spark, d))


def length_quantiles_approx(spark, d):
    return corpus.length_quantiles_approx(_cells(spark, d))


def length_histogram(spark, d):
    return corpus.length_histogram(_cells(spark, d))


def length_density(spark, d):
    return corpus.length_density(_cells(spark, d))


def function_usage(spark, d):
    return corpus.function_usage(_cells(spark, d))


def volatile_prevalence(spark, d):
    return corpus.volatile_prevalence(_cells(spark, d))


def op_count_stats(spark, d):
    return corpus.op_count_stats(_cells(spark, d))


def op_count_histogram(spark, d):
    return corpus.op_count_histogram(_cells(spark, d))


def error_rate_by_length(spark, d):
    return corpus.error_rate_by_length(_cells(spark, d))


def top_formulas(spark, d):
    return corpus.top_formulas(_cells(spark, d))


def formula_sample(spark, d):
    return corpus.formula_sample(_cells(spark, d))


def formula_features(spark, d):
    return corpus.formula_features(_cells(spark, d))


def stored_feature_check(spark, d):
    return corpus.stored_feature_check(_cells(spark, d))


# Worksheets


def top_error_worksheets(spark, d):
    return _saved(spark, worksheet.top_error_worksheets(_cells(spark, d)), "top_error_worksheets", "top_error_ws")


def worksheet_duplication(spark, d):
    return worksheet.worksheet_duplication(_cells(spark, d))


def worksheet_duplication_stats(spark, d):
    return worksheet.worksheet_duplication_stats(_cells(spark, d))


def worksheet_duplication_histogram(spark, d):
    return worksheet.worksheet_duplication_histogram(_cells(spark, d))


def worksheet_duplication_density(spark, d):
    return worksheet.worksheet_duplication_density(_cells(spark, d))


def worksheet_function_presence(spark, d):
    return worksheet.worksheet_function_presence(_cells(spark, d))


def worksheet_function_cooccurrence(spark, d):
    return worksheet.worksheet_function_cooccurrence(_cells(spark, d))


# Workbooks


def workbook_summary(spark, d):
    return _saved(spark, workbook.workbook_summary(_cells(spark, d)), "workbook_summary", "wb_summary")


def workbook_abs_refs(spark, d):
    return workbook.workbook_abs_refs(_cells(spark, d))


def workbook_abs_refs_stats(spark, d):
    return workbook.workbook_abs_refs_stats(_cells(spark, d))


def workbook_external_links(spark, d):
    return workbook.workbook_external_links(_cells(spark, d))


def workbook_external_links_stats(spark, d):
    return workbook.workbook_external_links_stats(_cells(spark, d))


def workbook_unique_formulas(spark, d):
    return workbook.workbook_unique_formulas(_cells(spark, d))


def workbook_unique_formulas_approx(spark, d):
    return workbook.workbook_unique_formulas_approx(_cells(spark, d))


def workbook_unique_formulas_stats(spark, d):
    return workbook.workbook_unique_formulas_stats(_cells(spark, d))


def workbook_error_rate(spark, d):
    return workbook.workbook_error_rate(_cells(spark, d))


def workbook_error_histogram(spark, d):
    return workbook.workbook_error_histogram(_cells(spark, d))


def workbook_error_density(spark, d):
    return workbook.workbook_error_density(_cells(spark, d))


def bad_workbook_count(spark, d):
    return workbook.bad_workbook_count(_cells(spark, d))


def top_error_workbooks(spark, d):
    return _saved(spark, workbook.top_error_workbooks(_cells(spark, d), _meta(spark, d)),
                  "top_error_workbooks", "error_prone_workbooks", "json")


def top_error_workbooks_by_cells(spark, d):
    return workbook.top_error_workbooks_by_cells(_cells(spark, d), _meta(spark, d))


# Business processes


def process_summary(spark, d):
    return _saved(spark, process.process_summary(_cells(spark, d), _process_map(spark, d)),
                  "process_summary", "process_summary")


def process_function_rates(spark, d):
    return process.process_function_rates(_cells(spark, d), _process_map(spark, d))


def process_abs_refs(spark, d):
    return process.process_abs_refs(_cells(spark, d), _process_map(spark, d))


# Segments


def segment_volume_matrix(spark, d):
    return segment.segment_volume_matrix(_cells(spark, d), _meta(spark, d))


def segment_volume_stats(spark, d):
    return _saved(spark, segment.segment_volume_stats(_cells(spark, d), _meta(spark, d)),
                  "segment_volume_stats", "volume_stats")


def segment_volume_stats_matrix(spark, d):
    return segment.segment_volume_stats_matrix(_cells(spark, d), _meta(spark, d))


def segment_error_mix(spark, d):
    return segment.segment_error_mix(_cells(spark, d), _meta(spark, d))


def purpose_error_mix(spark, d):
    return segment.purpose_error_mix(_cells(spark, d), _meta(spark, d))


def segment_complexity(spark, d):
    return segment.segment_complexity(_cells(spark, d), _meta(spark, d))


def segment_volatile_rates(spark, d):
    return segment.segment_volatile_rates(_cells(spark, d), _meta(spark, d))


def segment_smell_summary(spark, d):
    return _saved(spark, segment.segment_smell_summary(_cells(spark, d), _meta(spark, d)),
                  "segment_smell_summary", "proc_purpose_smell_summary")


def segment_smell_top(spark, d):
    return segment.segment_smell_top(_cells(spark, d), _meta(spark, d))


def segment_duplication(spark, d):
    return _saved(spark, segment.segment_duplication(_cells(spark, d), _meta(spark, d)),
                  "segment_duplication", "duplication_stats")


def segment_duplication_stats(spark, d):
    return segment.segment_duplication_stats(_cells(spark, d), _meta(spark, d))


def high_duplication_segments(spark, d):
    return _saved(spark, segment.high_duplication_segments(_cells(spark, d), _meta(spark, d)),
                  "high_duplication_segments", "high_duplication_pairs", "csv")


def segment_volatile_abs(spark, d):
    return _saved(spark, segment.segment_volatile_abs(_cells(spark, d), _meta(spark, d)),
                  "segment_volatile_abs", "volatile_abs_references")


def segment_volatile_abs_formula(spark, d):
    return segment.segment_volatile_abs_formula(_cells(spark, d), _meta(spark, d))


def length_bins_by_purpose(spark, d):
    return segment.length_bins_by_purpose(_cells(spark, d), _meta(spark, d))


def length_bins_left_closed(spark, d):
    return segment.length_bins_left_closed(_cells(spark, d), _meta(spark, d))


def op_bins_by_process(spark, d):
    return segment.op_bins_by_process(_cells(spark, d), _meta(spark, d))


# Cells by their place on the sheet


def error_regions(spark, d):
    return layout.error_regions(_cells(spark, d))


def formula_inconsistencies(spark, d):
    return layout.formula_inconsistencies(_cells(spark, d))


def error_sources(spark, d):
    return links.error_sources(_cells(spark, d))


def calculation_depth(spark, d):
    return links.calculation_depth(_cells(spark, d))


def error_origins(spark, d):
    return links.error_origins(spark, _cells(spark, d), new_run(spark, "error_origins"))


def workbook_link_map(spark, d):
    return links.workbook_link_map(_cells(spark, d))


def workbook_copies(spark, d):
    return reuse.workbook_copies(_cells(spark, d))


def formula_templates(spark, d):
    return reuse.formula_templates(_cells(spark, d))


# Function discovery, risk and advice


def function_sets(spark, d):
    return usage.function_sets(_cells(spark, d))


def top_functions(spark, d):
    return usage.top_functions(_cells(spark, d), _meta(spark, d))


def formula_function_cooccurrence(spark, d):
    return usage.formula_function_cooccurrence(_cells(spark, d), _meta(spark, d))


def segment_error_rate(spark, d):
    return risk.segment_error_rate(_cells(spark, d), _meta(spark, d))


def segment_risk(spark, d):
    return risk.segment_risk(_cells(spark, d), _meta(spark, d))


def segment_risk_literal(spark, d):
    return risk.segment_risk_literal(_cells(spark, d), _meta(spark, d))


def risk_hotspots(spark, d):
    return risk.risk_hotspots(_cells(spark, d), _meta(spark, d))


def hotspot_commentary(spark, d):
    return _saved(spark, risk.hotspot_commentary(_cells(spark, d), _meta(spark, d)),
                  "hotspot_commentary", "hotspot_commentary", "markdown")


def recommendations(spark, d):
    return _saved(spark, risk.recommendations(_cells(spark, d), _meta(spark, d)),
                  "recommendations", "dsl_recommendations")


def validation_checks(spark, d):
    return risk.validation_checks(_cells(spark, d), _meta(spark, d))


# Mappings


def mapping_uniqueness_check(spark, d):
    return mapping.mapping_uniqueness_check(_meta(spark, d), _process_map(spark, d))


def mapping_coverage(spark, d):
    return mapping.mapping_coverage(_cells(spark, d), _meta(spark, d), _process_map(spark, d))


def mapping_disagreement(spark, d):
    return mapping.mapping_disagreement(_cells(spark, d), _meta(spark, d), _process_map(spark, d))


def mapping_ingest(spark, d):
    return mapping.mapping_ingest(spark, tb.read_meta_files(spark, d), new_run(spark, "mapping_ingest"))


def process_map_ingest(spark, d):
    return mapping.process_map_ingest(spark, tb.read_meta_files(spark, d), new_run(spark, "process_map_ingest"))


def mapping_changes(spark, d):
    return mapping.mapping_changes(tb.read_meta_files(spark, d))


def label_variants(spark, d):
    return variants.label_variants(_meta(spark, d), _process_map(spark, d))


def workbook_labels(spark, d):
    return _stored(spark, mapping.workbook_labels(tb.read_meta_files(spark, d)), "workbook_labels", "workbook_labels")


def mapping_quarantine(spark, d):
    return mapping.mapping_quarantine(tb.read_meta_files(spark, d))


# Report jobs


def exploration_report(spark, d):
    return reports.exploration_report(spark, _cells(spark, d), _process_map(spark, d), _meta(spark, d),
                                      new_run(spark, "exploration_report"))


def workbook_audit(spark, d):
    return reports.workbook_audit(spark, _cells(spark, d), new_run(spark, "workbook_audit"))


def risk_report(spark, d):
    return reports.risk_report(spark, _cells(spark, d), _meta(spark, d), new_run(spark, "risk_report"))


def corpus_profile_update(spark, d):
    """Reads the cell table as a stream into a new profile and returns it."""
    run = new_run(spark, "corpus_profile_update")
    # A pattern, since the table may be one file as well as a folder of files.
    cells = profile_stream.cell_stream(spark, tb.table_path(d, tb.CELLS) + "*")
    updates = os.path.join(run, "profile")
    profile_stream.start(cells, updates, os.path.join(checkpoint_dir(spark), f"stream-{uuid.uuid4().hex}"), once=True).awaitTermination()
    sinks.mark_complete(spark, run)
    return profile_stream.profile(spark, updates)
