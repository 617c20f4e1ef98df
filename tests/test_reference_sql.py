"""Each job against its DuckDB reference SQL on the smallest tables and on
the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import assert_same_rows
from sparkprep.plans import faces, faces_sql, mail, mail_sql, population, population_sql
from sparkprep.plans import vibration, vibration_sql
from sparkprep.streaming import vibration as vibration_stream

P, PS = population, population_sql
V, VS = vibration, vibration_sql
F, FS = faces, faces_sql
M, MS = mail, mail_sql

CASES = [
    (P.coerce_numeric, PS.COERCED_TABLE), (P.impute_median, PS.IMPUTED_MEDIAN),
    (P.impute_mode, PS.IMPUTED_MODE), (P.winsorize, PS.WINSORIZED), (P.row_total, PS.ROW_TOTAL),
    (P.dominant_column, PS.DOMINANT_COLUMN), (P.quantile_bands, PS.QUANTILE_BANDS),
    (P.label_encode, PS.LABEL_CODES), (P.combine_categories, PS.DEMOGRAPHIC_PROFILE),
    (P.filter_by_total_quantile, PS.TOTAL_AT_LEAST_Q75), (P.filter_above_median, PS.AT_LEAST_BOTH_MEDIANS),
    (P.basic_info, PS.BASIC_INFO), (P.detect_entity_column, PS.ENTITY_COLUMN),
    (P.missing_summary, PS.MISSING_SUMMARY), (P.missing_map, PS.MISSING_MAP),
    (P.category_catalog, PS.CATEGORY_CATALOG), (P.top_categories, PS.TOP_CATEGORIES),
    (P.rare_categories, PS.RARE_CATEGORIES), (P.numeric_summary, PS.NUMERIC_SUMMARY),
    (P.duplicate_summary, PS.DUPLICATE_SUMMARY), (P.drop_duplicate_rows, PS.FIRST_OF_EACH_LINE),
    (P.outlier_summary, PS.OUTLIER_SUMMARY), (P.boxplot_stats, PS.BOXPLOT_STATS),
    (P.histogram, PS.HISTOGRAM), (P.correlation_matrix, PS.CORRELATION_MATRIX),
    (P.pair_density, PS.PAIR_DENSITY), (P.preview, PS.FIRST_TWENTY_LINES),
    (P.sorted_series, PS.SORTED_SERIES),
    (V.vibration_ingest, VS.RECORDINGS), (V.recording_inventory, VS.RECORDING_INVENTORY),
    (V.representative_recordings, VS.REPRESENTATIVE_RECORDINGS), (V.nonfinite_share, VS.NONFINITE_SHARE),
    (V.signal_outlier_share, VS.SIGNAL_OUTLIER_SHARE), (V.signal_features, VS.FEATURES),
    (V.signal_snr, VS.SIGNAL_SNR), (V.class_feature_means, VS.CLASS_FEATURE_MEANS),
    (V.rms_by_class_and_load, VS.RMS_BY_CLASS_AND_LOAD), (V.leading_segment, VS.LEADING_SEGMENT),
    (V.power_spectrum, VS.POWER_SPECTRUM), (V.amplitude_density, VS.AMPLITUDE_DENSITY),
    (vibration_stream.vibration_incremental_ingest, VS.RECORDINGS),
    (vibration_stream.vibration_stream_features, VS.FEATURES),
    (vibration_stream.vibration_stream_quality, VS.STREAM_QUALITY),
    (F.face_catalog_ingest, FS.CATALOG), (F.class_balance, FS.GENDER_BALANCE), (F.map_codes, FS.RACE_NAMES),
    (F.race_balance, FS.RACE_BALANCE), (F.age_histogram_by_gender, FS.AGE_HISTOGRAM_BY_GENDER),
    (F.fixed_age_bands, FS.AGE_BANDS), (F.age_band_gender_crosstab, FS.AGE_BAND_GENDER_CROSSTAB),
    (F.age_band_gender_pct, FS.AGE_BAND_GENDER_PCT), (F.filter_cohort, FS.AUDIT_COHORTS),
    (M.mail_matrix_ingest, MS.MAIL_TERM_COUNTS), (M.mail_class_balance, MS.MAIL_CLASS_BALANCE),
    (M.reconstruct_text, MS.RECONSTRUCTED_TEXT), (M.document_lengths, MS.DOCUMENT_LENGTHS),
    (M.document_length_summary, MS.DOCUMENT_LENGTH_SUMMARY),
    (M.length_histogram_by_class, MS.LENGTH_HISTOGRAM_BY_CLASS), (M.class_term_totals, MS.CLASS_TERM_TOTALS),
    (M.top_terms, MS.TOP_TERMS), (M.frequent_terms, MS.FREQUENT_TERMS),
    (M.vocabulary_overlap, MS.VOCABULARY_OVERLAP), (M.matrix_sparsity, MS.MATRIX_SPARSITY),
    (M.token_counts, MS.TOKEN_COUNTS), (M.tfidf_vocabulary, MS.TFIDF_VOCABULARY),
    (M.tfidf_weights, MS.TFIDF_WEIGHTS), (M.top_tfidf_terms, MS.TOP_TFIDF_TERMS),
    (M.mail_search, MS.MAIL_SEARCH), (M.mail_near_duplicates, MS.NEAR_DUPLICATE_PAIRS),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(job(spark, folder), folder, sql)
