"""Plan checks: no job pairs every row with every row, and Python runs only
as Arrow batches (never row at a time)."""

import os

import pytest

from sparkprep.plans import faces, mail, population, vibration
from sparkprep.streaming import photos as photo_stream
from sparkprep.streaming import vibration as vibration_stream

JOBS = [
    population.coerce_numeric, population.impute_median, population.impute_mode, population.winsorize,
    population.quantile_bands, population.add_noise, population.label_encode, population.combine_categories,
    population.filter_by_total_quantile, population.filter_above_median, population.basic_info,
    population.describe_features, population.missing_map, population.category_catalog,
    population.numeric_summary, population.drop_duplicate_rows, population.outlier_summary,
    population.histogram, population.boxplot_stats, population.correlation_matrix, population.pair_density,
    population.rare_categories, population.top_categories, population.sorted_series,
    population.compare_histograms, population.approx_distinct_counts, population.prepare_population_table,
    population.one_hot,
    vibration.vibration_ingest, vibration.recording_inventory, vibration.representative_recordings,
    vibration.leading_segment, vibration.signal_features, vibration.nonfinite_share,
    vibration.signal_outlier_share, vibration.approx_signal_outlier_share, vibration.power_spectrum,
    vibration.amplitude_density, vibration.signal_snr, vibration.rms_by_class_and_load,
    vibration.feature_boxplot_by_class, vibration_stream.vibration_incremental_ingest,
    faces.face_catalog_ingest, faces.class_balance, faces.race_balance, faces.age_histogram_by_gender,
    faces.age_band_gender_crosstab, faces.age_band_gender_pct, faces.audit_sample, faces.sample_n,
    faces.stratified_sample, faces.image_metrics, faces.image_quality_gate,
    faces.brightness_contrast_histograms, faces.duplicate_photo_content, photo_stream.photo_stream_quality_gate,
    mail.mail_matrix_ingest, mail.reconstruct_text, mail.document_length_summary, mail.class_term_totals,
    mail.frequent_terms, mail.vocabulary_overlap, mail.top_term_means, mail.tfidf_weights,
    mail.top_tfidf_terms, mail.mail_search, mail.mail_near_duplicates,
    population.row_total, population.dominant_column, population.detect_entity_column,
    population.missing_summary, population.duplicate_summary, population.preview,
    population.population_report, population.population_csv_export,
    vibration.approx_class_medians, vibration.class_feature_means, vibration.vibration_report,
    vibration_stream.vibration_stream_features, vibration_stream.vibration_stream_quality,
    faces.map_codes, faces.fixed_age_bands, faces.filter_cohort, faces.resolution_counts,
    faces.face_image_report,
    mail.mail_class_balance, mail.document_lengths, mail.document_length_summary,
    mail.length_histogram_by_class, mail.top_terms, mail.token_counts, mail.tfidf_vocabulary,
    mail.matrix_sparsity, mail.mail_text_report,
]

# Jobs that hand Arrow batches to Python: pixel decoding, the FFT of a
# bounded segment, and formatting three example values per column.
ARROW_JOBS = {"image_metrics", "image_quality_gate", "brightness_contrast_histograms", "resolution_counts",
              "power_spectrum", "describe_features", "photo_stream_quality_gate"}


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j in JOBS])
def test_plan_has_no_all_pairs_join_or_row_udf(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if "ArrowEvalPython" in plan or "FlatMapGroupsInPandas" in plan:
        assert job.__name__ in ARROW_JOBS
