"""Jobs whose output is random, approximate or a summary, checked against
brute force over the same tables or against the laws they must obey."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from sparkprep.functions.bmp import pixel_stats
from sparkprep.plans import faces, mail, population, vibration, vibration_sql
from sparkprep.plans.faces_sql import CATALOG

SCALES = ["odd", "sf0.001"]


def folder(data_root, scale):
    return os.path.join(data_root, scale)


def table(path, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{path}/{name}.parquet')").df()


def sql(path, query):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("population_by_age", "vibration_samples", "signal_files", "face_photos", "mail_word_matrix"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con.execute(query).df()


@pytest.mark.parametrize("scale", SCALES)
def test_noise_has_the_stated_spread(spark, data_root, scale):
    df = population.add_noise(spark, folder(data_root, scale)).toPandas()
    for c in ("pop_0_14", "pop_15_64"):
        s = df[c].dropna().std(ddof=1)
        z = ((df[c + "_noisy"] - df[c]) / (0.03 * s)).dropna()
        assert abs(z.mean()) < 0.15 and abs(z.std() - 1) < 0.15
        assert (df[c].isna() == df[c + "_noisy"].isna()).all()


@pytest.mark.parametrize("scale", SCALES)
def test_compare_histograms_cover_each_series(spark, data_root, scale):
    path = folder(data_root, scale)
    h = population.compare_histograms(spark, path).toPandas()
    noisy = population.add_noise(spark, path).toPandas()
    for series, col in (("before", "pop_0_14"), ("after", "pop_0_14_noisy")):
        part = h[h.series == series].sort_values("bin")
        assert len(part) == 25 and part["count"].sum() == noisy[col].notna().sum()
        assert math.isclose(part.lower.iloc[0], noisy[col].min()) and math.isclose(part.upper.iloc[-1], noisy[col].max())


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    path = folder(data_root, scale)
    raw = table(path, "population_by_age")
    got = {r.column_name: r.approx_distinct for r in population.approx_distinct_counts(spark, path).collect()}
    for c in raw.columns:
        exact = raw[c].dropna().nunique()
        assert abs(got[c] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quartiles_are_pooled_values_of_close_rank(spark, data_root, scale):
    path = folder(data_root, scale)
    rec = sql(path, vibration_sql.RECORDINGS)
    rec = rec[np.isfinite(rec.value.astype("float64"))]
    for r in vibration.approx_class_medians(spark, path).collect():
        x = np.sort(rec[rec.label == r.label].value.to_numpy(dtype="float64"))
        assert r.n_finite == len(x)
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            lo, hi = np.searchsorted(x, q, "left"), np.searchsorted(x, q, "right")
            assert hi > lo, "quartile is not a pooled value"
            assert lo - 0.001 * len(x) - 1 <= p * len(x) <= hi + 0.001 * len(x) + 1
    for r in vibration.approx_signal_outlier_share(spark, path).collect():
        x = rec[rec.label == r.label].value.to_numpy(dtype="float64")
        assert math.isclose(r.lower, r.q1 - 3 * (r.q3 - r.q1)) and math.isclose(r.upper, r.q3 + 3 * (r.q3 - r.q1))
        assert r.n_outside == int(((x < r.lower) | (x > r.upper)).sum())


@pytest.mark.parametrize("scale", SCALES)
def test_photo_samples_have_exact_sizes_and_catalog_values(spark, data_root, scale):
    path = folder(data_root, scale)
    cat = sql(path, CATALOG)
    s = faces.sample_n(spark, path).toPandas()
    assert len(s) == min(500, len(cat)) and s.path.is_unique
    assert s.merge(cat, on=["path", "age", "gender", "race"]).shape[0] == len(s)
    strat = faces.stratified_sample(spark, path).toPandas()
    for g, size in cat.groupby("gender_name").size().items():
        assert (strat.gender_name == g).sum() == min(6, size)
    audit = faces.audit_sample(spark, path).toPandas()
    cohort = cat[(cat.age > 10) & (cat.age < 70)]
    for _, r in audit.iterrows():
        assert r.draw in (range(0, 6) if r.gender == 0 else range(6, 12))
        assert ((cohort.path == r.path) & (cohort.gender == r.gender)).any()


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_photos_equal_grouping_by_bytes(spark, data_root, scale):
    path = folder(data_root, scale)
    cat = sql(path, CATALOG)
    photos = table(path, "face_photos")[["path", "content"]].merge(cat, on="path")
    photos["key"] = photos.content.map(bytes)
    expected = {}
    for _, grp in photos.groupby("key"):
        if len(grp) > 1:
            agree = len(grp[["age", "gender", "race"]].drop_duplicates()) == 1
            for p in grp.path:
                expected[p] = (min(grp.path), len(grp), agree)
    got = {r.path: (r.group_path, r.n_copies, r.labels_agree)
           for r in faces.duplicate_photo_content(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_image_metrics_and_report_agree(spark, data_root, scale):
    path = folder(data_root, scale)
    cat = sql(path, CATALOG)
    photos = table(path, "face_photos").merge(cat[["path"]], on="path")
    expected = {p: pixel_stats(bytes(c)) for p, c in zip(photos.path, photos.content)}
    expected = {p: v for p, v in expected.items() if v is not None}
    got = {r.path: (r.width, r.height, r.brightness, r.contrast) for r in faces.image_metrics(spark, path).collect()}
    assert got.keys() == expected.keys()
    gate = faces.image_quality_gate(spark, path).collect()[0]
    report = faces.face_image_report(spark, path).collect()[0]
    assert report.n_measured == gate.n_measured == len(got)
    assert report.n_images == len(cat) and report.n_male == (cat.gender == 0).sum()
    if gate.n_measured:
        assert math.isclose(report.pass_pct, round(100 * gate.pass_all / gate.n_measured, 1), abs_tol=0.051)


@pytest.mark.parametrize("scale", SCALES)
def test_top_term_means_by_brute_force(spark, data_root, scale):
    path = folder(data_root, scale)
    wide = table(path, "mail_word_matrix").drop_duplicates()
    keep = wide.email_no.value_counts()
    wide = wide[wide.email_no.isin(keep[keep == 1].index)]
    terms = [c for c in wide.columns if c not in ("email_no", "prediction")]
    ordered = []
    for label in (1, 0):
        part = wide[wide.prediction == label]
        totals = [(-int(part[t].fillna(0).sum()), i, t) for i, t in enumerate(terms)]
        ordered += [t for _, _, t in sorted(totals)[:10]]
    listed = list(dict.fromkeys(ordered))[:15]
    got = mail.top_term_means(spark, path).orderBy("position").collect()
    assert [r.term for r in got] == listed
    for r in got:
        for label, value in ((1, r.spam_mean), (0, r.ham_mean)):
            col = wide[wide.prediction == label][r.term]
            expect = col.sum() / col.notna().sum() if col.notna().sum() else None
            assert (value is None and expect is None) or math.isclose(value, expect)


@pytest.mark.parametrize("scale", SCALES)
def test_csv_export_reads_back_the_prepared_rows(spark, data_root, scale):
    path = folder(data_root, scale)
    back = population.population_csv_export(spark, path)
    prepared = population.prepare_population_table(spark, path).select(*back.columns)
    assert back.exceptAll(prepared).count() == 0 and prepared.exceptAll(back).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_reports_agree_with_their_parts(spark, data_root, scale):
    path = folder(data_root, scale)
    v = vibration.vibration_report(spark, path).collect()[0]
    means = {r.label: r for r in vibration.class_feature_means(spark, path).collect()}
    assert v.sampling_rate_hz == 12000 and v.n_recordings == sum(v.recordings_per_class.values())
    for label, r in means.items():
        if r.mean_rms is not None:
            assert math.isclose(v.mean_rms[label], round(r.mean_rms, 4), abs_tol=1e-9)
    t = mail.mail_text_report(spark, path).collect()[0]
    assert t.tfidf_docs == t.n_docs and t.tfidf_terms == mail.tfidf_vocabulary(spark, path).count()
    overlap = pd.DataFrame([r.asDict() for r in mail.vocabulary_overlap(spark, path).collect()])
    assert t.spam_only_terms == (overlap.grp == "only_spam").sum()
    p = population.population_report(spark, path).collect()[0]
    assert p.prepared_rows == p.raw_rows - p.duplicates_removed and p.entity_column == "country"
    assert p.numeric_columns == ["pop_0_14", "pop_15_64", "pop_65_plus", "urban_pct", "year"]


@pytest.mark.parametrize("scale", SCALES)
def test_describe_features_by_brute_force(spark, data_root, scale):
    path = folder(data_root, scale)
    raw = table(path, "population_by_age").sort_values("row_id")
    got = {r.column_name: r for r in population.describe_features(spark, path).collect()}
    assert set(got) == set(raw.columns) - {"row_id"}
    for c in got:
        values = raw[c].dropna()
        assert got[c].distinct_count == values.nunique()
        first = values.head(3).tolist()
        text = [repr(float(v)) if raw[c].dtype.kind == "f" else str(int(v)) if raw[c].dtype.kind in "iu" else v
                for v in first]
        assert got[c].examples == "; ".join(text)


def test_every_stage_of_the_prepared_table_leaves_its_figures(spark, data_root, scratch):
    raw = population.raw(spark, f"{data_root}/odd")
    prepared = population.prepare(raw, f"{scratch}/population")
    stages = prepared.stages.orderBy("position").collect()
    assert [s.stage for s in stages] == [
        "raw", "numbers parsed", "total_population added", "population_band added", "dominant_age_group added", "medians filled in",
        "modes filled in", "repeated lines dropped", "outliers clipped", "pop_0_14_noisy added", "pop_15_64_noisy added",
        "pop_0_14_band added", "demographic_profile added"]
    table = prepared.table.toPandas()
    assert (stages[-1].rows, stages[-1].columns, stages[-1].null_cells) == (*table.shape, table.isna().sum().sum())
    first = raw.toPandas()
    assert (stages[0].rows, stages[0].columns, stages[0].null_cells) == (*first.shape, first.isna().sum().sum())
    parsed = population.clean.coerce_numeric(raw, exclude=["row_id"]).toPandas()
    assert stages[1].null_cells == parsed.isna().sum().sum() > stages[5].null_cells > stages[6].null_cells
