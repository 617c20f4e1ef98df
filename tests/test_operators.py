"""Operators on small rows built here, with known answers and odd cases."""

import math
import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkprep.functions import keyed_normal
from sparkprep.functions.bmp import pixel_stats
from sparkprep.operators import clean, features, images, profile, sampling, signals, stats, text
from sparkprep.sources import files as files_io


def one_col(spark, values, name="v", dtype="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, {name} {dtype}")


def test_outlier_summary_and_winsorize(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None])
    r = clean.outlier_summary(df, ["v"]).collect()[0]
    assert (r.lower, r.upper, r.n_outliers, r.pct_outliers) == (-1.0, 7.0, 1, 16.67)
    w = [x.v for x in clean.winsorize(df, ["v"]).orderBy("id").collect()]
    assert w == [1.0, 2.0, 3.0, 4.0, 7.0, None]


def test_coerce_numeric_needs_eighty_percent_of_all_rows(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(["1", "2", " 3 ", "4", "x"])], "id long, s string")
    assert dict(clean.coerce_numeric(df, ["id"]).dtypes)["s"] == "double"
    more = df.unionByName(spark.createDataFrame([(9, None)], "id long, s string"))
    assert dict(clean.coerce_numeric(more, ["id"]).dtypes)["s"] == "string"
    # '1d' is accepted by a plain cast but is not a decimal number
    odd = spark.createDataFrame([(0, "1d"), (1, "2"), (2, "3"), (3, "4"), (4, "5")], "id long, s string")
    got = [r.s for r in clean.coerce_numeric(odd, ["id"]).orderBy("id").collect()]
    assert got == [None, 2.0, 3.0, 4.0, 5.0]


def test_impute_median_and_mode(spark):
    df = spark.createDataFrame([(0, 1, "b"), (1, 4, "a"), (2, None, "b"), (3, None, "a"), (4, None, None)],
                               "id long, n long, c string")
    got = clean.impute_median(df, ["n"]).orderBy("id").collect()
    assert [r.n for r in got] == [1.0, 4.0, 2.5, 2.5, 2.5]
    got = clean.impute_mode(df, ["c"]).orderBy("id").collect()
    assert [r.c for r in got] == ["b", "a", "b", "a", "a"]
    empty = spark.createDataFrame([(0, None)], "id long, c string")
    assert clean.impute_mode(empty, ["c"]).collect()[0].c == "unknown"


def test_row_total_and_dominant_column(spark):
    df = spark.createDataFrame([(0, 1.0, 1.0), (1, None, None), (2, 2.0, None), (3, 1.0, 3.0)],
                               "id long, a double, b double")
    df = features.dominant_column(features.row_total(df, ["a", "b"], "t"), ["a", "b"], "d")
    rows = df.orderBy("id").collect()
    assert [r.t for r in rows] == [2.0, 0.0, 2.0, 4.0]
    assert [r.d for r in rows] == ["a", None, "a", "b"]


def test_quantile_bands_and_fallback(spark):
    got = features.quantile_bands(one_col(spark, [1.0, 2.0, 3.0, 4.0, 5.0, None]), "v",
                                  ["q1", "q2", "q3", "q4"], "mixed").orderBy("id").collect()
    assert [r.band for r in got] == ["q1", "q1", "q2", "q3", "q4", None]
    got = features.quantile_bands(one_col(spark, [1.0, 1.0, 1.0, 1.0, 5.0]), "v",
                                  ["q1", "q2", "q3", "q4"], "mixed").collect()
    assert {r.band for r in got} == {"mixed"}


def test_fixed_bands_are_right_closed(spark):
    df = one_col(spark, [0, 1, 12, 13, 100, 101], "age", "long")
    got = features.fixed_bands(df, "age", [0, 12, 18, 30, 45, 60, 100],
                               ["a", "b", "c", "d", "e", "f"], "band", "o").orderBy("id").collect()
    assert [r.band for r in got] == [None, "a", "a", "b", "f", None]
    assert [r.o for r in got] == [None, 1, 1, 2, 6, None]


def test_label_encode_first_appearance_with_null(spark):
    df = spark.createDataFrame([(0, "b"), (1, None), (2, "a"), (3, "b"), (4, "B ")], "id long, c string")
    got = features.label_encode(df, ["c"], "id").orderBy("id").collect()
    assert [r.c_label for r in got] == [0, 1, 2, 0, 3]


def test_one_hot_keeps_all_levels(spark):
    df = spark.createDataFrame([(0, "b"), (1, None), (2, "a")], "id long, c string")
    got = features.one_hot(df, ["c"], levels={"c": ["a", "b", "z"]}).orderBy("id").collect()
    assert [(r.c_a, r.c_b, r.c_z) for r in got] == [(False, True, False), (False, False, False),
                                                   (True, False, False)]


def test_histogram_edges_and_constant_range(spark):
    df = one_col(spark, [0.0, 1.0, 2.0, 3.0, 4.0]).withColumn("g", F.lit("x"))
    got = stats.histogram(df, "v", ["g"], 4).orderBy("bin").collect()
    assert [r["count"] for r in got] == [1, 1, 1, 2]
    df = one_col(spark, [3.0, 3.0]).withColumn("g", F.lit("x"))
    got = stats.histogram(df, "v", ["g"], 4).orderBy("bin").collect()
    assert [r["count"] for r in got] == [0, 0, 2, 0]
    assert (got[0].lower, got[-1].upper) == (2.5, 3.5)


def test_histogram_matches_numpy_on_awkward_values(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.uniform(0, 0.1, 500), 2)
    df = spark.createDataFrame([(float(v),) for v in values], "v double").withColumn("g", F.lit(1))
    got = [r["count"] for r in stats.histogram(df, "v", ["g"], 30).orderBy("bin").collect()]
    assert got == list(np.histogram(values, bins=30)[0])


def test_correlation_with_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] == 1.0 and got[("b", "b")] is None


@pytest.mark.parametrize("error", [1 / 20_000, 1 / 50])
def test_exact_quantiles_match_numpy(spark, monkeypatch, error):
    monkeypatch.setattr(stats, "SKETCH_ERROR", error)
    rng = np.random.default_rng(7)
    v = np.round(rng.normal(size=6000), 2)
    g = rng.integers(0, 5, size=6000)
    v[g == 1] = np.where(rng.random((g == 1).sum()) < 0.9, 3.25, v[g == 1])  # nine in ten values equal
    v[g == 2] = np.exp(v[g == 2] * 300)  # from tiny to huge
    v[(g == 3) & (v > 0)] = np.inf
    v[g == 4] = 1.0
    df = spark.createDataFrame(zip(g.tolist(), v.tolist()), "g int, v double").repartition(5)
    probs = {"least": 0.0, "a": 0.25, "b": 0.5, "c": 0.7, "d": 0.999, "most": 1.0}
    for r in stats.quantiles(df, "v", probs, ["g"]).collect() + stats.quantiles(df.where("g = 1"), "v", probs).collect():
        x = np.sort(v[g == r["g"]] if "g" in r else v[g == 1])
        assert r.n == len(x)
        for name, p in probs.items():
            lo, hi = x[math.floor(p * (len(x) - 1))], x[math.ceil(p * (len(x) - 1))]
            assert lo <= r[name] <= hi and (not np.isfinite(hi) or math.isclose(r[name], np.quantile(x, p), rel_tol=1e-12))


def test_quantiles_of_nan_and_nothing(spark):
    df = spark.createDataFrame([(1, 1.0), (1, float("nan")), (1, float("nan")), (2, None), (None, 4.0)], "g int, v double")
    got = {r.g: r for r in stats.quantiles(df, "v", {"low": 0.0, "mid": 0.5}, ["g"]).collect()}
    assert set(got) == {1, None}
    assert got[1].low == 1.0 and math.isnan(got[1].mid) and got[None].mid == 4.0
    assert stats.quantiles(df.where("g = 2"), "v", {"mid": 0.5}).first().asDict() == {"n": 0, "mid": None}


def test_sorted_positions_are_a_permutation(spark):
    df = spark.range(0, 2000).withColumn("k", (F.col("id") * 7919) % 2000).repartition(6)
    pos = stats.sorted_positions(df, [F.col("k").asc()]).collect()
    assert sorted(r._pos for r in pos) == list(range(2000))
    assert all(r._pos == r.k for r in pos)


def test_boxplot_whiskers_stay_outside_the_box(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0]).withColumn("g", F.lit("x"))
    r = stats.boxplot_stats(df, "v", ["g"]).collect()[0]
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.n_outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_noise_law_and_repeatability(spark):
    df = spark.range(0, 20000).withColumn("z", keyed_normal(42, F.lit("c"), F.col("id")))
    m = df.agg(F.avg("z"), F.stddev("z")).collect()[0]
    assert abs(m[0]) < 0.05 and abs(m[1] - 1) < 0.05
    again = spark.range(0, 20000).repartition(7).withColumn("z2", keyed_normal(42, F.lit("c"), F.col("id")))
    assert df.join(again, "id").where(F.col("z") != F.col("z2")).count() == 0


def test_samples_have_exact_sizes(spark):
    df = spark.range(0, 300).withColumn("cls", F.col("id") % 3).withColumn("key", F.col("id").cast("string"))
    assert sampling.sample_n(df, "key", 50, 42).count() == 50
    assert sampling.sample_n(df, "key", 500, 42).count() == 300
    per = sampling.stratified_sample(df, "cls", "key", 6, 0).groupBy("cls").count().collect()
    assert sorted(r["count"] for r in per) == [6, 6, 6]
    draws = sampling.audit_sample(df, "cls", "key", {0: [0, 1], 1: [2], 7: [3]}).collect()
    assert sorted((r.cls, r.draw) for r in draws) == [(0, 0), (0, 1), (1, 2)]


def test_recording_names(spark):
    files = spark.createDataFrame(
        [(1, "Normal_0.mat", ["__header__", "X1_FE_time", "X1_DE_time"]),
         (2, "IR007_1.mat", ["__header__", "X2_FE_time"]),
         (3, "B007_3.mat", ["X3_DE_time"]), (4, "B107_0.mat", ["X4_DE_time"]),
         (5, "OR007_1a.mat", ["X5_DE_time"])], "file_id long, file_name string, variables array<string>")
    got = {r.file_id: (r.label, r.load, r.channel) for r in signals.parse_recording_names(files).collect()}
    assert got[1] == ("Normal", 0, "X1_DE_time")
    assert got[2] == ("IR", 1, "X2_FE_time")
    assert got[3] == ("B", 3, "X3_DE_time")
    assert got[4][0] is None
    assert got[5] == ("OR", None, "X5_DE_time")


def test_segment_features_known_values(spark):
    seg = spark.createDataFrame([("r", "Normal", 0, float(v)) for v in [1, 2, 3, 4, 10]] +
                                [("r", "Normal", 0, float("nan")), ("r", "Normal", 0, None)],
                                "recording_id string, label string, load int, value double")
    r = signals.segment_features(seg).collect()[0]
    assert r.n_used == 5 and r.mean == 4 and r.peak == 10
    assert math.isclose(r.std, 3.162278, rel_tol=1e-6) and math.isclose(r.rms, 5.099020, rel_tol=1e-6)
    assert math.isclose(r.skewness, 1.138420, rel_tol=1e-6) and math.isclose(r.kurtosis, -0.212, abs_tol=1e-3)
    assert math.isclose(r.crest_factor, 1.961161, rel_tol=1e-6)


def test_power_spectrum_of_a_cosine(spark):
    seg = spark.createDataFrame([("r", "Normal", i, v) for i, v in enumerate([1.0, 0.0, -1.0, 0.0])],
                                "recording_id string, label string, sample_idx long, value double")
    got = signals.power_spectrum(seg, fs=4).orderBy("k").collect()
    assert [(r.freq_hz, round(r.power, 12)) for r in got] == [(0.0, 0.0), (1.0, 1.0), (2.0, 0.0)]


def test_leading_rows_keep_smallest_indexes_with_gaps_and_repeats(spark):
    rows = [(1, i, float(i)) for i in range(0, 40, 2)] + [(1, 4, 9.0), (2, 5, 1.0)]
    df = spark.createDataFrame(rows, "file_id long, sample_idx long, value double")
    got = signals.leading_rows(df, 3).collect()
    assert sorted((r.file_id, r.sample_idx) for r in got) == [(1, 0), (1, 2), (1, 4), (1, 4), (2, 5)]


def test_image_names(spark):
    files = spark.createDataFrame([("a/25_0_1_2017.jpg.chip.jpg",), ("25_0_2017.jpg.chip.jpg",),
                                   ("x_0_1_2017.jpg",), ("b/-3_+1_4.bmp",)], "path string")
    got = {r.path: (r.age, r.gender, r.race, r.reject_reason is None)
           for r in images.parse_image_names(files).collect()}
    assert got["a/25_0_1_2017.jpg.chip.jpg"] == (25, 0, 1, True)
    assert got["25_0_2017.jpg.chip.jpg"][3] is False
    assert got["x_0_1_2017.jpg"][3] is False
    assert got["b/-3_+1_4.bmp"] == (-3, 1, 4, True)


def bmp24(pixels_rgb):
    """A bottom-up 24-bit BMP of the given rows of (r, g, b), made up for the test."""
    h, w = len(pixels_rgb), len(pixels_rgb[0])
    stride = (w * 3 + 3) // 4 * 4
    body = b""
    for row in reversed(pixels_rgb):
        line = b"".join(bytes((b, g, r)) for r, g, b in row)
        body += line + b"\0" * (stride - len(line))
    header = b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54)
    dib = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + dib + body


def test_pixel_metrics_use_per_channel_std(spark):
    data = bmp24([[(255, 0, 0), (0, 0, 255)]])
    w, h, brightness, contrast = pixel_stats(data)
    assert (w, h) == (2, 1) and math.isclose(brightness, 85.0) and math.isclose(contrast, 85.0)
    assert pixel_stats(data[:-3]) is None
    assert pixel_stats(b"\x01\x02") is None
    assert pixel_stats(b"this is a text note, made up for the test") is None
    df = spark.createDataFrame([("ok.bmp", data), ("cut.bmp", data[:-3]), ("junk.bmp", b"\x01\x02")],
                               "path string, content binary")
    assert [r.path for r in images.image_metrics(df).collect()] == ["ok.bmp"]


def tiny_corpus(spark, counts):
    rows = [(f"d{i}", 0, *c) for i, c in enumerate(counts)]
    wide = spark.createDataFrame(rows, "doc string, label int, aa long, bb long, cc long")
    return text.term_matrix(wide, "doc", "label")


def test_reconstruct_text_and_tokens(spark):
    m = tiny_corpus(spark, [(5, 0, 1), (0, 0, 0)])
    got = {r.doc: r.text for r in text.reconstruct_text(m).collect()}
    assert got == {"d0": "aa aa aa cc", "d1": "empty"}
    q = spark.createDataFrame([(1, "Éé a_b x 12 straße don't")], "id long, text string")
    assert sorted(r.token for r in text.tokenize(q, "id").collect()) == sorted(["éé", "a_b", "12", "straße", "don"])


def test_tfidf_and_search_known_values(spark, scratch):
    docs = spark.createDataFrame([("d1", "aa aa bb"), ("d2", "aa cc"), ("d3", "bb")], "doc string, text string")
    toks = text.tokenize(docs, "doc")
    vocab = text.tfidf_vocabulary(toks, 3, "doc", min_df=1)
    idf = {r.term: r.idf for r in vocab.collect()}
    assert math.isclose(idf["aa"], 1.287682, rel_tol=1e-6) and math.isclose(idf["cc"], 1.693147, rel_tol=1e-6)
    w = {(r.doc, r.term): r.weight for r in text.tfidf_weights(toks, vocab, "doc").collect()}
    assert math.isclose(w[("d1", "aa")], 0.894427, rel_tol=1e-6)
    assert math.isclose(w[("d2", "cc")], 0.795961, rel_tol=1e-6) and w[("d3", "bb")] == 1.0
    weights = text.tfidf_weights(toks, vocab, "doc")
    q = text.tfidf_weights(text.tokenize(spark.createDataFrame([(1, "bb"), (2, "zz")], "qid long, text string"),
                                         "qid"), vocab, "qid")
    text.write_search_index(weights, "doc", f"{scratch}/index")
    hits = text.cosine_search(q, f"{scratch}/index", "qid", "doc", 5).orderBy("qid", "rank").collect()
    assert [(r.qid, r.doc, round(r.score, 6)) for r in hits] == [(1, "d3", 1.0), (1, "d1", 0.447214)]


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    base = rng.integers(0, 4, size=(30, 12))
    # made-up near copies: a few counts nudged, plus exact copies
    near = base[:8].copy()
    near[:, 0] += 1
    rows = np.vstack([base, near, base[:3]])
    weights_rows = []
    for i, r in enumerate(rows):
        nrm = math.sqrt(float((r * r).sum())) or 1.0
        weights_rows += [(f"m{i:02d}", f"t{j}", float(v) / nrm) for j, v in enumerate(r) if v]
    w = spark.createDataFrame(weights_rows, "doc string, term string, weight double")
    got = {(r.email_a, r.email_b): r.cosine for r in text.near_duplicate_pairs(w, "doc", 0.95).collect()}
    pdf = pd.DataFrame(weights_rows, columns=["doc", "term", "weight"])
    j = pdf.merge(pdf, on="term")
    j = j[j.doc_x < j.doc_y]
    j["p"] = j.weight_x * j.weight_y
    brute = j.groupby(["doc_x", "doc_y"]).p.sum()
    expected = {k: v for k, v in brute.items() if round(v, 9) >= 0.95}
    assert set(got) == set(expected) and len(expected) > 3
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9) for k in expected)


def test_conflicting_rows_are_quarantined(spark):
    wide = spark.createDataFrame([("a", 1, 1, 0), ("a", 1, 1, 0), ("b", 0, 2, None), ("b", 0, 3, None)],
                                 "doc string, label int, t1 long, t2 long")
    m = text.term_matrix(wide, "doc", "label")
    assert [r.doc for r in m.docs.collect()] == ["a"]
    assert {r.doc for r in m.quarantined.collect()} == {"b"} and m.quarantined.count() == 2
    assert m.missing.count() == 0 and m.counts.count() == 1


def test_describe_features_examples(spark):
    df = spark.createDataFrame([(3, 50.0, "x"), (1, 1215.2, None), (2, 123456789.0, "y"), (4, None, "x")],
                               "row_id long, d double, s string")
    got = {r.column_name: (r.distinct_count, r.examples) for r in profile.describe_features(df, "row_id").collect()}
    assert got["d"] == (3, "1215.2; 123456789.0; 50.0")
    assert got["s"] == (2, "y; x; x")


def mat_file(variables, compress: bool) -> bytes:
    """A little-endian Level 5 MAT file holding double matrices, made up for the test."""
    def element(typ, payload):
        pad = (-len(payload)) % 8
        return struct.pack("<II", typ, len(payload)) + payload + b"\0" * pad

    out = b"MATLAB 5.0 MAT-file, made up for a test".ljust(116, b" ") + b"\0" * 8 + struct.pack("<H", 0x0100) + b"IM"
    for name, arr in variables:
        arr = np.atleast_2d(np.asarray(arr, dtype="float64"))
        body = (element(6, struct.pack("<II", 6, 0)) + element(5, struct.pack("<ii", *arr.shape))
                + element(1, name.encode()) + element(9, arr.ravel(order="F").tobytes()))
        matrix = element(14, body)
        out += struct.pack("<II", 15, len(zlib.compress(matrix))) + zlib.compress(matrix) if compress else matrix
    return out


def test_read_signal_files_decodes_mat(spark, scratch):
    import os
    signal = np.sin(np.arange(50) / 3.0)
    os.makedirs(os.path.join(scratch, "rec"))
    with open(os.path.join(scratch, "rec", "IR007_s1_2.mat"), "wb") as fh:
        fh.write(mat_file([("X1_FE_time", np.ones((5, 1))), ("X1_DE_time", signal.reshape(-1, 1)),
                           ("X1RPM", [[1797.0]])], compress=True))
    with open(os.path.join(scratch, "rec", "Normal_s2_0.mat"), "wb") as fh:
        fh.write(mat_file([("grid", [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]])], compress=False))
    with open(os.path.join(scratch, "rec", "broken_s3_0.mat"), "wb") as fh:
        fh.write(b"not a mat file, made up for the test")
    df = files_io.read_signal_files(spark, os.path.join(scratch, "rec"))
    rows = df.orderBy("recording_id", "sample_idx").collect()
    ir = [r for r in rows if r.recording_id == "IR007_s1_2"]
    assert [r.variable for r in ir][:1] == ["X1_DE_time"] and (ir[0].label, ir[0].load) == ("IR", 2)
    assert np.allclose([r.value for r in ir], signal)
    grid = [r.value for r in rows if r.recording_id == "Normal_s2_0"]
    assert grid == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    broken = [r for r in rows if r.recording_id == "broken_s3_0"]
    assert len(broken) == 1 and broken[0].error and broken[0].value is None


def test_decoded_samples_keep_nan_and_infinity(spark):
    values = [1.0, np.nan, np.inf, -np.inf]
    content = mat_file([("X1_DE_time", np.array(values).reshape(-1, 1))], compress=True)
    files = spark.createDataFrame([("a/IR014_1.mat", bytearray(content))], "path string, content binary")
    found = [r.value for r in files_io.decoded_signals(files).orderBy("sample_idx").collect()]
    assert found[0] == 1.0 and found[1] is not None and math.isnan(found[1]) and found[2:] == values[2:]


def canon(df):
    """Rows of a DataFrame in a fixed order; NULL sorts first."""
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((x is not None, x if x is not None else 0) for x in t))


@pytest.mark.parametrize("parts", [1, 3, 13])
def test_results_do_not_depend_on_partitioning(spark, parts):
    rng = np.random.default_rng(5)
    rows = [(int(i), f"k{int(g)}", float(v) if i % 17 else None)
            for i, g, v in zip(range(1500), rng.integers(0, 4, 1500), np.round(rng.normal(size=1500), 1))]
    rows += rows[:40]  # repeated lines
    base = spark.createDataFrame(rows, "id long, g string, v double")
    ref = base.coalesce(1)
    for df in (base.repartition(parts),):
        assert canon(stats.quantiles(df, "v", {"a": 0.1, "b": 0.9}, ["g"])) == canon(
            stats.quantiles(ref, "v", {"a": 0.1, "b": 0.9}, ["g"]))
        assert canon(stats.histogram(df, "v", ["g"], 7)) == canon(stats.histogram(ref, "v", ["g"], 7))
        assert canon(clean.drop_duplicate_rows(df, "id")) == canon(clean.drop_duplicate_rows(ref, "id"))
        assert canon(sampling.sample_n(df, "id", 50, 42)) == canon(sampling.sample_n(ref, "id", 50, 42))


@pytest.mark.parametrize("dense_terms", [1024, 10])
def test_near_duplicates_across_blocks_of_vectors(spark, monkeypatch, dense_terms):
    for name, value in (("DENSE_TERMS_LIMIT", dense_terms), ("SMALL_BLOCK", 40), ("PRODUCT_ROWS", 16), ("PAIRS_AT_ONCE", 7)):
        monkeypatch.setattr(text, name, value)
    rng = np.random.default_rng(4)
    base = rng.random((60, 20)) * (rng.random((60, 20)) < 0.6) + np.eye(60, 20)
    unit = np.vstack([base, base + 0.12 * rng.random((60, 20)), base[:9]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    rows = [(int(i), f"t{j}", float(unit[i, j])) for i, j in zip(*np.nonzero(unit))]
    found = text.near_duplicate_pairs(spark.createDataFrame(rows, "doc long, term string, weight double"), "doc", 0.95).collect()
    close = unit @ unit.T
    expected = {(i, j) for i, j in zip(*np.nonzero(np.round(close, 9) >= 0.95)) if i < j}
    assert len(found) == len(expected) > 60 and {(r.email_a, r.email_b) for r in found} == expected
    assert all(math.isclose(r.cosine, close[r.email_a, r.email_b], rel_tol=1e-12) for r in found)
