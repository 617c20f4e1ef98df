"""Inputs that once gave wrong results or none: odd numbers, names and constant columns."""

import pytest
from pyspark.sql import functions as F

from sparkprep.functions import to_number
from sparkprep.operators import features, profile, text
from sparkprep.plans import population

LINES = "row_id long, country string, continent string, income_group string, year long, pop_0_14 double, pop_15_64 double, pop_65_plus string, urban_pct double, notes string"


def test_a_number_ends_with_its_text(spark):
    rows = spark.createDataFrame([("12\n",), (" 12 ",), ("1e3",), ("1.5x",)], "t string")
    assert [r[0] for r in rows.select(to_number(F.col("t"))).collect()] == [None, 12.0, 1000.0, None]


def test_approximate_counts_include_the_empty_string(spark):
    rows = spark.createDataFrame([("", None), ("a", None), (None, None), ("a ", None)], "t string, u string")
    assert {r[0]: r[1] for r in profile.approx_distinct_counts(rows).collect()} == {"t": 3, "u": 0}


def test_indicator_names_differ_in_more_than_case(spark, scratch):
    rows = spark.createDataFrame([("Asia",), ("asia",), (None,)], "c string")
    found = features.one_hot(rows, ["c"])
    assert found.columns == ["c_Asia", "c_asia_2"]
    found.write.parquet(scratch + "/out")
    assert sorted(map(tuple, spark.read.parquet(scratch + "/out").collect())) == [(False, False), (False, True), (True, False)]


@pytest.mark.parametrize("name, expected", [("country", "country"), ("Country", "Country"), ("name", "name"), ("place", "place")])
def test_entity_column_comes_from_the_table(spark, scratch, name, expected):
    lines = spark.createDataFrame([(i, f"c{i}", "x", "y", 2000, 1.0, 2.0 * i, "3", 4.0, None) for i in range(5)], LINES)
    lines.withColumnRenamed("country", name).write.parquet(scratch + "/population_by_age.parquet")
    assert population.detect_entity_column(spark, scratch).first()[0] == expected


def test_histograms_of_a_constant_measure(spark, scratch):
    lines = spark.createDataFrame([(i, "c", "x", "y", 2000, 1.0, 2.0, "3", 4.0, None) for i in range(5)], LINES)
    lines.write.parquet(scratch + "/population_by_age.parquet")
    assert {r.series for r in population.compare_histograms(spark, scratch).collect()} == {"before"}


def test_near_duplicates_do_not_depend_on_row_order(spark):
    weights = spark.range(60).select(F.col("id").alias("doc"), F.explode(F.sequence(F.lit(0), F.lit(9))).alias("t")).selectExpr(
        "doc", "concat('t', t) term", "1 + (doc % 30) * t / 7D w")
    norms = weights.groupBy("doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("n"))
    unit = lambda parts: weights.repartition(parts, F.rand(parts)).join(norms, "doc").selectExpr("doc", "term", "w / n weight")
    found = [text.near_duplicate_pairs(unit(n), "doc", 0.999999).count() for n in (1, 7)]
    assert found[0] == found[1] >= 30


def mat_file(compressed, *variables):
    """A little-endian Level 5 MAT file of 16-bit matrices, made up for the test."""
    import struct
    import zlib

    def element(kind, data):
        return struct.pack("<II", kind, len(data)) + data + bytes(-len(data) % 8)

    out = b"MATLAB 5.0".ljust(124) + struct.pack("<H", 0x100) + b"IM"
    for name, rows in variables:
        values = [row[c] for c in range(len(rows[0])) for row in rows]
        body = element(14, element(6, struct.pack("<II", 6, 0)) + element(5, struct.pack("<ii", len(rows), len(rows[0])))
                       + element(1, name.encode()) + element(3, struct.pack(f"<{len(values)}h", *values)))
        packed = zlib.compress(body)
        out += struct.pack("<II", 15, len(packed)) + packed if compressed else body
    return out


def test_recordings_decode_whole_or_not_at_all(spark, scratch):
    from sparkprep.plans import vibration
    good = [mat_file(c, ("X1_FE_time", [[9]]), ("X1_DE_time", [[1, 2], [3, 4]])) for c in (False, True)]
    files = [("a/IR014_1.mat", good[0]), ("b/IR014_1.mat", good[1]), ("a/junk_1.mat", good[0]), ("a/IR014_1.MAT", good[0]), ("a/B007_x.mat", b"")]
    files += [(f"cut/OR{n}_{k}_1.mat", g[:n]) for k, g in enumerate(good) for n in range(129, len(g))]
    spark.createDataFrame([(p, bytearray(b)) for p, b in files], "path string, content binary").write.parquet(scratch + "/recording_uploads.parquet")
    found = sorted((r.path, r.label, r.load, r.sample_idx, r.value) for r in vibration.signal_decode(spark, scratch).collect())
    whole = [r for r in found if not r[0].startswith("cut/")]
    assert whole == [(p, "IR", 1, i, float(i + 1)) for p in ("a/IR014_1.mat", "b/IR014_1.mat") for i in range(4)]
    # a cut between two variables leaves a shorter but valid file
    assert len({r[0] for r in found}) <= 4
