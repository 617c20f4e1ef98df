"""Stream jobs survive stops and restarts and end equal to the batch jobs.

The sample rows and file names are made up for the test: three arrival
files, a late copy of a sample, a repeated delivery, and a file that is only
catalogued after its samples arrived.
"""

import datetime as dt
import glob
import math
import os
import shutil

from pyspark.sql import functions as F

from sparkprep.operators import signals as S
from sparkprep.sources import files as file_io
from sparkprep.sources.tables import SAMPLES_SCHEMA, SIGNAL_FILES_SCHEMA
from sparkprep.streaming import vibration as stream
from sparkprep.streaming.common import latest

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def catalog_rows(with_late_file: bool):
    rows = [(1, "Normal_s1_0.mat", "p/Normal_s1_0.mat", ["__header__", "X1_DE_time", "X1_FE_time"], None, None, T0),
            (2, "IR007_s2_1.mat", "p/IR007_s2_1.mat", ["X2_FE_time", "X2_DE_time"], None, None, T0),
            (3, "calib_s3_0.mat", "p/calib_s3_0.mat", ["X3_DE_time"], None, None, T0)]
    if with_late_file:
        rows.append((4, "OR007_s4_2.mat", "p/OR007_s4_2.mat", ["X4_DE_time"], None, None, T0))
    return rows


def sample_batches():
    def s(f, var, i, v, minutes):
        return (f, var, i, v, T0 + dt.timedelta(minutes=minutes))
    first = [s(1, "X1_DE_time", i, float(i % 5), i) for i in range(0, 30)] + \
            [s(1, "X1_FE_time", i, 9.0, i) for i in range(0, 30)] + \
            [s(2, "X2_DE_time", i, float(-i), i) for i in range(5, 25)] + \
            [s(4, "X4_DE_time", i, 1.5, i) for i in range(0, 10)]
    second = [s(1, "X1_DE_time", 3, 99.0, 200),          # re-delivered later with another value
              s(2, "X2_DE_time", 2, float("nan"), 300),  # late sample with a smaller index
              s(2, "X2_DE_time", 2, None, 300),          # its repeat, NULL sorts after NaN
              s(3, "X3_DE_time", 0, 1.0, 301)]
    third = [s(2, "X2_DE_time", i, 0.5, 400 + i) for i in range(25, 40)] + \
            [s(4, "X4_DE_time", i, 2.5, 500) for i in range(10, 14)]
    return [first, second, third]


def test_stream_resumes_and_matches_batch(spark, scratch):
    landing, files_path, out = (os.path.join(scratch, x) for x in ("landing", "files", "out"))
    batches = sample_batches()
    spark.createDataFrame(catalog_rows(False), SIGNAL_FILES_SCHEMA).write.parquet(files_path)
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, SAMPLES_SCHEMA).coalesce(1).write.parquet(f"{landing}/part{i}")
    stream.run_sample_stream(spark, landing, files_path, out, keep_features=True, segment=8,
                             max_files_per_trigger=1)
    assert latest(spark, f"{out}/held", SAMPLES_SCHEMA).count() == 10
    # the catalog learns of file 4 and a third file lands; the job restarts
    spark.createDataFrame(catalog_rows(True), SIGNAL_FILES_SCHEMA).write.mode("overwrite").parquet(files_path)
    spark.createDataFrame(batches[2], SAMPLES_SCHEMA).coalesce(1).write.parquet(f"{landing}/part2")
    stream.run_sample_stream(spark, landing, files_path, out, keep_features=True, segment=8,
                             max_files_per_trigger=1)
    # a run with nothing new changes nothing
    stream.run_sample_stream(spark, landing, files_path, out, keep_features=True, segment=8)

    every = spark.createDataFrame([r for b in batches for r in b], SAMPLES_SCHEMA)
    catalog = S.parse_recording_names(spark.createDataFrame(catalog_rows(True), SIGNAL_FILES_SCHEMA))
    rows = S.channel_samples(every, S.accepted_files(catalog))
    expected = S.dedupe_samples(rows).select(*stream.RECORDING_COLUMNS)
    got = stream.written_recordings(spark, out)
    assert got.count() == expected.count() == 30 + 36 + 14
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.where("file_id = 1 and sample_idx = 3").collect()[0].value == 3.0
    assert math.isnan(got.where("file_id = 2 and sample_idx = 2").collect()[0].value)  # NaN beats NULL

    feats = stream.stream_features(spark, out)
    batch_feats = S.segment_features(S.leading_segment(rows, 8)).select(*stream.FEATURES_SCHEMA.names)
    assert feats.exceptAll(batch_feats).count() == 0 and batch_feats.exceptAll(feats).count() == 0

    quality = {(r.label, r.n_samples, r.n_nonfinite) for r in
               stream.stream_quality(spark, out).groupBy("label").agg(
                   F.sum("n_samples").alias("n_samples"), F.sum("n_nonfinite").alias("n_nonfinite")).collect()}
    assert quality == {("Normal", 30, 0), ("IR", 36, 1), ("OR", 14, 0)}


def test_late_catalog_and_winning_copies_match_batch(spark, scratch):
    landing, files_path, out = (os.path.join(scratch, x) for x in ("landing", "files", "out"))
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    many = [(i, f"Normal_s{i}_0.mat", "p", ["X_DE_time"], None, None, T0) for i in range(100, 5100)]
    batches = [[(1, "X1_DE_time", 0, 5.0, at(90)), (1, "X1_DE_time", 1, float("nan"), at(90)), (4, "X4_DE_time", 0, 1.5, at(1))]
               + [(f[0], "X_DE_time", 0, 1.0, at(0)) for f in many],
               [(1, "X1_DE_time", 0, 3.0, at(90)),   # same arrival time, smaller value
                (1, "X1_DE_time", 1, 7.0, at(10)),   # an earlier copy that lands later
                (100, "X_DE_time", 0, 0.5, at(60))]]  # a later copy, which loses
    spark.createDataFrame(catalog_rows(False) + many, SIGNAL_FILES_SCHEMA).write.parquet(files_path)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SAMPLES_SCHEMA).coalesce(1).write.parquet(f"{landing}/part{i}")
        stream.run_sample_stream(spark, landing, files_path, out, keep_features=True, segment=8)
    # file 4 is catalogued after the last sample
    catalog = spark.createDataFrame(catalog_rows(True) + many, SIGNAL_FILES_SCHEMA)
    catalog.write.mode("overwrite").parquet(files_path)
    for _ in range(2):
        stream.run_sample_stream(spark, landing, files_path, out, keep_features=True, segment=8)

    every = spark.createDataFrame([r for b in batches for r in b], SAMPLES_SCHEMA)
    rows = S.channel_samples(every, S.accepted_files(S.parse_recording_names(catalog)))
    expected = {tuple(r) for r in S.dedupe_samples(rows).select(*stream.RECORDING_COLUMNS).collect()}
    got = [tuple(r) for r in stream.written_recordings(spark, out).collect()]
    assert len(got) == len(expected) == 5003 and set(got) == expected
    assert {r[-1] for r in got if r[1] == 1} == {3.0, 7.0} and any(r[1] == 4 for r in got)
    feats = {r.recording_id: r.mean for r in stream.stream_features(spark, out).collect()}
    assert feats["Normal_s1_0"] == 5.0 and feats["OR007_s4_2"] == 1.5 and len(feats) == 5002
    quality = {(r.label, r.hour.hour - T0.hour): (r.n_samples, r.n_nonfinite) for r in stream.stream_quality(spark, out).collect()}
    assert quality == {("Normal", 0): (5001, 0), ("Normal", 1): (1, 0), ("OR", 0): (1, 0)}


def test_csv_round_trip_keeps_null_and_empty_apart(spark, scratch):
    # made-up rows with commas, quotes, line breaks, an empty string and a NULL
    rows = [(1, 'a, "quoted"\nline', 1.5), (2, "", None), (3, None, -0.25), (4, "ünï", 1e20)]
    df = spark.createDataFrame(rows, "id long, s string, x double")
    path = os.path.join(scratch, "csv")
    file_io.write_csv(df, path)
    back = file_io.read_csv_typed(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    raw = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                  for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert not raw.startswith("﻿") and '""' in raw


def test_csv_reader_infers_types(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("name,n,x,d\nA,1,2.5,2020-01-01\nB,NA,,2020-01-02\nC,3,1e3,x\n")
    df = file_io.read_csv(spark, path)
    assert dict(df.dtypes) == {"name": "string", "n": "bigint", "x": "double", "d": "string"}
    assert [r.n for r in df.orderBy("name").collect()] == [1, None, 3]


def test_photo_stream_resumes_and_counts_per_day(spark, scratch):
    # made-up photo files: two valid bitmaps, a cut-short one, a text note
    # with an image name, an unparsable name and a file of another type
    from sparkprep.sources.tables import PHOTOS_SCHEMA
    from sparkprep.streaming import photos
    from test_operators import bmp24

    good = bmp24([[(x * 4, y * 4, 100) for x in range(60)] for y in range(60)])
    grey = bmp24([[(128, 128, 128)] * 20 for _ in range(20)])
    day1, day2 = dt.datetime(2026, 3, 1, 23, 30), dt.datetime(2026, 3, 2, 0, 30)
    first = [("f/25_0_1_1.jpg.chip.bmp", day1, len(good), good),
             ("f/30_1_2_2.bmp", day1, len(grey), grey),
             ("f/40_1_0_3.bmp", day1, 10, good[:-7]),
             ("f/x_1_0_4.bmp", day1, 4, b"abcd")]
    second = [("f/50_0_4_5.bmp", day2, len(good), good),
              ("f/60_1_4_6.bmp", day2, 30, b"a text note, made up for the test"),
              ("f/readme.txt", day2, 3, b"abc")]
    landing, out = os.path.join(scratch, "photos"), os.path.join(scratch, "out")
    spark.createDataFrame(first, PHOTOS_SCHEMA).coalesce(1).write.parquet(f"{landing}/part0")
    photos.run_photo_stream(spark, landing, out)
    spark.createDataFrame(second, PHOTOS_SCHEMA).coalesce(1).write.parquet(f"{landing}/part1")
    photos.run_photo_stream(spark, landing, out)
    photos.run_photo_stream(spark, landing, out)
    got = {(r.day.isoformat(), r.n_files, r.n_catalogued, r.n_decoded, r.pass_all)
           for r in photos.day_counts(spark, out).collect()}
    # the gradient images pass every gate; the grey one is flat and small
    assert got == {("2026-03-01", 4, 3, 2, 1), ("2026-03-02", 3, 2, 1, 1)}
    catalog = spark.read.parquet(f"{out}/catalog")
    assert catalog.count() == 5 and catalog.select("path").distinct().count() == 5


def test_photo_stream_reads_a_table_of_several_files(spark, scratch):
    from sparkprep.sources.tables import PHOTOS_SCHEMA
    from sparkprep.streaming import photos

    # made-up files that are no photos
    rows = [(f"f/{i}.txt", T0 + dt.timedelta(days=i % 2), 3, b"abc") for i in range(5)]
    spark.createDataFrame(rows, PHOTOS_SCHEMA).repartition(2).write.parquet(f"{scratch}/face_photos.parquet")
    got = {(r.day.day, r.n_files, r.n_catalogued) for r in photos.photo_stream_quality_gate(spark, scratch).collect()}
    assert got == {(1, 3, 0), (2, 2, 0)}


def vibration_tables(spark, folder):
    """The made-up samples and their catalog as tables of several files each."""
    rows = [r for batch in sample_batches() for r in batch]
    spark.createDataFrame(catalog_rows(True), SIGNAL_FILES_SCHEMA).repartition(2).write.parquet(f"{folder}/signal_files.parquet")
    spark.createDataFrame(rows, SAMPLES_SCHEMA).repartition(3).write.parquet(f"{folder}/vibration_samples.parquet")


def test_incremental_ingest_reads_a_table_of_several_files(spark, scratch):
    from sparkprep.plans.vibration import vibration_ingest

    vibration_tables(spark, scratch)
    got, expected = (job(spark, scratch) for job in (stream.vibration_incremental_ingest, vibration_ingest))
    assert got.count() == 30 + 36 + 14
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_stream_quality_reads_a_table_of_several_files(spark, scratch):
    vibration_tables(spark, scratch)
    got = stream.vibration_stream_quality(spark, scratch).groupBy("label").agg(F.sum("n_samples"), F.sum("n_nonfinite")).collect()
    assert {tuple(r) for r in got} == {("Normal", 30, 0), ("IR", 36, 1), ("OR", 14, 0)}


def test_stream_quality_reads_files_of_any_name(spark, scratch):
    vibration_tables(spark, f"{scratch}/written")
    os.makedirs(f"{scratch}/vibration_samples.parquet")
    shutil.copytree(f"{scratch}/written/signal_files.parquet", f"{scratch}/signal_files.parquet")
    assert stream.vibration_stream_quality(spark, scratch).collect() == []  # a table without files
    for i, part in enumerate(glob.glob(f"{scratch}/written/vibration_samples.parquet/*.parquet")):
        shutil.copy(part, f"{scratch}/vibration_samples.parquet/00000{i}_0")
    got = stream.vibration_stream_quality(spark, scratch).groupBy("label").agg(F.sum("n_samples"), F.sum("n_nonfinite")).collect()
    assert {tuple(r) for r in got} == {("Normal", 30, 0), ("IR", 36, 1), ("OR", 14, 0)}
