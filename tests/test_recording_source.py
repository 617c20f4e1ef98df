"""The recordings data source over files made up for the test."""

import math
import os
import struct

from sparkprep.sources.recordings import RecordingFolder


def mat_file(name, values):
    """A little-endian Level 5 MAT file with one column of doubles."""
    def element(kind, data):
        return struct.pack("<II", kind, len(data)) + data + bytes(-len(data) % 8)

    return b"MATLAB 5.0".ljust(124) + struct.pack("<H", 0x100) + b"IM" + element(
        14, element(6, struct.pack("<II", 6, 0)) + element(5, struct.pack("<ii", len(values), 1)) + element(1, name.encode())
        + element(9, struct.pack(f"<{len(values)}d", *values)))


def put(folder, name, content, changed):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)
    os.utime(path, (changed, changed))


def test_batch_and_stream_give_the_same_rows(spark, scratch):
    spark.dataSource.register(RecordingFolder)
    folder, out = f"{scratch}/recordings", f"{scratch}/samples"
    put(folder, "a/IR014_1.mat", mat_file("X1_DE_time", [1.0, math.nan, math.inf]), 100)
    put(folder, "b/cut_1.mat", mat_file("X1_DE_time", [1.0, 2.0])[:-9], 100)
    put(folder, "b/notes.txt", b"not a recording", 100)

    def batch():
        return spark.read.format("recordings").load(folder)

    def stream():
        rows = spark.readStream.format("recordings").load(folder)
        rows.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start(out).awaitTermination()
        return spark.read.parquet(out)

    def rows(df):
        return sorted((os.path.relpath(r.path, folder), r.sample_idx or 0, str(r.value), r.error is None) for r in df.collect())

    first = [("a/IR014_1.mat", 0, "1.0", True), ("a/IR014_1.mat", 1, "nan", True), ("a/IR014_1.mat", 2, "inf", True), ("b/cut_1.mat", 0, "None", False)]
    assert rows(batch()) == rows(stream()) == first
    assert batch().rdd.getNumPartitions() == 2
    put(folder, "a/OR007_2.mat", mat_file("X9_DE_time", [5.0]), 200)
    # a restarted stream reads the new file only
    assert rows(batch()) == rows(stream()) == sorted([*first, ("a/OR007_2.mat", 0, "5.0", True)])
    assert spark.read.format("recordings").option("suffix", ".none").load(folder).count() == 0
