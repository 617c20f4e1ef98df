"""Long passages that occur in an earlier document, found by anchors.

Documents are cut into blocks of ``BLOCK_WORDS`` words that do not overlap,
and the blocks are the index. Probes are the runs of as many words from
every position of a stretch that recurs often enough for each long match to
hold one probe that equals an indexed block. Around these hits, runs of
``WINDOW_WORDS`` words are compared, and those that repeat join to maximal
repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.llm.words import hash_words, in_parts, run_hashes, saved, texts_of
from sparkprep.sources.tables import read_table

WINDOW_WORDS = 50
BLOCK_WORDS = 8
#: A window holds at least one whole stretch of BLOCK_WORDS consecutive probes that begins at a multiple of this.
PROBE_PERIOD = WINDOW_WORDS - 2 * BLOCK_WORDS + 2
_ANCHORS = pa.schema([("anchor", pa.int64()), ("row", pa.int64()), ("at", pa.int32()), ("indexed", pa.bool_())])
_WINDOWS = pa.schema([("window", pa.int64()), ("row", pa.int64()), ("at", pa.int32())])


def _words(text: bytes | None) -> np.ndarray:
    words = (text or b"").split()
    return hash_words(words, len(words))


def _anchors(batches):
    """Indexed blocks and probes of each document of at least a window."""
    def rows(batch):
        for doc, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            words = _words(text)
            if len(words) < WINDOW_WORDS:
                continue
            runs = run_hashes(words, BLOCK_WORDS).view(np.int64)
            place = np.arange(len(runs), dtype=np.int32)
            for at, indexed in ((place[::BLOCK_WORDS], True), (place[place % PROBE_PERIOD < BLOCK_WORDS], False)):
                yield runs[at], np.full(len(at), doc), at, np.full(len(at), indexed)

    for batch in batches:
        yield from in_parts(rows(batch), _ANCHORS, 1_000_000)


def _windows(batches):
    """Every window that holds an anchor, for documents with their sorted anchor positions."""
    def rows(batch):
        for doc, text, at in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(2).to_pylist()):
            runs = run_hashes(_words(text), WINDOW_WORDS).view(np.int64)
            place = np.arange(len(runs))
            at = np.append(np.sort(np.array(at)), 2**40)
            near = place[at[np.searchsorted(at, place)] + BLOCK_WORDS <= place + WINDOW_WORDS]
            yield runs[near], np.full(len(near), doc), near.astype(np.int32)

    for batch in batches:
        yield from in_parts(rows(batch), _WINDOWS, 1_000_000)


def _cut(batches):
    """Texts without the words of their repeated windows; a copy of a whole text loses every window."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, at, copy in zip(texts_of(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            words = (text or b"").split()
            last = len(words) - WINDOW_WORDS + 1
            at = np.arange(max(0, last)) if copy else np.array(at or [], np.int64)
            cover = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + WINDOW_WORDS, minlength=len(words) + 1)
            left = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join([words[i] for i in left.tolist()]).decode())
        yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(counts, pa.int64()),
                               "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})


def shortened_texts(docs: DataFrame) -> DataFrame:
    """The documents that lose a passage which an earlier document has, and what is left of them.

    ``docs`` has doc_id and text. Each word of a run of ``WINDOW_WORDS`` words
    goes if the run also starts in a document with a smaller doc_id; runs are
    judged on the texts given. Returns doc_id, n_words, n_removed and kept_text
    (the words left, joined by one space). Documents that lose nothing are not
    returned, such as null and short texts. Repeated rows count as one
    document and are returned once; rows without a doc_id are neither compared
    nor returned. Other columns are not read.

    Only hashes of anchors are shuffled for all documents. A copy of a whole
    text is not compared further, since the first copy has all its windows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    same = Window.partitionBy("anchor")
    hits = (texts.mapInArrow(_anchors, _spark_schema(_ANCHORS))
            .select("row", "at", F.min("row").over(same).alias("a"), F.max("row").over(same).alias("b"),
                    F.max("indexed").over(same).alias("block"), F.min("indexed").over(same).alias("no_probe"))
            .where("a < b and block and not no_probe").groupBy("row").agg(F.collect_set("at").alias("at")))
    copies = texts.select("doc_id", F.xxhash64("text").alias("key"), F.octet_length("text").alias("bytes"))
    first = copies.groupBy("key", "bytes").agg(F.min("doc_id").alias("first"))
    copies = copies.join(first, ["key", "bytes"]).where("doc_id > first").select("doc_id", F.lit(True).alias("copy")).distinct()
    marks = hits.withColumnRenamed("row", "doc_id").join(copies, "doc_id", "left").select(
        "doc_id", F.when(F.col("copy").isNull(), F.col("at")).alias("at"), F.coalesce("copy", F.lit(False)).alias("copy"))
    marked = saved(texts.join(marks, "doc_id").dropDuplicates(["doc_id"]), "texts-with-anchors")

    windows = saved(marked.where("not copy").select("doc_id", "text", "at").mapInArrow(_windows, _spark_schema(_WINDOWS)), "windows")
    earliest = windows.groupBy("window").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last")
    repeated = (windows.join(earliest, "window").where("row > first").groupBy(F.col("row").alias("doc_id"))
                .agg(F.collect_set("at").alias("at")))
    return (marked.select("doc_id", "text", "copy").join(repeated, "doc_id", "left").where("copy or at is not null")
            .select("doc_id", "text", "at", "copy")
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string").where("n_removed > 0"))


def _spark_schema(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _digests(batches):
    for batch in batches:
        words = [(t or b"").split() for t in texts_of(batch.column(1))]
        yield pa.record_batch({
            "doc_id": batch.column(0), "n_words": pa.array([len(w) for w in words], pa.int64()),
            "sha256": pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words], pa.string())})


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of a folder without repeated passages.

    Returns doc_id, n_words, n_removed and kept_sha256, the digest of the kept
    words joined by one space.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    whole = docs.mapInArrow(_digests, "doc_id long, n_words long, sha256 string")
    cut = shortened_texts(docs).select("doc_id", "n_removed", F.sha2("kept_text", 256).alias("cut_sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))
