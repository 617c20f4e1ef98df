"""Benchmark items found in documents by greedy string tiling.

Words shared in runs of ``SEED_WORDS`` bring a document and an item together.
The longest common runs are then marked one after another, never twice over
the same word, so that an item is found whatever the order of its passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.words import hash_words, plain_words, run_hashes, saved
from sparkprep.sources.tables import read_table

SEED_WORDS = 5
LEAST_COVERAGE = 0.75
#: Seeds that a task passes on at once.
SEEDS_TOGETHER = 200_000


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words in lower case and without punctuation."""
    words = plain_words(text)
    return hash_words(words, len(words))


def tiled_words(i: np.ndarray, j: np.ndarray, seed: int) -> int:
    """Words of an item that greedy string tiling covers.

    ``i`` and ``j`` are the positions in item and document of all common runs
    of ``seed`` words. Consecutive seeds form a longer run; the longest run is
    marked, seeds that touch marked words are dropped, and so on.
    """
    covered = 0
    order = np.lexsort((i, j - i))
    i, j = i[order], j[order]
    while len(i):
        breaks = np.flatnonzero((np.diff(i) != 1) | (np.diff(j - i) != 0)) + 1
        starts = np.concatenate(([0], breaks))
        lengths = np.diff(np.concatenate((starts, [len(i)])))
        best = int(np.argmax(lengths))
        length = int(lengths[best]) + seed - 1
        at_i, at_j = i[starts[best]], j[starts[best]]
        covered += length
        free = ((i + seed <= at_i) | (i >= at_i + length)) & ((j + seed <= at_j) | (j >= at_j + length))
        i, j = i[free], j[free]
    return covered


def _seeds(length: int):
    """The seeds of each text, with a number for its row. A seed at consecutive places is one run of them."""
    def seeds(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            held, n = [], 0
            for at, text in enumerate(batch.column(1)):
                words = word_hashes(text.as_py())
                found = run_hashes(words, length).view(np.int64)
                if len(found):
                    starts = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
                    held.append((np.full(len(starts), at), np.full(len(starts), len(words)), found[starts], starts, np.diff(np.append(starts, len(found)))))
                    n += len(starts)
                if held and (n >= SEEDS_TOGETHER or at == batch.num_rows - 1):
                    rows, words, seed, starts, times = (np.concatenate(c) for c in zip(*held))
                    yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(row + rows), pa.array(words, pa.int32()), pa.array(seed),
                                           pa.array(starts, pa.int32()), pa.array(times, pa.int32())], names=["id", "row", "words", "seed", "at", "times"])
                    held, n = [], 0
            row += batch.num_rows
    return seeds


def _seed_table(texts: DataFrame, key: str, length: int) -> DataFrame:
    kind = texts.schema[key].dataType.simpleString()
    return texts.where("text is not null").select(key, "text").mapInArrow(
        _seeds(length), f"id {kind}, row long, words int, seed long, at int, times int")


def common_places(i: int, i_times: int, j: int, j_times: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in item and document at which a run of one repeated seed matches.

    Tiles never cover more than the item's words, so of a longer run in the
    document its two ends are enough.
    """
    places = np.arange(j, j + j_times)
    if j_times > 2 * words:
        places = np.concatenate((places[:words], places[-words:]))
    return np.repeat(np.arange(i, i + i_times), len(places)), np.tile(places, i_times)


def _tiled(seed: int):
    """Adds how many words of the item tiles cover in the document."""
    def tile(batches):
        for batch in batches:
            covered = []
            for words, runs in zip(batch.column(2).to_pylist(), batch.column(3)):
                i, i_times, j, j_times = (runs.values.field(n).to_numpy() for n in range(4))
                once = (i_times == 1) & (j_times == 1)
                parts = [(i[once], j[once])] + [common_places(*run, words) for run in zip(*(x[~once].tolist() for x in (i, i_times, j, j_times)))]
                covered.append(tiled_words(*(np.concatenate(c) for c in zip(*parts)), seed))
            yield pa.record_batch([*batch.columns[:2], pa.array(covered, pa.int64()), batch.column(2).cast(pa.int64())],
                                  names=["doc_id", "item_id", "covered_words", "item_words"])
    return tile


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, seed_words: int = SEED_WORDS,
                           least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Documents that hold most of a benchmark item, one row per document and item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Words are
    compared in lower case and without punctuation. An item counts as found
    when common runs of at least ``seed_words`` words cover
    ``least_coverage`` of its words, in any order.

    Returns doc_id, item_id, covered_words, item_words and coverage. Null and
    empty texts match nothing, nor do items shorter than a seed. Repeated rows
    of documents or items give repeated rows. Other columns are not read.

    Documents are read once, and their seeds are joined with the stored seeds
    of the benchmark. These are broadcast while their files are small; those of a
    larger benchmark are shuffled, and all seeds of the documents with them.
    """
    items = saved(_seed_table(benchmark.withColumn("item_id", F.col("item_id").cast("long")), "item_id", seed_words), "benchmark-seeds")
    wanted = items.select(F.col("id").alias("item_id"), F.col("row").alias("item"), F.col("words").alias("item_words"), "seed",
                          F.col("at").alias("i"), F.col("times").alias("i_times"))
    met = _seed_table(docs, "doc_id", seed_words).drop("words").join(wanted, "seed").groupBy("row", "item").agg(
        F.first("id").alias("doc_id"), F.first("item_id").alias("item_id"), F.first("item_words").alias("item_words"),
        F.collect_list(F.struct("i", "i_times", "at", "times")).alias("runs"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = met.select("doc_id", "item_id", "item_words", "runs").mapInArrow(
        _tiled(seed_words), f"doc_id {kind}, item_id long, covered_words long, item_words long")
    return found.withColumn("coverage", F.col("covered_words") / F.col("item_words")).where(F.col("coverage") >= least_coverage)


def contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder that hold items of its benchmark."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Rows without a doc_id stay."""
    leaks = saved(contaminated_documents(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
