"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders the shingles of a document, and its sketch is the
``k`` smallest. Documents that share sketch values are candidates; the union
of two sketches estimates their similarity, and whole shingle sets confirm it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.llm.components import connected_components
from sparkprep.llm.words import hash_words, run_hashes, saved, small_batches, texts_of
from sparkprep.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SKETCH_SIZE = 48
#: Two documents at the threshold share fewer values of their joint sketch with probability 2e-10.
LEAST_SHARED = 16
#: Sizes within this factor share a class when candidates are looked up by size.
SIZE_STEP = 1.05


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingle hashes of a text in ascending order; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.int64)
    return np.unique(run_hashes(hash_words(words, len(words)), min(width, len(words))).view(np.int64))


def _signatures(batches):
    for batch in small_batches(batches):
        sets = [shingle_set(t) for t in texts_of(batch.column(1))]
        yield pa.record_batch({
            "doc_id": batch.column(0),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([_set_id(s) for s in sets], pa.int64()),
            "sketch": pa.array([s[:SKETCH_SIZE] for s in sets], pa.list_(pa.int64()))})


def _set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a set; documents with equal sets share it."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None


def _whole_sets(batches):
    for batch in small_batches(batches):
        sets = [shingle_set(t) for t in texts_of(batch.column(0))]
        yield pa.record_batch({"set_id": pa.array([_set_id(s) for s in sets], pa.int64()),
                               "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})


def _members(batches):
    """A row for each shingle of each set."""
    for batch in small_batches(batches):
        sets = [np.frombuffer(s, np.int64) for s in batch.column(1).to_pylist()]
        owner = np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets])
        yield pa.record_batch({"set_id": pa.array(owner, pa.int64()),
                               "shingle": pa.array(np.concatenate([*sets, np.empty(0, np.int64)]), pa.int64())})


def _confirmed(batches):
    for batch in small_batches(batches):
        a, b = (batch.column(i).to_pylist() for i in (2, 3))
        keep = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id and sketch of every document."""
    return docs.select("doc_id", "text").mapInArrow(
        _signatures, docs.select("doc_id").schema.simpleString()[7:-1]
        + ", n_shingles long, set_id long, sketch array<long>")


def inverted_lists(classes: DataFrame) -> DataFrame:
    """The sketch values that can lead to a partner: value, set_id, n_shingles, doc_id, centrality.

    A partner shares at least a third of the sketch, so one shared value is
    among the others when a sketch is ordered from rare to common. Values
    that occur once need no list, and values of text found in many documents
    are passed over unless most of the sketch is made of them. Centrality is
    the mean number of sets that share a value of the sketch.
    """
    entries = classes.select(F.explode("sketch").alias("value"), "set_id")
    common = entries.groupBy("value").count().where("count > 1")
    shared = entries.join(common, "value").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("count", "value"))).alias("values"), F.sum("count").alias("sharers"))
    size = F.least("n_shingles", F.lit(SKETCH_SIZE))
    needed = F.greatest(F.lit(1), F.floor(size * LEAST_SHARED / SKETCH_SIZE))
    first = F.size("values") - needed + 1
    return (shared.join(classes.select("set_id", "n_shingles", "doc_id"), "set_id").where(first > 0)
            .select(F.explode(F.slice("values", F.lit(1), first.cast("int"))).alias("e"), "set_id", "n_shingles", "doc_id",
                    (F.col("sharers") / size).alias("centrality"))
            .select("e.value", "set_id", "n_shingles", "doc_id", "centrality"))


def similar_pairs(pairs: DataFrame, classes: DataFrame, whole: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose similarity reaches the threshold.

    Sketches rule out most pairs, whole sets decide on the rest.
    """
    side = lambda x: classes.select(F.col("set_id").alias(x), F.col("sketch").alias(f"sketch_{x}"))
    both = F.array_intersect("sketch_a", "sketch_b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    likely = (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
              .join(side("a"), "a").join(side("b"), "b")
              .where(F.size(F.array_intersect(union, both)) * SKETCH_SIZE >= F.size(union) * LEAST_SHARED)
              .select("a", "b"))
    shingles = lambda x: whole.select(F.col("set_id").alias(x), F.col("shingles").alias(f"shingles_{x}"))
    found = likely.join(shingles("a"), "a").join(shingles("b"), "b").select("a", "b", "shingles_a", "shingles_b")
    return found.mapInArrow(_confirmed, "a long, b long")


def star_pairs(lists: DataFrame) -> DataFrame:
    """Each set of a list with the most central set there, if they lie in different groups and sizes allow a link.

    In a list of edited copies that is the text they come from.
    """
    heads = lists.groupBy("value").agg(F.max(F.struct("centrality", "set_id", "n_shingles", "root")).alias("head"))
    sizes = "least(n_shingles, head.n_shingles) * 100 >= greatest(n_shingles, head.n_shingles) * " + str(SIMILAR_PERCENT)
    return (lists.join(heads, "value").where("root <> head.root").where(sizes)
            .select(F.col("set_id").alias("a"), F.col("head.set_id").alias("b")))


def with_roots(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of sets with the root of each set's group; a set without links is its own root."""
    return (rows.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")))


def open_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists whose sets lie in more than one group so far."""
    rooted = with_roots(lists, groups)
    split = rooted.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return rooted.join(split, "value", "left_semi")


def shared_shingles(sets: DataFrame, whole: DataFrame) -> DataFrame:
    """set_id, shingle and sharers: the shingles that at least two of the sets hold, and how many do."""
    members = whole.join(sets, "set_id", "left_semi").mapInArrow(_members, "set_id long, shingle long")
    sharers = members.groupBy("shingle").agg(F.count("*").alias("sharers")).where("sharers > 1")
    return members.join(sharers, "shingle").select("set_id", "shingle", "sharers")


def remaining_pairs(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets that may be linked and lie in different groups so far.

    The shingles of a set are ordered from rare to common. All that a pair
    shares comes at or after its first shared shingle, so the place of that
    shingle in a set bounds the size of a partner found by it. In edited copies
    of one text the shingles of the edits come first, and few sets have room
    for partners when the shingles of the text itself begin. One end of each
    pair lies outside the largest group that holds the shingle.
    """
    from_last = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("sharers"), F.desc("shingle")))
    entries = (shared.withColumn("left", from_last).join(sets, "set_id")
               .withColumn("least_size", F.ceil(F.col("n_shingles") * SIMILAR_PERCENT / 100))
               .withColumn("most_size", F.floor(F.col("left") * (100 + SIMILAR_PERCENT) / SIMILAR_PERCENT - F.col("n_shingles")))
               .where("most_size >= least_size"))
    entries = saved(entries.select("shingle", "set_id", "n_shingles", "root", "left", "least_size", "most_size"), "rare-first")
    largest = (entries.groupBy("shingle", "root").count().groupBy("shingle")
               .agg(F.count("*").alias("groups"), F.max(F.struct("count", "root")).alias("largest"))
               .where("groups > 1").select("shingle", F.col("largest.root").alias("main")))
    size_class = lambda n: F.floor(F.log(F.col(n).cast("double")) / math.log(SIZE_STEP)).cast("int")
    ends = entries.join(largest, "shingle")
    one = ends.where("root <> main").select(
        "shingle", F.col("set_id").alias("a"), F.col("root").alias("root_a"), F.col("n_shingles").alias("n_a"),
        F.col("left").alias("left_a"), F.explode(F.sequence(size_class("least_size"), size_class("most_size"))).alias("size_class"))
    two = ends.select("shingle", F.col("set_id").alias("b"), F.col("root").alias("root_b"), F.col("n_shingles").alias("n_b"),
                      F.col("left").alias("left_b"), (F.col("root") == F.col("main")).alias("in_main"), size_class("n_shingles").alias("size_class"))
    fits = F.least("left_a", "left_b") * (100 + SIMILAR_PERCENT) >= (F.col("n_a") + F.col("n_b")) * SIMILAR_PERCENT
    return (one.join(two, ["shingle", "size_class"]).where("root_a <> root_b and (in_main or a < b)")
            .where(fits).select("a", "b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each document with the group it belongs to.

    Texts are compared as sets of five-word shingles, with A-Z in lower case;
    a shorter text is one shingle. Two documents are linked when 100 times
    the shared shingles reach 75 times those of either, and a group holds all
    documents that links connect.

    Returns doc_id, n_shingles, set_id (equal for equal sets), component_id
    (the smallest doc_id of the group) and kept (whether the document has that
    id). Null or wordless texts have no shingles, form a group of their own
    and are kept. Repeated rows are reported once each; rows that share a
    doc_id share its group's verdict. Other columns are not read.

    Equal sets are compared once. Within a list of sets that share a value,
    each is compared with the most central one, so that a large group of
    copies costs as many comparisons as it has members. Sketches choose that
    one first; lists that stay in several groups choose again by whole sets.
    Pairs that this leaves in different groups are then compared where their
    rarest common shingle allows a link.
    """
    signed = saved(sketches(docs), "sketches")
    classes = saved(signed.where("n_shingles > 0").groupBy("set_id")
                    .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                         F.first("sketch").alias("sketch")), "shingle-classes")
    lists = saved(inverted_lists(classes), "inverted-lists")
    wanted = lists.select(F.col("doc_id").alias("doc")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("doc")), "left_semi")
    whole = saved(texts.select("text").mapInArrow(_whole_sets, "set_id long, shingles binary")
                  .where("set_id is not null").dropDuplicates(["set_id"]), "shingle-sets")
    alone = lists.withColumn("root", F.col("set_id"))
    links = saved(similar_pairs(star_pairs(alone), classes, whole), "links")
    groups = connected_components(links)

    unsettled = saved(open_lists(lists, groups), "open-lists")
    sets = unsettled.select("set_id", "n_shingles").distinct()
    shared = saved(shared_shingles(sets, whole), "shared-shingles")
    centrality = shared.groupBy("set_id").agg(F.sum("sharers").alias("sharers"))
    again = (unsettled.join(centrality, "set_id")
             .withColumn("centrality", F.col("sharers") / F.col("n_shingles")))
    links = saved(links.union(similar_pairs(star_pairs(again), classes, whole)), "links")
    groups = connected_components(links)

    rest = saved(similar_pairs(remaining_pairs(shared, with_roots(sets, groups)), classes, whole), "links")
    if rest.limit(1).count():
        groups = connected_components(links.union(rest))

    lowest = (classes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root")))
    smallest = lowest.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = lowest.join(smallest, "root").select("set_id", "component_id")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(grouped, "set_id", "left")
            .select("doc_id", "n_shingles", "set_id", own.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents of a folder, one row per document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay when each near-duplicate group keeps one row.

    That is the row of the smallest doc_id; of rows that share it, or of a group
    without any doc_id, one stays too. Texts without words all stay.
    """
    row = "row"
    while row in {c.lower() for c in docs.columns}:
        row += "_"
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    named = saved(groups.join(numbered.select(row, "doc_id"), row), "named-rows")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))[row].alias(row))
    dropped = saved(named.join(first, row, "left_anti").select(row), "dropped-rows")
    return numbered.join(dropped, row, "left_anti").select(*docs.columns)
