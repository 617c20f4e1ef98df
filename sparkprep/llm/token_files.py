"""Token ids in fixed-width bit packing, with offsets for random access.

A file holds a block for each run of documents. Ids take the fewest bits that
the vocabulary needs, eight ids fill a whole number of bytes, and numpy
unpacks any slice without reading what comes before it.

Layout of a block, little-endian: the magic ``TPK1``, then as 32-bit integers
the bits per id and the number of documents n, the n + 1 offsets of documents
in ids as 64-bit integers, and the packed ids.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.session import run_folder
from sparkprep.sources.tables import read_table

MAGIC = b"TPK1"
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
#: Documents and text bytes of a block, at most; one longer document is a block of its own.
BLOCK_DOCUMENTS = 4096
BLOCK_BYTES = 8_000_000
#: Words and parts of words whose ids a worker keeps at hand, besides those of the block in work.
MOST_KNOWN_WORDS = 600_000
#: Ids that are packed or unpacked at once; a multiple of eight, which fill whole bytes at any width.
IDS_AT_ONCE = 1 << 20


def bits_for(vocabulary: int) -> int:
    """The fewest bits that tell ids below ``vocabulary`` apart."""
    return max(1, int(vocabulary - 1).bit_length())


def packed(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive numbers of ``bits`` bits, lowest bit first."""
    if bits in (8, 16, 32):  # whole bytes are stored as they are
        return ids.astype(f"<u{bits // 8}").tobytes()
    places, out = np.arange(bits, dtype=np.uint32), []
    for start in range(0, len(ids), IDS_AT_ONCE):
        spread = (ids[start:start + IDS_AT_ONCE].astype(np.uint32)[:, None] >> places) & 1
        out.append(np.packbits(spread.astype(np.uint8), bitorder="little").tobytes())
    return b"".join(out)


def unpacked(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to ``stop``, of which only their own bytes are read."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", stop - start, start * bits // 8).astype(np.uint32)
    first = start * bits // 8
    part = np.frombuffer(data, np.uint8, -(-stop * bits // 8) - first, first)
    spread = np.unpackbits(part, bitorder="little")[start * bits - first * 8:][:(stop - start) * bits]
    return spread.reshape(-1, bits).astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def encoded_block(documents: list[np.ndarray], bits: int) -> bytes:
    offsets = np.concatenate(([0], np.cumsum([len(d) for d in documents], dtype=np.int64)))
    head = np.array([bits, len(documents)], "<u4").tobytes() + offsets.astype("<u8").tobytes()
    return MAGIC + head + packed(np.concatenate([*documents, np.empty(0, np.uint32)]), bits)


class Block:
    """Random access to the documents of a block."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a block of packed token ids")
        self.bits, n = (int(x) for x in np.frombuffer(data, "<u4", 2, 4))
        self.offsets = np.frombuffer(data, "<u8", n + 1, 12).astype(np.int64)
        self.data = memoryview(data)[12 + 8 * (n + 1):]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def document(self, n: int) -> np.ndarray:
        return unpacked(self.data, self.bits, int(self.offsets[n]), int(self.offsets[n + 1]))

    def crc32(self, n: int) -> int:
        """The checksum of a document's ids as 32-bit numbers."""
        crc, end = 0, int(self.offsets[n + 1])
        for start in range(int(self.offsets[n]), end, IDS_AT_ONCE):
            crc = zlib.crc32(unpacked(self.data, self.bits, start, min(end, start + IDS_AT_ONCE)).astype("<u4").tobytes(), crc)
        return crc


_MARK = rb"[!-/:-@\[-`{-~]"
#: A word as marks, a core between an ASCII letter or digit and another, and marks.
_PARTS = re.compile(rb"((?:" + _MARK + rb"*(?!')" + _MARK + rb")?)([A-Za-z0-9](?:.*[A-Za-z0-9])?)(" + _MARK + rb"*)", re.DOTALL)


class Encoder:
    """Turns texts into ids, encoding each distinct word core once.

    That gives the ids of whole texts because the tokenizer drops white space,
    lower-cases, and never joins letters or digits with marks across a core's
    ends; only an apostrophe before a core can belong to it. New cores are encoded
    in lines of many and told apart by their offsets. A text's ids are gathered by
    the numbers of its words, so each block looks up a word once, however often it occurs.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {b"": b""}

    def _learn(self, parts: list[str]) -> None:
        encoding = self.tokenizer.encode(" ".join(parts), add_special_tokens=False)
        begins = np.array([a for a, _ in encoding.offsets], np.int64)
        cuts = np.searchsorted(begins, np.cumsum([len(w) + 1 for w in parts])).tolist()
        data, start = np.array(encoding.ids, np.uint32).tobytes(), 0
        for part, stop in zip(parts, cuts):
            self.words[part.encode()] = data[4 * start:4 * stop]
            start = stop

    def _add(self, words: list[bytes]) -> None:
        whole, marked = [], []
        for word in words:
            # special tokens hold marks and letters
            found = None if word.isalnum() or b"<|" in word else _PARTS.fullmatch(word)
            if found and len(found[2]) < len(word):
                marked.append((word, *found.groups()))
            else:
                whole.append(word)
        parts = {part for _, *three in marked for part in three}
        new = [p.decode() for p in parts.union(whole) - self.words.keys()]
        for start in range(0, len(new), 1000):
            self._learn(new[start:start + 1000])
        ids = self.words
        ids.update([(word, ids[head] + ids[core] + ids[tail]) for word, head, core, tail in marked])

    def encode(self, texts: list[bytes], end_id: int) -> list[np.ndarray]:
        while len(self.words) > MOST_KNOWN_WORDS:
            self.words.popitem()  # the last learned are the rarest
        whole = pa.array(texts, pa.large_string())
        # the tokenizer lower-cases all but special tokens, which start with these marks
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(whole, "<|"), whole, pc.ascii_lower(whole)))
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.cast(pa.large_binary()).to_pylist()
        self._add([word for word in words if word not in self.words])
        ids = pa.array([*map(self.words.__getitem__, words), np.array([end_id], np.uint32).tobytes()], pa.large_binary())
        ends = np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)
        taken = ids.take(pa.array(np.insert(numbered.indices.to_numpy(), ends, len(words))))
        _, offsets, data = taken.buffers()
        # each document also has an end
        stops = np.frombuffer(offsets, np.int64)[ends + np.arange(1, len(texts) + 1)] // 4
        return np.split(np.frombuffer(data, np.uint32, stops[-1]), stops[:-1])


@cache
def encoder(path: str) -> Encoder:
    """The encoder of a worker process. Spark reuses workers, so later tasks know the words of earlier ones."""
    return Encoder(path)


def _write_blocks(path: str, end_id: int):
    def write(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = encoder(path)
        bits = bits_for(max(known.tokenizer.get_vocab_size(), end_id + 1))
        part, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            start = 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and (stop == start or (stop - start < BLOCK_DOCUMENTS
                                                               and size + len(texts[stop]) <= BLOCK_BYTES)):
                    size += len(texts[stop])
                    stop += 1
                documents = known.encode(texts[start:stop], end_id)
                ids = batch.column(0).slice(start, stop - start).to_pylist()
                yield pa.record_batch({
                    "part": pa.array([part], pa.int32()), "n": pa.array([n], pa.int32()),
                    "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                    "n_ids": pa.array([sum(map(len, documents))], pa.int64()),
                    "block": pa.array([encoded_block(documents, bits)], pa.binary())})
                start, n = stop, n + 1
    return write


def _read_blocks(batches):
    for batch in batches:
        for doc_ids, start, data in zip(*(batch.column(n).to_pylist() for n in range(3))):
            block = Block(data)
            crcs = [block.crc32(n) for n in range(len(block))]
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(block.offsets[:-1] + start, pa.int64()),
                "n_tokens": pa.array(np.diff(block.offsets), pa.int64()), "ids_crc32": pa.array(crcs, pa.int64())})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Writes the token ids of documents, in ascending doc_id order, to a folder.

    ``docs`` has doc_id and text; ``end_id`` follows each document. The folder
    holds Parquet files with the columns part and n (the order of blocks), doc_ids,
    n_ids and block (see the module). Null doc_ids come first. A null text is an empty one. Repeated
    rows are separate documents. Other columns are not read.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(_write_blocks(tokenizer, end_id), "part int, n int, doc_ids array<long>, n_ids long, block binary")
     .write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the files of a folder hold: doc_id, start, n_tokens and ids_crc32 of each document.

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.parquet(folder)
    # a row for each block, without its bytes
    before = Window.orderBy("part", "n").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "n", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return blocks.join(starts, ["part", "n"]).select("doc_ids", "start", "block").mapInArrow(
        _read_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes the documents of a folder into token files and reads these back.

    The tokenizer comes from the folder that TOKENIZER_DIR names.
    """
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path)
