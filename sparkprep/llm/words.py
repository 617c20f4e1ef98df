"""Words of a text and hashes of word runs, for code that runs inside tasks.

A word is a run of bytes between ASCII white space (tab to carriage return
and space), so texts are handled as UTF-8 bytes throughout.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from sparkprep.session import run_folder

SPARK_WORD = r"[^\x20\x09-\x0D]+"

_PUNCTUATION = string.punctuation.encode()
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_S31, _S29, _S32 = np.uint64(31), np.uint64(29), np.uint64(32)


def texts_of(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``.

    What a task derives from a batch then stays small, however many rows Spark sends at once.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def hash_words(words: Iterable[bytes], n: int) -> np.ndarray:
    """One 64-bit hash for each of n words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without ASCII punctuation."""
    return (text or "").lower().encode().translate(None, _PUNCTUATION).split()


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    x = (a ^ (a >> _S31)) * _A + b
    x = (x ^ (x >> _S29)) * _B
    x = (x ^ (x >> _S32)) * _C
    return x ^ (x >> _S31)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words, in order.

    Runs are joined from halves (1, 2, 4, ... words), so the cost grows with
    the logarithm of the length.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return hashes[:0]
    power, size, done, out = hashes, 1, 0, None
    while True:
        if length & size:
            part = power[done:done + n]
            out = part if out is None else mix(out, part)
            done += size
        if done == length:
            return out
        power = mix(power[:-size], power[size:])
        size *= 2


def saved(df, name: str):
    """The rows written to the shared folder as Parquet and read back.

    Later steps then start from files that survive lost executors.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_parts(rows: Iterator[tuple], schema: pa.Schema, values: int) -> Iterator[pa.RecordBatch]:
    """Record batches from tuples of equally long arrays, about ``values`` rows each."""
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += len(row[0])
        if n >= values:
            yield _batch(held, schema)
            held, n = [], 0
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*held)]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
