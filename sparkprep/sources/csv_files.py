"""Folders of CSV files whose headers differ, read as one table.

A file is cut into blocks of whole records where it is read, and the blocks
are dealt to all tasks, which split them into cells. So one large file is
parsed by many tasks, and quoted line breaks are never cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.session import stored

BLOCK_CHARS = 1_000_000
# Cells that stand for a missing value, quoted or not.
MISSING = ["", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#NA", "#N/A",
           "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# A quoted cell ends at its closing quote, and what follows up to the comma belongs to it; elsewhere quotes are text.
_CELL = r'(?>"[^"]*+"(?:"[^"]*+")*+[^,\n]*+|[^",\n][^,\n]*+|)'
_RECORD = re.compile(rf"{_CELL}(?:,{_CELL})*+\n")
_IN_RECORD = re.compile(_CELL.replace(r"\n", ""))  # a record may hold line breaks
_QUOTED = re.compile(r'"((?:[^"]|"")*+)"(.*)', re.DOTALL)


class CsvError(ValueError):
    """Why a file can't be read."""


def records(text: str) -> Iterator[str]:
    """The records of a text without their line ends; empty lines are skipped."""
    text = text if text.endswith("\n") else text + "\n"
    at = 0
    while at < len(text):
        found = _RECORD.match(text, at)
        if not found:
            raise CsvError("a quote is not closed")
        at = found.end()
        record = found[0][:-2] if found[0].endswith("\r\n") else found[0][:-1]
        if record:
            yield record


def cells(record: str) -> list[str]:
    """The cells of a record without the quotes around them."""
    if '"' not in record:
        return record.split(",")
    out, at = [], 0
    while at <= len(record):
        found = _IN_RECORD.match(record, at)
        quoted = _QUOTED.fullmatch(found[0])
        out.append(quoted[1].replace('""', '"') + quoted[2] if quoted else found[0])
        at = found.end() + 1
    return out


def _blocks(batches):
    """Blocks of records with their file's header, or a row with the reason why a file has none."""
    def block(path, header, first, lines, error=None):
        return pa.record_batch({"path": pa.array([path], pa.string()), "header": pa.array([header], pa.string()),
                                "first": pa.array([first], pa.int64()), "records": pa.array([lines], pa.list_(pa.string())),
                                "error": pa.array([error], pa.string())})

    for batch in batches:
        for path, content in zip(*(batch.column(i) for i in range(2))):
            path, header, first, held, size, out = path.as_py(), None, 1, [], 0, []
            try:
                for record in records((content.as_py() or b"").decode("utf-8-sig")):
                    if header is None:
                        header = record
                        continue
                    held.append(record)
                    size += len(record)
                    if size >= BLOCK_CHARS:
                        out.append(block(path, header, first, held))
                        first, held, size = first + len(held), [], 0
                if header is None:
                    raise CsvError("no header")
                yield from out
                yield block(path, header, first, held)
            except UnicodeDecodeError:
                yield block(path, None, None, None, "not UTF-8")
            except CsvError as error:
                yield block(path, None, None, None, str(error))


def _cells(names: list[Sequence[str]]):
    """The wanted cells of each record, or a row with the reason why its file is rejected."""
    def split(batches):
        for batch in batches:
            for path, header, first, lines, error in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                if not error:
                    header = cells(header)
                    places = [next((header.index(n) for n in options if n in header), len(header)) for options in names]
                    for record in lines:
                        row = cells(record)
                        if len(row) > len(header):
                            error = "a record has more cells than the header"
                            break
                        row += [None] * (len(header) + 1 - len(row))
                        rows.append([row[i] for i in places])
                n = 1 if error else len(rows)
                columns = [[None]] * len(names) if error else list(zip(*rows)) or [[]] * len(names)
                yield pa.record_batch(
                    [pa.array([path] * n, pa.string()), pa.array([None] if error else range(first, first + n), pa.int64()),
                     pa.array([error] * n, pa.string()), *(pa.array(c, pa.string()) for c in columns)],
                    names=["path", "record_no", "error", *(f"c{i}" for i in range(len(names)))])
    return split


def read_csv_files(files: DataFrame, columns: Mapping[str, Sequence[str]]) -> tuple[DataFrame, DataFrame]:
    """The records of CSV files as (table, rejected files).

    ``files`` has path and content (bytes), as Spark's binary file source gives
    them. ``columns`` names the table's columns; each one holds the cells of the
    first of its header names that a file has, compared exactly. The table has
    path, record_no (from 1 in each file, after the header) and these columns as
    text. Missing columns, cells and values are NULL. Rejected files are path and
    reason: a file that isn't UTF-8, has no header, leaves a quote open, or has a
    record with more cells than its header gives no rows at all.
    """
    blocks = files.select("path", "content").mapInArrow(
        _blocks, "path string, header string, first long, records array<string>, error string")
    schema = ", ".join(["path string", "record_no long", "error string", *(f"c{i} string" for i in range(len(columns)))])
    rows = stored(blocks.repartition("path", "first").mapInArrow(_cells(list(columns.values())), schema), "csv-cells")
    rejected = stored(rows.where("error is not null").groupBy("path").agg(F.min("error").alias("reason")), "rejected-files")
    kept = rows.where("error is null").join(rejected, "path", "left_anti")
    values = [F.when(~F.col(f"c{i}").isin(MISSING), F.col(f"c{i}")).alias(name) for i, name in enumerate(columns)]
    return kept.select("path", "record_no", *values), rejected
