"""Numeric variables of Level 5 MAT files, as a small per-file helper.

Only what signal recordings need is read: real numeric matrices, plain or
inside zlib-compressed elements, in either byte order. Cell arrays,
structures, sparse, complex and character data have a name but no values; a
file that is damaged anywhere is an error.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# MAT element type codes and their NumPy element types.
NUMERIC_TYPES = {1: "i1", 2: "u1", 3: "i2", 4: "u2", 5: "i4", 6: "u4", 7: "f4", 9: "f8", 12: "i8", 13: "u8"}
MATRIX, COMPRESSED = 14, 15
# Array classes holding real numbers (double, single and the integer classes).
NUMERIC_CLASSES = set(range(6, 16))


class MatFormatError(ValueError):
    pass


def _elements(buf: bytes, endian: str):
    """(type, payload) of each data element in ``buf``."""
    pos = 0
    while pos + 8 <= len(buf):
        first, second = struct.unpack_from(endian + "II", buf, pos)
        if first >> 16:
            # small element: size and type share the first word, data in the second
            size, typ = first >> 16, first & 0xFFFF
            yield typ, buf[pos + 4:pos + 4 + size]
            pos += 8
            continue
        typ, size = first, second
        payload = buf[pos + 8:pos + 8 + size]
        if len(payload) < size:
            raise MatFormatError("data element is cut short")
        yield typ, payload
        pos += 8 + size
        if typ != COMPRESSED:
            pos += (-size) % 8
    if pos != len(buf):
        raise MatFormatError("bytes after the last whole data element")


def _matrix(payload: bytes, endian: str) -> tuple[str, np.ndarray | None]:
    parts = list(_elements(payload, endian))
    if len(parts) < 3:
        raise MatFormatError("variable without a name")
    name = parts[2][1].decode("latin-1")
    flags = struct.unpack_from(endian + "I", parts[0][1], 0)[0]
    cls, complex_flag = flags & 0xFF, flags & 0x800
    if cls not in NUMERIC_CLASSES or complex_flag or len(parts) < 4:
        return name, None
    dims = np.frombuffer(parts[1][1], dtype=endian + "i4")
    typ, data = parts[3]
    if typ not in NUMERIC_TYPES:
        return name, None
    values = np.frombuffer(data, dtype=endian + NUMERIC_TYPES[typ]).astype("float64")
    if values.size != int(np.prod(dims)):
        raise MatFormatError(f"variable {name} holds {values.size} values for shape {tuple(dims)}")
    # Stored column-major; flattened row by row like a loaded array's ravel().
    return name, values.reshape(tuple(dims), order="F").ravel(order="C")


def read_variables(data: bytes) -> list[tuple[str, np.ndarray | None]]:
    """(name, flattened values) of every variable in file order; no values unless it is real and numeric."""
    if len(data) < 128:
        raise MatFormatError("shorter than a MAT header")
    indicator = data[126:128]
    if indicator == b"IM":
        endian = "<"
    elif indicator == b"MI":
        endian = ">"
    else:
        raise MatFormatError("not a Level 5 MAT file")
    out = []
    for typ, payload in _elements(data[128:], endian):
        if typ == COMPRESSED:
            try:
                inner = zlib.decompress(payload)
            except zlib.error as exc:
                raise MatFormatError(f"damaged compressed variable: {exc}") from exc
            out += [_matrix(p, endian) for t, p in _elements(inner, endian) if t == MATRIX]
        elif typ == MATRIX:
            out.append(_matrix(payload, endian))
    return out


def choose_channel(names: list[str], channel: str) -> str | None:
    """The first name containing ``channel``, else the first not starting
    with '_'."""
    for n in names:
        if channel in n:
            return n
    for n in names:
        if not n.startswith("_"):
            return n
    return None
