"""A minimal SAS XPORT (transport v5) writer, used to build test extract files."""

from __future__ import annotations

import math
import struct

BLANK = b" "


def _record(text: str) -> bytes:
    return text.ljust(80).encode("ascii")


def ibm_double(value) -> bytes:
    """An IEEE double as an 8-byte IBM/370 float; missing (None, NaN) as ``.``."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return b"\x2e" + b"\x00" * 7
    if value == 0:
        return b"\x00" * 8
    sign = 0x80 if value < 0 else 0
    m, e = math.frexp(abs(value))
    e16 = -(-e // 4)
    shift = 4 * e16 - e
    mantissa = int(m * (1 << 53)) << (3 - shift)
    return bytes([sign | (e16 + 64)]) + mantissa.to_bytes(7, "big")


def write_xport(path: str, columns: list[tuple[str, str, int]], rows) -> None:
    """Write ``rows`` to an XPORT file; columns are (name, 'num' or 'char', width)."""
    stamp = "09JAN27:00:00:00"
    out = bytearray()
    out += _record("HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!"
                   "000000000000000000000000000000")
    out += _record("SAS     SAS     SASLIB  9.4     Linux   " + " " * 24 + stamp)
    out += _record(stamp)
    out += _record("HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!"
                   "000000000000000001600000000140")
    out += _record("HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!"
                   "000000000000000000000000000000")
    out += _record("SAS     ARRIVALSSASDATA 9.4     Linux   " + " " * 24 + stamp)
    out += _record(stamp + " " * 16 + " " * 40 + "DATA    ")
    out += _record("HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!000000"
                   f"{len(columns):04d}" + "0" * 20)
    names = bytearray()
    position = 0
    for number, (name, kind, width) in enumerate(columns, start=1):
        names += struct.pack(">hhhh8s40s8shhh2s8shhl52s", 1 if kind == "num" else 2, 0, width,
                             number, name.upper().ljust(8).encode(), b" " * 40, b" " * 8,
                             0, 0, 0, b"  ", b" " * 8, 0, 0, position, b"\x00" * 52)
        position += width
    names += BLANK * (-len(names) % 80)
    out += names
    out += _record("HEADER RECORD*******OBS     HEADER RECORD!!!!!!!"
                   "000000000000000000000000000000")
    data = bytearray()
    for row in rows:
        for (name, kind, width), value in zip(columns, row):
            if kind == "num":
                data += ibm_double(None if value is None else float(value))
            else:
                text = ("" if value is None else str(value)).encode("latin-1")[:width]
                data += text.ljust(width)
    data += BLANK * (-len(data) % 80)
    out += data
    with open(path, "wb") as handle:
        handle.write(bytes(out))
