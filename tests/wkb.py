"""A small WKB reader for tests: Polygon and MultiPolygon in either byte order."""

from __future__ import annotations

import struct


def read_wkb(data: bytes):
    """Returns ('Polygon', rings) or ('MultiPolygon', [rings, ...]); rings are lists of (x, y)."""
    geom, _ = _read(memoryview(bytes(data)), 0)
    return geom


def _read(buf, pos):
    order = "<" if buf[pos] == 1 else ">"
    (kind,) = struct.unpack_from(order + "I", buf, pos + 1)
    pos += 5
    if kind == 3:
        rings, pos = _polygon(buf, pos, order)
        return ("Polygon", rings), pos
    if kind == 6:
        (n,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        parts = []
        for _ in range(n):
            (part, pos) = _read(buf, pos)
            parts.append(part[1])
        return ("MultiPolygon", parts), pos
    raise ValueError(f"unsupported WKB type {kind}")


def _polygon(buf, pos, order):
    (n_rings,) = struct.unpack_from(order + "I", buf, pos)
    pos += 4
    rings = []
    for _ in range(n_rings):
        (n,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        pts = [struct.unpack_from(order + "dd", buf, pos + 16 * i) for i in range(n)]
        pos += 16 * n
        rings.append(pts)
    return rings, pos


def shoelace(ring) -> float:
    """Signed area, with coordinates taken relative to the first vertex for precision."""
    if not ring:
        return 0.0
    x0, y0 = ring[0]
    pts = [(x - x0, y - y0) for x, y in ring]
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(pts, pts[1:])) / 2.0


def polygon_area(rings) -> float:
    if not rings:
        return 0.0
    return abs(shoelace(rings[0])) - sum(abs(shoelace(r)) for r in rings[1:])


def area(geom) -> float:
    kind, body = geom
    return polygon_area(body) if kind == "Polygon" else sum(polygon_area(p) for p in body)


def vertices(geom):
    kind, body = geom
    polys = [body] if kind == "Polygon" else body
    return [pt for rings in polys for ring in rings for pt in ring]
