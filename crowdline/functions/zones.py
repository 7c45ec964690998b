"""Zone ids, lookup keys and point-in-polygon tests as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A counts key names its zone as 'zone' + optional '_' + the whole number.
ZONE_KEY_PATTERN = r"^zone_?([0-9]+)\z"
# A zone name: the same form in any letter case, outer white space ignored.
ZONE_NAME_PATTERN = r"^\s*(?i)zone_?([0-9]+)\s*\z"


def _digits_to_int(digits: Column) -> Column:
    return F.when(digits != "", digits.try_cast("int"))


def zone_id_from_key(key: Column) -> Column:
    """Whole number after a leading 'zone' and optional '_', so zone_12 is 12."""
    return _digits_to_int(F.regexp_extract(key, ZONE_KEY_PATTERN, 1))


def zone_id_from_name(name: Column) -> Column:
    """As ``zone_id_from_key``, ignoring letter case and outer white space."""
    return _digits_to_int(F.regexp_extract(name, ZONE_NAME_PATTERN, 1))


def entity_key(prefix: str, *parts) -> Column:
    """Lookup key such as ``record:101:3`` or ``zone:101:3``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(":", F.lit(prefix), *[c.cast("string") for c in cols])


def camera_code(camera_id) -> Column:
    """``cam-`` and the camera id zero-padded to at least four digits."""
    c = (F.col(camera_id) if isinstance(camera_id, str) else camera_id).cast("string")
    return F.concat(F.lit("cam-"), F.when(F.length(c) < 4, F.lpad(c, 4, "0")).otherwise(c))


def camera_id_from_code(code: Column) -> Column:
    """The number after 'cam-' in a camera code, null for any other form."""
    digits = F.regexp_extract(code, r"^cam-([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("long"))


def polygon_edges(polygon: Column) -> Column:
    """Array of edges ``struct(ax, ay, bx, by)`` closing the ring, as longs."""
    n = F.size(polygon)
    return F.when(n > 0, F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            polygon[i]["x"].cast("long").alias("ax"), polygon[i]["y"].cast("long").alias("ay"),
            polygon[F.pmod(i + 1, n)]["x"].cast("long").alias("bx"),
            polygon[F.pmod(i + 1, n)]["y"].cast("long").alias("by"))))


def contains_point(edges: Column, px: Column, py: Column) -> Column:
    """True when the point lies inside the polygon or on its boundary.

    ``edges`` comes from ``polygon_edges``.  A point on an edge or vertex is
    inside; otherwise the even-odd rule over a ray towards +x decides.  All
    arithmetic is exact in longs.  A null polygon contains nothing.
    """
    def cross(e):
        return (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])

    on_edge = F.exists(edges, lambda e: (cross(e) == 0)
                       & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
                       & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])))
    crossings = F.size(F.filter(edges, lambda e: ((e["ay"] > py) != (e["by"] > py))
                                & ((cross(e) > 0) == (e["by"] > e["ay"]))))
    return F.coalesce(on_edge | (F.pmod(crossings, F.lit(2)) == 1), F.lit(False))
