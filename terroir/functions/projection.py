"""Lambert-93 (EPSG:2154) to longitude/latitude (EPSG:4326) as column arithmetic.

The inverse Lambert conformal conic on the GRS80 ellipsoid, with no datum shift,
evaluated as plain Spark expressions so points stay in generated code. The same
formula runs inside the JVM geometry functions for polygon vertices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published Lambert-93 constants: cone exponent n, projection constant C and the
# pole's northing Ys (standard parallels 44 and 49 N, origin 46.5 N 3 E, false
# easting 700000 m, false northing 6600000 m).
N = 0.7256077650532695
C = 11754255.426096002
XS = 700000.0
YS = 12655612.049875984
LON0 = 3.0
# Series turning the conformal latitude into the geodetic latitude on GRS80,
# coefficients of sin(2 chi), sin(4 chi), sin(6 chi) and sin(8 chi).
LAT_SERIES = (3.3565514853511427e-3, 6.5718727752939625e-6, 1.764564364678164e-8, 5.3284785490533986e-11)


def lambert93_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """Returns (lon, lat) columns in degrees for Lambert-93 metre columns x and y."""
    dx = x - F.lit(XS)
    dy = F.lit(YS) - y
    r = F.sqrt(dx * dx + dy * dy)
    chi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(F.pow(r / F.lit(C), F.lit(1.0 / N)))
    lat = chi
    for k, coef in enumerate(LAT_SERIES, start=1):
        lat = lat + F.lit(coef) * F.sin(F.lit(2.0 * k) * chi)
    lon = F.lit(LON0) + F.degrees(F.atan2(dx, dy) / F.lit(N))
    return lon, F.degrees(lat)


def lambert93_to_lonlat_python(x: float, y: float) -> tuple[float, float]:
    """The same transform for one point, for checks and small driver-side values."""
    dx = x - XS
    dy = YS - y
    chi = math.pi / 2 - 2 * math.atan((math.hypot(dx, dy) / C) ** (1 / N))
    lat = chi + sum(c * math.sin(2 * k * chi) for k, c in enumerate(LAT_SERIES, start=1))
    return LON0 + math.degrees(math.atan2(dx, dy) / N), math.degrees(lat)
