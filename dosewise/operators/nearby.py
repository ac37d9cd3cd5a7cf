"""Points within a distance of each other on the globe, by an equal join on map cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
CROWDED = 1000  # points of a cell that are compared in one part


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface of a sphere (haversine formula), in kilometres."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.asin(F.sqrt(F.least(F.lit(1.0), chord))) * (2 * EARTH_RADIUS_KM)


def pairs_within(points: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """Each row of ``points`` beside each row of ``places`` at most ``radius_km`` away.

    Both have ``lat`` and ``lon`` in degrees, never null; their other columns must differ in
    name. The places' coordinates come back as ``place_lat`` and ``place_lon``.

    The map is cut into bands as high as the radius, and each band into cells as wide as
    the radius there, so that a point looks into about nine cells at any latitude. Crowded
    cells are split, and their points look into each part.
    """
    height = math.degrees(radius_km / EARTH_RADIUS_KM)
    band = lambda lat: F.floor(lat / height)
    # Cells around the globe in a band, by its edge nearer to a pole; one at least.
    edge = lambda b: F.least(F.lit(90.0), F.greatest(F.abs(b * height), F.abs((b + 1) * height)))
    around = lambda b: F.greatest(F.lit(1), F.floor(F.cos(F.radians(edge(b))) * (360 / height))).cast("long")
    cell = lambda lon, n: F.floor((lon + 180) / 360 * n)

    stored = places.withColumnsRenamed({"lat": "place_lat", "lon": "place_lon"}).withColumn(
        "band", band(F.col("place_lat")))
    stored = stored.withColumn("cell", F.pmod(cell(F.col("place_lon"), around(F.col("band"))), around(F.col("band"))))
    parts = stored.groupBy("band", "cell").agg(F.ceil(F.count("*") / CROWDED).alias("parts"))
    stored = stored.join(parts, ["band", "cell"]).withColumn(
        "part", F.pmod(F.xxhash64("place_lat", "place_lon"), "parts")).drop("parts")

    # How far the circle reaches to the east and west; all around near a pole.
    reach = F.when(F.abs("lat") + height >= 90, 180.0).otherwise(
        F.degrees(F.asin(F.sin(F.radians(F.lit(height))) / F.cos(F.radians("lat")))) * (1 + 1e-9) + 1e-9)
    looking = (points.withColumn("reach", reach)
               .withColumn("band", F.explode(F.sequence(band(F.col("lat")) - 1, band(F.col("lat")) + 1)))
               .withColumn("around", around(F.col("band"))))
    first, last = (cell(F.col("lon") + side * F.col("reach"), F.col("around")) for side in (-1, 1))
    looking = (looking.withColumn("cell", F.explode(F.sequence(first, F.least(last, first + F.col("around") - 1))))
               .withColumn("cell", F.pmod("cell", "around")).drop("reach", "around")
               .join(parts, ["band", "cell"])
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts"))
    near = great_circle_km(F.col("lat"), F.col("lon"), F.col("place_lat"), F.col("place_lon")) <= radius_km
    return looking.join(stored, ["band", "cell", "part"]).where(near).drop("band", "cell", "part")
