"""Secondary crashes: crashes soon after and close to an earlier one, as in its tailback.

The earth is cut into cells so small that any two points of a cell are within the
distance searched.  Each crash visits all cells that its surroundings touch and is
compared there only with the next crash of the cell: a later one has that next crash
itself as a nearer earlier crash.  So the comparisons grow with the number of crashes,
however crowded a junction is, and time slots cut a junction's years into many groups.
"""

from __future__ import annotations

from math import asin, pi, sin, sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.plans.current import current_crashes
from crashlens.plans.timeline import _CURRENT
from crashlens.session import checkpoint_root
from crashlens.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
MAX_HOURS = 2.0
MAX_KM = 3.2
MICROS_PER_MINUTE = 60_000_000
# A slot holds so many times the hours searched; a crash near its end visits the next slot too.
_SLOT = 12


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between points given in radians."""
    part = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


class CellGrid:
    """Bands of latitude, each cut into columns; two points of a cell are at most ``max_km`` apart."""

    def __init__(self, max_km: float):
        self.reach = max_km / EARTH_RADIUS_KM
        self.edge = sqrt(2) * sin(self.reach / 2) * (1 - 1e-9)
        self.bands = -int(-pi // self.edge)
        self.height = pi / self.bands

    def _band(self, lat: Column) -> Column:
        return F.least(F.greatest(F.floor((lat + pi / 2) / self.height), F.lit(0)), F.lit(self.bands - 1)).cast("int")

    def _columns(self, band: Column) -> Column:
        low = band * self.height - pi / 2
        widest = F.when((low < 0) & (low + self.height > 0), 0.0).otherwise(F.least(F.abs(low), F.abs(low + self.height)))
        return F.greatest(F.ceil(2 * pi * F.cos(widest) / self.edge), F.lit(1))

    def _column(self, lon: Column, columns: Column) -> Column:
        return F.floor((lon + pi) / (2 * pi) * columns)

    def cell(self, lat: Column, lon: Column) -> Column:
        band = self._band(lat)
        columns = self._columns(band)
        return band * F.lit(1 << 32) + F.pmod(self._column(lon, columns), columns)

    def with_cells_around(self, df: DataFrame, lat: str, lon: str) -> DataFrame:
        """Repeat every row for each ``cell`` that points within reach of it can lie in."""
        y, x, reach = F.col(lat), F.col(lon), self.reach + 1e-9
        # Around a pole every longitude is near.
        spread = F.when(F.abs(y) + reach < pi / 2, F.asin(F.least(F.lit(sin(reach)) / F.cos(y), F.lit(1.0)))).otherwise(F.lit(pi)) + 1e-9
        band = F.col("_band")
        columns = self._columns(band)
        first = self._column(x - spread, columns)
        last = F.least(self._column(x + spread, columns), first + columns - 1)
        return (df.withColumn("_band", F.explode(F.sequence(self._band(y - reach), self._band(y + reach))))
                .withColumn("_column", F.explode(F.sequence(first, last)))
                .withColumn("cell", band * F.lit(1 << 32) + F.pmod(F.col("_column"), columns)).drop("_band", "_column"))


def secondary_crashes(crashes: DataFrame, max_hours: float = MAX_HOURS, max_km: float = MAX_KM) -> DataFrame:
    """Current crashes that happened at most ``max_hours`` after and ``max_km`` from an earlier one.

    Each has one row with the latest such earlier crash (of several at one time, the smallest id), the minutes
    between them and their distance.  Crashes at the same instant are not earlier than each other.
    """
    if not 0 < max_km < 5000 or max_hours <= 0:
        raise ValueError("max_km must be between 0 and 5000, and max_hours above 0")
    grid, most = CellGrid(max_km), int(max_hours * 60 * MICROS_PER_MINUTE)
    checkpoint_root(crashes.sparkSession)
    located = (current_crashes(crashes, ["CRASH_TS", "LATITUDE", "LONGITUDE"])
               .where(F.col("CRASH_TS").isNotNull() & F.col("LATITUDE").between(-90, 90) & F.col("LONGITUDE").between(-180, 180)
                      & ~((F.col("LATITUDE") == 0) & (F.col("LONGITUDE") == 0)))
               .select("CRASH_ID", F.unix_micros("CRASH_TS").alias("t"), F.radians("LATITUDE").alias("lat"), F.radians("LONGITUDE").alias("lon")).checkpoint())
    # Crashes filed at the same place and instant have the same answer and stand for each other.
    points = (located.groupBy("t", "lat", "lon").agg(F.min("CRASH_ID").alias("id"))
              .withColumn("own_cell", grid.cell(F.col("lat"), F.col("lon"))).checkpoint())

    slot = F.floor(F.col("t") / (_SLOT * most))
    visits = (grid.with_cells_around(points, "lat", "lon")
              .withColumn("slot", F.explode(F.sequence(slot, F.floor((F.col("t") + most) / (_SLOT * most)))))
              .withColumn("own_t", F.when((F.col("cell") == F.col("own_cell")) & (F.col("slot") == slot), F.col("t"))))
    later = Window.partitionBy("cell", "slot").orderBy(F.col("t").desc()).rangeBetween(Window.unboundedPreceding, -1)
    earlier = (visits.withColumn("next_t", F.min("own_t").over(later)).where(F.col("next_t") - F.col("t") <= most)
               .select("cell", F.col("next_t").alias("t"), F.struct(F.col("t").alias("t"), (-F.col("id")).alias("minus_id"), "lat", "lon").alias("first")))

    found = (points.withColumnRenamed("own_cell", "cell").join(earlier, ["cell", "t"])
             .withColumn("km", distance_km(F.col("first.lat"), F.col("first.lon"), F.col("lat"), F.col("lon")))
             .where(F.col("km") <= max_km)
             .groupBy("t", "lat", "lon").agg(F.max(F.struct("first.t", "first.minus_id", "km")).alias("first")))
    return located.join(found, ["t", "lat", "lon"]).select(
        "CRASH_ID", (-F.col("first.minus_id")).alias("primary_crash_id"),
        ((F.col("t") - F.col("first.t")) / float(MICROS_PER_MINUTE)).alias("minutes_after"), F.col("first.km").alias("distance_km"))


def secondary_crashes_job(spark: SparkSession, root: str) -> DataFrame:
    return secondary_crashes(read_table(spark, root, "crashes"))


SECONDARY_CRASHES_SQL = f"""
WITH c AS (SELECT CRASH_ID, epoch_us(CRASH_TS) AS t, radians(LATITUDE) AS lat, radians(LONGITUDE) AS lon FROM {_CURRENT}
           WHERE CRASH_TS IS NOT NULL AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180
             AND NOT (LATITUDE = 0 AND LONGITUDE = 0)),
pairs AS (SELECT b.CRASH_ID, a.CRASH_ID AS primary_crash_id, a.t AS earlier, (b.t - a.t) / 60e6 AS minutes_after,
            2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_km
          FROM c a JOIN c b ON a.t < b.t AND a.t >= b.t - 7200000000)
SELECT CRASH_ID, primary_crash_id, minutes_after, distance_km FROM pairs WHERE distance_km <= 3.2
QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY earlier DESC, primary_crash_id) = 1
"""
