"""Spatial summaries: a 0.1-degree grid of crash counts and grid-based hot spots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.plans.current import current_crashes
from crashlens.plans.timeline import _CURRENT, fatal_crash_ids
from crashlens.session import checkpoint_root
from crashlens.sources.tables import read_table

# Hot spots: a grid cell is dense when it holds at least DENSITY_FACTOR times
# the mean crashes of occupied cells, and at least MIN_CELL_CRASHES.
DENSITY_FACTOR = 3.0
MIN_CELL_CRASHES = 3


def _cell_index(c: str) -> Column:
    # Floor to one decimal on the stored decimal value (double -> shortest
    # decimal text); a coordinate too large for a decimal gives no cell
    # instead of failing the job.
    return F.floor(F.col(c).try_cast("decimal(30,10)") * 10).try_cast("long")


def located_crashes(crashes: DataFrame) -> DataFrame:
    """Current crashes with a usable location (not NULL, not exactly 0.0/0.0)."""
    cur = current_crashes(crashes, ["LATITUDE", "LONGITUDE"])
    return cur.where(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
                     & ~((F.col("LATITUDE") == 0.0) & (F.col("LONGITUDE") == 0.0)))


def _with_fatal(df: DataFrame, persons: DataFrame) -> DataFrame:
    return df.join(fatal_crash_ids(persons).withColumn("_fatal", F.lit(True)), "CRASH_ID", "left")


def geo_grid_density(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Current crashes and fatal crashes per 0.1-degree cell (south-west corner)."""
    cells = located_crashes(crashes).select("CRASH_ID", _cell_index("LATITUDE").alias("_i"),
                                            _cell_index("LONGITUDE").alias("_j"))
    return (
        _with_fatal(cells, persons).groupBy("_i", "_j")
        .agg(F.count(F.lit(1)).alias("crashes"), F.count("_fatal").alias("fatal_crashes"))
        .select((F.col("_i") / 10.0).alias("cell_lat"), (F.col("_j") / 10.0).alias("cell_lon"),
                "crashes", "fatal_crashes")
    )


GEO_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(CAST(CAST(c.LATITUDE AS VARCHAR) AS DECIMAL(20, 10)) * 10) AS BIGINT) / 10.0 AS cell_lat,
       CAST(floor(CAST(CAST(c.LONGITUDE AS VARCHAR) AS DECIMAL(20, 10)) * 10) AS BIGINT) / 10.0 AS cell_lon,
       count(*) AS crashes, count(f.CRASH_ID) AS fatal_crashes
FROM {_CURRENT} c LEFT JOIN (SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') f
  ON c.CRASH_ID = f.CRASH_ID
WHERE c.LATITUDE IS NOT NULL AND c.LONGITUDE IS NOT NULL AND NOT (c.LATITUDE = 0.0 AND c.LONGITUDE = 0.0)
GROUP BY ALL
"""


def geo_grid_density_job(spark: SparkSession, root: str) -> DataFrame:
    return geo_grid_density(read_table(spark, root, "crashes"), read_table(spark, root, "persons"))


def _cell_id(i: Column, j: Column) -> Column:
    # Unique id of a cell: latitude index in the high digits, longitude index in the low.
    return (i + 1000) * 10_000 + (j + 2000)


def hotspot_clusters(crashes: DataFrame, persons: DataFrame, density_factor: float = DENSITY_FACTOR,
                     min_cell_crashes: int = MIN_CELL_CRASHES) -> DataFrame:
    """Hot spots: connected groups of dense 0.1-degree cells (8-neighbourhood).

    A cell is dense when it holds at least ``density_factor`` times the mean
    crashes per occupied cell (one number computed first), and at least
    ``min_cell_crashes``.
    Adjacent dense cells are linked and grouped by connected components, so a
    hot spot can span any number of cells.  Reports each cluster's crash-weighted
    centre, cells, crashes, fatal crashes and fatal share.
    """
    located = located_crashes(crashes).select(
        "CRASH_ID", "LATITUDE", "LONGITUDE", _cell_index("LATITUDE").alias("i"), _cell_index("LONGITUDE").alias("j"))
    all_cells = (_with_fatal(located, persons).groupBy("i", "j")
                 .agg(F.count(F.lit(1)).alias("crashes"), F.count("_fatal").alias("fatal_crashes"),
                      F.sum("LATITUDE").alias("lat_sum"), F.sum("LONGITUDE").alias("lon_sum")))
    # Cells are bounded by the map, and read twice (mean, then dense cells).
    checkpoint_root(crashes.sparkSession)
    all_cells = all_cells.checkpoint()
    mean = all_cells.agg(F.avg("crashes")).first()[0] or 0.0
    threshold = max(float(min_cell_crashes), density_factor * mean)
    cells = all_cells.where(F.col("crashes") >= threshold).withColumn("cell", _cell_id(F.col("i"), F.col("j")))
    offsets = F.array(*(F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)))
    near = cells.select("cell", "i", "j", F.explode(offsets).alias("o")).select(
        F.col("cell").alias("src"), _cell_id(F.col("i") + F.col("o.di"), F.col("j") + F.col("o.dj")).alias("dst"))
    edges = near.join(cells.select(F.col("cell").alias("dst")), "dst").select("src", "dst")
    linked = connected_components(edges)
    labelled = cells.join(linked.withColumnRenamed("node", "cell"), "cell", "left").withColumn(
        "cluster_id", F.coalesce("component", "cell"))
    return (
        labelled.groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("cells"), F.sum("crashes").alias("crashes"),
             F.sum("fatal_crashes").alias("fatal_crashes"), F.sum("lat_sum").alias("lat_sum"),
             F.sum("lon_sum").alias("lon_sum"))
        .select("cluster_id", (F.col("lat_sum") / F.col("crashes")).alias("centre_lat"),
                (F.col("lon_sum") / F.col("crashes")).alias("centre_lon"), "cells", "crashes", "fatal_crashes",
                (F.col("fatal_crashes") / F.col("crashes")).alias("fatal_share"))
    )


def hotspot_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return hotspot_clusters(read_table(spark, root, "crashes"), read_table(spark, root, "persons"))
