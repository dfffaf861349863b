"""Rates, shares and distributions over persons, units and crashes.

Pattern used throughout: facts are first reduced to one small row per crash
(or per unit key) - counts of distinct person keys, flags - and only then
joined to the current crash for its county, time or conditions.  The join is
then one-to-one on ``CRASH_ID`` and a crash id carrying a large share of the
child rows cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.codes import age_band, vehicle_age_band
from crashlens.functions.text import code, county
from crashlens.functions.time import utc_hour, utc_year
from crashlens.plans.current import current_crashes
from crashlens.plans.relations import speeding_charges
from crashlens.plans.timeline import _CURRENT, _county_sql, fatal_crash_ids
from crashlens.schemas import PERSON_KEY, UNIT_KEY
from crashlens.sources.tables import read_table

KILLED = "KILLED"
MOTORCYCLE_DRIVER = "DRIVER OF MOTORCYCLE TYPE VEHICLE"
# Plate codes that say nothing about where a vehicle is registered.
UNKNOWN_PLATES = ("NA", "UN", "98")
HOME_PLATE = "TX"
# Person injury severities from most to least severe.
SEVERITY_ORDER = ("KILLED", "INCAPACITATING INJURY", "NON-INCAPACITATING INJURY", "POSSIBLE INJURY", "NOT INJURED")


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def _killed_rate_by(persons: DataFrame, group: Column, name: str) -> DataFrame:
    keys = (
        persons.select(*PERSON_KEY, group.alias(name),
                       (F.col("PRSN_INJRY_SEV_ID") == KILLED).alias("_k"))
        .groupBy(name, *PERSON_KEY)
        .agg(F.coalesce(F.max("_k"), F.lit(False)).alias("_k"))
    )
    return (
        keys.groupBy(name)
        .agg(F.count(F.lit(1)).alias("persons"), F.count_if("_k").alias("killed"))
        .withColumn("killed_rate", F.col("killed") / F.col("persons"))
    )


# ---------------------------------------------------------------- age band rates
def age_band_injury_rates(persons: DataFrame) -> DataFrame:
    """Distinct persons, killed persons and fatality rate per age band."""
    return _killed_rate_by(persons, age_band("PRSN_AGE"), "age_band")


_AGE_BAND_SQL = """CASE WHEN PRSN_AGE IS NULL OR PRSN_AGE = 0 OR PRSN_AGE > 120 THEN 'unknown'
  WHEN PRSN_AGE <= 15 THEN '<16' WHEN PRSN_AGE <= 20 THEN '16-20' WHEN PRSN_AGE <= 24 THEN '21-24'
  WHEN PRSN_AGE <= 34 THEN '25-34' WHEN PRSN_AGE <= 44 THEN '35-44' WHEN PRSN_AGE <= 54 THEN '45-54'
  WHEN PRSN_AGE <= 64 THEN '55-64' WHEN PRSN_AGE <= 74 THEN '65-74' ELSE '75+' END"""


def _killed_rate_sql(group_sql: str, name: str, where: str = "TRUE") -> str:
    return f"""
SELECT {name}, count(*) AS persons, count(*) FILTER (WHERE k) AS killed,
       count(*) FILTER (WHERE k) / count(*) AS killed_rate
FROM (SELECT {group_sql} AS {name}, CRASH_ID, UNIT_NBR, PRSN_NBR,
             coalesce(bool_or(PRSN_INJRY_SEV_ID = 'KILLED'), false) AS k
      FROM persons WHERE {where} GROUP BY ALL)
GROUP BY {name}
"""


AGE_BAND_INJURY_RATES_SQL = _killed_rate_sql(_AGE_BAND_SQL, "age_band")


def age_band_injury_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return age_band_injury_rates(read_table(spark, root, "persons"))


# ------------------------------------------------------------ helmet fatality rates
def helmet_fatality_rates(persons: DataFrame) -> DataFrame:
    """Fatality rate of motorcycle drivers per helmet code as stored."""
    riders = persons.where(F.col("PRSN_TYPE_ID") == MOTORCYCLE_DRIVER)
    return _killed_rate_by(riders, F.col("PRSN_HELMET_ID"), "PRSN_HELMET_ID")


HELMET_FATALITY_RATES_SQL = _killed_rate_sql(
    "PRSN_HELMET_ID", "PRSN_HELMET_ID", "PRSN_TYPE_ID = 'DRIVER OF MOTORCYCLE TYPE VEHICLE'")


def helmet_fatality_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return helmet_fatality_rates(read_table(spark, root, "persons"))


# ------------------------------------------------------------ alcohol by age band
def alcohol_by_age_band(persons: DataFrame) -> DataFrame:
    """Share of alcohol-tested distinct person rows with a positive result, per age band."""
    result = F.upper(F.trim("PRSN_ALC_RSLT_ID"))
    return (
        persons.distinct()
        .select(age_band("PRSN_AGE").alias("age_band"), result.alias("result"))
        .groupBy("age_band")
        .agg(F.count_if(F.col("result").isin("POSITIVE", "NEGATIVE")).alias("tested"),
             F.count_if(F.col("result") == "POSITIVE").alias("positive"))
        .withColumn("positive_rate", _ratio("positive", "tested"))
    )


ALCOHOL_BY_AGE_BAND_SQL = f"""
SELECT age_band, count(*) FILTER (WHERE r IN ('POSITIVE', 'NEGATIVE')) AS tested,
       count(*) FILTER (WHERE r = 'POSITIVE') AS positive,
       CASE WHEN count(*) FILTER (WHERE r IN ('POSITIVE', 'NEGATIVE')) > 0
            THEN count(*) FILTER (WHERE r = 'POSITIVE') / count(*) FILTER (WHERE r IN ('POSITIVE', 'NEGATIVE')) END
         AS positive_rate
FROM (SELECT {_AGE_BAND_SQL} AS age_band, upper(trim(PRSN_ALC_RSLT_ID)) AS r FROM (SELECT DISTINCT * FROM persons))
GROUP BY age_band
"""


def alcohol_by_age_band_job(spark: SparkSession, root: str) -> DataFrame:
    return alcohol_by_age_band(read_table(spark, root, "persons"))


# ---------------------------------------------------------- fatal share by group
def _fatal_share_by(crashes: DataFrame, persons: DataFrame, columns: list[str], groups: list[Column],
                    share: str) -> DataFrame:
    cur = current_crashes(crashes, columns)
    fatal = fatal_crash_ids(persons).withColumn("_fatal", F.lit(True))
    return (
        cur.join(fatal, "CRASH_ID", "left")
        .groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("crashes"), F.count("_fatal").alias("fatal_crashes"))
        .withColumn(share, F.col("fatal_crashes") / F.col("crashes"))
    )


def speed_limit_fatality_rate(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Share of current crashes that were fatal per posted limit (NULL for unknown limits)."""
    limit = F.when(F.col("CRASH_SPEED_LIMIT") > 0, F.col("CRASH_SPEED_LIMIT")).alias("speed_limit")
    return _fatal_share_by(crashes, persons, ["CRASH_SPEED_LIMIT"], [limit], "fatal_rate")


def _fatal_share_sql(group_sql: str, share: str) -> str:
    return f"""
SELECT {group_sql}, count(*) AS crashes, count(f.CRASH_ID) AS fatal_crashes, count(f.CRASH_ID) / count(*) AS {share}
FROM {_CURRENT} c
LEFT JOIN (SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') f ON c.CRASH_ID = f.CRASH_ID
GROUP BY ALL
"""


SPEED_LIMIT_FATALITY_RATE_SQL = _fatal_share_sql(
    "CASE WHEN CRASH_SPEED_LIMIT > 0 THEN CRASH_SPEED_LIMIT END AS speed_limit", "fatal_rate")


def speed_limit_fatality_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return speed_limit_fatality_rate(read_table(spark, root, "crashes"), read_table(spark, root, "persons"))


def weather_light_fatal_share(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Share of current crashes that were fatal per (weather, light) as stored."""
    cols = ["WTHR_COND_ID", "LIGHT_COND_ID"]
    return _fatal_share_by(crashes, persons, cols, [F.col(c) for c in cols], "fatal_share")


WEATHER_LIGHT_FATAL_SHARE_SQL = _fatal_share_sql("WTHR_COND_ID, LIGHT_COND_ID", "fatal_share")


def weather_light_fatal_share_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_light_fatal_share(read_table(spark, root, "crashes"), read_table(spark, root, "persons"))


def fatal_share_by_hour_and_light(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Share of current crashes that were fatal per UTC hour of day and light condition.

    Crashes without a time fall under a NULL hour; the light condition is as stored.
    """
    groups = [utc_hour("CRASH_TS").alias("hour"), F.col("LIGHT_COND_ID")]
    return _fatal_share_by(crashes, persons, ["CRASH_TS", "LIGHT_COND_ID"], groups, "fatal_share")


FATAL_SHARE_BY_HOUR_AND_LIGHT_SQL = _fatal_share_sql(
    "CAST(hour(timezone('UTC', CRASH_TS)) AS INTEGER) AS hour, LIGHT_COND_ID", "fatal_share")


def fatal_share_by_hour_and_light_job(spark: SparkSession, root: str) -> DataFrame:
    return fatal_share_by_hour_and_light(read_table(spark, root, "crashes"), read_table(spark, root, "persons"))


# ------------------------------------------------------ out-of-state vehicle share
def out_of_state_vehicle_share(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Share of units with known plates that carry an out-of-state plate, per county."""
    plate = F.upper(F.trim("VEH_LIC_STATE_ID"))
    triples = units.select(*UNIT_KEY, plate.alias("plate")).distinct()
    known = F.col("plate").isNotNull() & (F.col("plate") != "") & ~F.col("plate").isin(*UNKNOWN_PLATES)
    per_crash = triples.groupBy("CRASH_ID").agg(
        F.count_if(known).alias("known"),
        F.count_if(known & (F.col("plate") != HOME_PLATE)).alias("out_of_state"))
    cur = current_crashes(crashes, ["CNTY_NAME"]).select("CRASH_ID", county())
    return (
        cur.join(per_crash, "CRASH_ID")
        .groupBy("county")
        .agg(F.sum("known").alias("known"), F.sum("out_of_state").alias("out_of_state"))
        .withColumn("out_of_state_share", _ratio("out_of_state", "known"))
    )


OUT_OF_STATE_VEHICLE_SHARE_SQL = f"""
WITH t AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, upper(trim(VEH_LIC_STATE_ID)) AS plate FROM units),
c AS (SELECT CRASH_ID, {_county_sql()} AS county FROM {_CURRENT})
SELECT county, count(*) FILTER (WHERE k) AS known, count(*) FILTER (WHERE k AND plate <> 'TX') AS out_of_state,
       CASE WHEN count(*) FILTER (WHERE k) > 0
            THEN count(*) FILTER (WHERE k AND plate <> 'TX') / count(*) FILTER (WHERE k) END AS out_of_state_share
FROM (SELECT c.county, t.plate,
             coalesce(t.plate IS NOT NULL AND t.plate <> '' AND t.plate NOT IN ('NA', 'UN', '98'), false) AS k
      FROM t JOIN c ON t.CRASH_ID = c.CRASH_ID)
GROUP BY county
"""


def out_of_state_vehicle_share_job(spark: SparkSession, root: str) -> DataFrame:
    return out_of_state_vehicle_share(read_table(spark, root, "crashes"), read_table(spark, root, "units"))


# ------------------------------------------------------------ vehicle age casualties
def vehicle_age_casualties(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Units and casualties per vehicle-age band (crash year minus model year)."""
    casualties = F.coalesce(F.col("TOT_INJRY_CNT").cast("long"), F.lit(0)) + F.coalesce(F.col("DEATH_CNT"), F.lit(0))
    per_year = (
        units.distinct()
        .groupBy("CRASH_ID", "VEH_MOD_YEAR")
        .agg(F.count(F.lit(1)).alias("units"), F.sum(casualties).alias("casualties"))
    )
    cur = current_crashes(crashes, ["CRASH_TS"]).select("CRASH_ID", utc_year("CRASH_TS").alias("crash_year"))
    band = vehicle_age_band(F.col("crash_year") - F.col("VEH_MOD_YEAR")).alias("age_band")
    return (
        per_year.join(cur, "CRASH_ID")
        .groupBy(band)
        .agg(F.sum("units").alias("units"), F.sum("casualties").alias("casualties"))
        .withColumn("casualties_per_unit", F.col("casualties") / F.col("units"))
    )


VEHICLE_AGE_CASUALTIES_SQL = f"""
SELECT age_band, count(*) AS units, CAST(sum(cas) AS BIGINT) AS casualties, sum(cas) / count(*) AS casualties_per_unit
FROM (SELECT CASE WHEN a IS NULL OR a < -1 OR a > 60 THEN 'unknown' WHEN a <= 2 THEN '0-2' WHEN a <= 5 THEN '3-5'
                  WHEN a <= 10 THEN '6-10' WHEN a <= 15 THEN '11-15' WHEN a <= 20 THEN '16-20' ELSE '21+' END AS age_band,
             cas
      FROM (SELECT year(timezone('UTC', c.CRASH_TS)) - u.VEH_MOD_YEAR AS a,
                   coalesce(u.TOT_INJRY_CNT, 0) + coalesce(u.DEATH_CNT, 0) AS cas
            FROM (SELECT DISTINCT * FROM units) u JOIN {_CURRENT} c ON u.CRASH_ID = c.CRASH_ID))
GROUP BY age_band
"""


def vehicle_age_casualties_job(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_age_casualties(read_table(spark, root, "crashes"), read_table(spark, root, "units"))


# ------------------------------------------------- unlicensed driver share by county
def unlicensed_driver_share_by_county(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Share of persons with known licence status who were unlicensed, per county."""
    lic = F.upper(F.trim("DRVR_LIC_TYPE_ID"))
    status = (F.when(lic == "UNLICENSED", "unlicensed")
              .when(lic.isNull() | lic.isin("", "NA", "UNKNOWN"), "unknown")
              .otherwise("licensed"))
    keyed = persons.select(*PERSON_KEY, status.alias("status")).distinct()
    per_crash = keyed.groupBy("CRASH_ID").agg(
        F.count_if(F.col("status") == "licensed").alias("licensed"),
        F.count_if(F.col("status") == "unlicensed").alias("unlicensed"))
    cur = current_crashes(crashes, ["CNTY_NAME"]).select("CRASH_ID", county())
    return (
        cur.join(per_crash, "CRASH_ID")
        .groupBy("county")
        .agg(F.sum(F.col("licensed") + F.col("unlicensed")).alias("known"), F.sum("unlicensed").alias("unlicensed"))
        .withColumn("unlicensed_share", _ratio("unlicensed", "known"))
    )


UNLICENSED_DRIVER_SHARE_BY_COUNTY_SQL = f"""
WITH k AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR,
             CASE WHEN upper(trim(DRVR_LIC_TYPE_ID)) = 'UNLICENSED' THEN 'unlicensed'
                  WHEN DRVR_LIC_TYPE_ID IS NULL OR upper(trim(DRVR_LIC_TYPE_ID)) IN ('', 'NA', 'UNKNOWN') THEN 'unknown'
                  ELSE 'licensed' END AS status FROM persons),
c AS (SELECT CRASH_ID, {_county_sql()} AS county FROM {_CURRENT})
SELECT county, count(*) FILTER (WHERE status <> 'unknown') AS known, count(*) FILTER (WHERE status = 'unlicensed') AS unlicensed,
       CASE WHEN count(*) FILTER (WHERE status <> 'unknown') > 0
            THEN count(*) FILTER (WHERE status = 'unlicensed') / count(*) FILTER (WHERE status <> 'unknown') END
         AS unlicensed_share
FROM k JOIN c ON k.CRASH_ID = c.CRASH_ID GROUP BY county
"""


def unlicensed_driver_share_by_county_job(spark: SparkSession, root: str) -> DataFrame:
    return unlicensed_driver_share_by_county(read_table(spark, root, "crashes"), read_table(spark, root, "persons"))


# ------------------------------------------------------------ crash size distribution
def crash_size_distribution(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes per number of distinct units recorded (0 when a crash has none)."""
    sizes = units.select(*UNIT_KEY).distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"))
    ids = crashes.select("CRASH_ID").distinct()
    return (
        ids.join(sizes, "CRASH_ID", "left")
        .groupBy(F.coalesce("n", F.lit(0)).alias("units_in_crash"))
        .agg(F.count(F.lit(1)).alias("crashes"))
    )


CRASH_SIZE_DISTRIBUTION_SQL = """
SELECT coalesce(n, 0) AS units_in_crash, count(*) AS crashes
FROM (SELECT DISTINCT CRASH_ID FROM crashes) c
LEFT JOIN (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n FROM units GROUP BY CRASH_ID) u ON c.CRASH_ID = u.CRASH_ID
GROUP BY ALL
"""


def crash_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return crash_size_distribution(read_table(spark, root, "crashes"), read_table(spark, root, "units"))


# ------------------------------------------------------------ crash severity summary
def crash_severity_summary(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Current crashes per most severe person injury; 'UNKNOWN' when no known
    severity, 'NO PERSON RECORD' when the crash has no person row."""
    n = len(SEVERITY_ORDER)
    sev = F.col("PRSN_INJRY_SEV_ID")
    rank = F.when(sev == SEVERITY_ORDER[0], n)
    for i, label in enumerate(SEVERITY_ORDER[1:], start=1):
        rank = rank.when(sev == label, n - i)
    per_crash = persons.groupBy("CRASH_ID").agg(F.max(rank.otherwise(0)).alias("_rank"))
    label = F.when(F.col("_rank").isNull(), "NO PERSON RECORD").when(F.col("_rank") == 0, "UNKNOWN")
    for i, name in enumerate(SEVERITY_ORDER):
        label = label.when(F.col("_rank") == n - i, name)
    return (
        crashes.select("CRASH_ID").distinct()
        .join(per_crash, "CRASH_ID", "left")
        .groupBy(label.alias("crash_severity"))
        .agg(F.count(F.lit(1)).alias("crashes"))
    )


CRASH_SEVERITY_SUMMARY_SQL = """
WITH r AS (SELECT CRASH_ID, max(CASE PRSN_INJRY_SEV_ID WHEN 'KILLED' THEN 5 WHEN 'INCAPACITATING INJURY' THEN 4
                              WHEN 'NON-INCAPACITATING INJURY' THEN 3 WHEN 'POSSIBLE INJURY' THEN 2
                              WHEN 'NOT INJURED' THEN 1 ELSE 0 END) AS rk FROM persons GROUP BY CRASH_ID)
SELECT CASE WHEN rk IS NULL THEN 'NO PERSON RECORD' WHEN rk = 5 THEN 'KILLED' WHEN rk = 4 THEN 'INCAPACITATING INJURY'
            WHEN rk = 3 THEN 'NON-INCAPACITATING INJURY' WHEN rk = 2 THEN 'POSSIBLE INJURY'
            WHEN rk = 1 THEN 'NOT INJURED' ELSE 'UNKNOWN' END AS crash_severity, count(*) AS crashes
FROM (SELECT DISTINCT CRASH_ID FROM crashes) c LEFT JOIN r USING (CRASH_ID)
GROUP BY ALL
"""


def crash_severity_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return crash_severity_summary(read_table(spark, root, "crashes"), read_table(spark, root, "persons"))


# ------------------------------------------------------------ licence-based rates
def _unit_share(licence_rows: DataFrame, source: str, name: str, hit_keys: DataFrame, hits: str, share: str) -> DataFrame:
    units = licence_rows.select(*UNIT_KEY, code(source).alias(name)).distinct()
    flagged = hit_keys.select(*UNIT_KEY).distinct().withColumn("_hit", F.lit(True))
    return (
        units.join(flagged, list(UNIT_KEY), "left")
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("units"), F.count("_hit").alias(hits))
        .withColumn(share, F.col(hits) / F.col("units"))
    )


def endorsement_charge_rates(endorsements: DataFrame, charges: DataFrame) -> DataFrame:
    """Share of units with any charge, per driver licence endorsement."""
    return _unit_share(endorsements, "DRVR_LIC_ENDORS_ID", "endorsement", charges,
                       "charged_units", "charged_share")


def _unit_share_sql(table: str, source: str, name: str, hit_sql: str, hits: str, share: str) -> str:
    return f"""
SELECT {name}, count(*) AS units, count(h.CRASH_ID) AS {hits}, count(h.CRASH_ID) / count(*) AS {share}
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, nullif(upper(trim({source})), '') AS {name} FROM {table}) u
LEFT JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges WHERE {hit_sql}) h
  ON u.CRASH_ID = h.CRASH_ID AND u.UNIT_NBR = h.UNIT_NBR
GROUP BY {name}
"""


ENDORSEMENT_CHARGE_RATES_SQL = _unit_share_sql(
    "endorsements", "DRVR_LIC_ENDORS_ID", "endorsement", "TRUE", "charged_units", "charged_share")


def endorsement_charge_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return endorsement_charge_rates(read_table(spark, root, "endorsements"), read_table(spark, root, "charges"))


def restriction_speeding_rates(restrictions: DataFrame, charges: DataFrame) -> DataFrame:
    """Share of units with a speeding charge, per driver licence restriction."""
    return _unit_share(restrictions, "DRVR_LIC_RESTRIC_ID", "restriction", speeding_charges(charges),
                       "speeding_units", "speeding_share")


RESTRICTION_SPEEDING_RATES_SQL = _unit_share_sql(
    "restrictions", "DRVR_LIC_RESTRIC_ID", "restriction", "contains(upper(CHARGE), 'SPEED')",
    "speeding_units", "speeding_share")


def restriction_speeding_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return restriction_speeding_rates(read_table(spark, root, "restrictions"), read_table(spark, root, "charges"))


# ------------------------------------------------------ contributing factor outcomes
def contributing_factor_outcomes(units: DataFrame) -> DataFrame:
    """Distinct unit rows, injuries and deaths per normalised main contributing factor."""
    return (
        units.distinct()
        .groupBy(code("CONTRIB_FACTR_1_ID").alias("factor"))
        .agg(F.count(F.lit(1)).alias("unit_rows"),
             F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).alias("injured"),
             F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).alias("killed"))
    )


CONTRIBUTING_FACTOR_OUTCOMES_SQL = """
SELECT nullif(upper(trim(CONTRIB_FACTR_1_ID)), '') AS factor, count(*) AS unit_rows,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injured, CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS killed
FROM (SELECT DISTINCT * FROM units) GROUP BY ALL
"""


def contributing_factor_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return contributing_factor_outcomes(read_table(spark, root, "units"))


# -------------------------------------------------------- death count reconciliation
def death_count_reconciliation(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes where more primary persons are recorded killed than the units' death counts add up to."""
    unit_deaths = units.distinct().groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").alias("unit_deaths"))
    killed = (
        persons.where(F.col("PRSN_INJRY_SEV_ID") == KILLED).select(*PERSON_KEY).distinct()
        .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("killed_persons"))
    )
    return (
        killed.join(unit_deaths, "CRASH_ID", "left")
        .select("CRASH_ID", F.coalesce("unit_deaths", F.lit(0)).alias("unit_deaths"), "killed_persons")
        .where(F.col("killed_persons") > F.col("unit_deaths"))
    )


DEATH_COUNT_RECONCILIATION_SQL = """
WITH k AS (SELECT CRASH_ID, count(*) AS killed_persons FROM
           (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY CRASH_ID),
d AS (SELECT CRASH_ID, sum(DEATH_CNT) AS unit_deaths FROM (SELECT DISTINCT * FROM units) GROUP BY CRASH_ID)
SELECT k.CRASH_ID, CAST(coalesce(d.unit_deaths, 0) AS BIGINT) AS unit_deaths, k.killed_persons
FROM k LEFT JOIN d ON k.CRASH_ID = d.CRASH_ID
WHERE k.killed_persons > coalesce(d.unit_deaths, 0)
"""


def death_count_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return death_count_reconciliation(read_table(spark, root, "units"), read_table(spark, root, "persons"))


# ----------------------------------------------------------------- fault ratios
DRIVER_TYPES = ("DRIVER", MOTORCYCLE_DRIVER)


def driver_fault_ratios(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Per age band and gender, the share of charged drivers over the share of uncharged ones in two-unit crashes.

    Where just one of two units is charged, the other's driver is a sample of the traffic that the charged one
    met, so a ratio above 1 marks a group that causes more crashes than its share of the traffic explains
    (quasi-induced exposure).
    """
    charged = charges.select(*UNIT_KEY).distinct().withColumn("charged", F.lit(1))
    flagged = units.select(*UNIT_KEY).distinct().join(charged, list(UNIT_KEY), "left").withColumn("charged", F.coalesce("charged", F.lit(0)))
    taken = flagged.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"), F.sum("charged").alias("c")).where("n = 2 AND c = 1").select("CRASH_ID")
    drivers = (persons.where(F.col("PRSN_TYPE_ID").isin(*DRIVER_TYPES))
               .select(*UNIT_KEY, age_band("PRSN_AGE").alias("age_band"), code("PRSN_GNDR_ID").alias("gender")).distinct())
    groups = (drivers.join(flagged.join(taken, "CRASH_ID", "left_semi"), list(UNIT_KEY)).groupBy("age_band", "gender")
              .agg(F.sum("charged").alias("charged_units"), F.sum(1 - F.col("charged")).alias("other_units")))
    # The groups are few, so one task can total them.
    totals = Window.partitionBy()
    share = lambda name: F.col(name) / F.nullif(F.sum(name).over(totals), F.lit(0))
    return (groups.withColumn("_charged", share("charged_units")).withColumn("_other", share("other_units"))
            .select("age_band", "gender", "charged_units", "other_units", _ratio("_charged", "_other").alias("fault_ratio")))


DRIVER_FAULT_RATIOS_SQL = f"""
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, (CRASH_ID, UNIT_NBR) IN (SELECT (CRASH_ID, UNIT_NBR) FROM charges) AS charged FROM units),
t AS (SELECT CRASH_ID FROM u GROUP BY CRASH_ID HAVING count(*) = 2 AND count(*) FILTER (charged) = 1),
d AS (SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, charged, {_AGE_BAND_SQL} AS age_band, nullif(upper(trim(PRSN_GNDR_ID)), '') AS gender
      FROM u JOIN persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
      WHERE u.CRASH_ID IN (SELECT CRASH_ID FROM t) AND PRSN_TYPE_ID IN ('DRIVER', '{MOTORCYCLE_DRIVER}')),
g AS (SELECT age_band, gender, count(*) FILTER (charged) AS charged_units, count(*) FILTER (NOT charged) AS other_units FROM d GROUP BY ALL)
SELECT *, (charged_units / nullif(sum(charged_units) OVER (), 0)) / nullif(other_units / nullif(sum(other_units) OVER (), 0), 0) AS fault_ratio FROM g
"""


def driver_fault_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_fault_ratios(read_table(spark, root, "units"), read_table(spark, root, "persons"), read_table(spark, root, "charges"))
