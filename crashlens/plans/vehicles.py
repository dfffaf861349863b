"""Vehicle identification number (VIN) audit and vehicles seen in several crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.codes import VIN_LETTER_VALUES, VIN_LETTERS, VIN_WEIGHTS, normal_vin, vin_status
from crashlens.functions.time import MICROS_PER_DAY, micros_between
from crashlens.operators.components import connected_components
from crashlens.plans.current import current_crashes
from crashlens.plans.timeline import _CURRENT
from crashlens.schemas import REGISTRATIONS, UNIT_KEY
from crashlens.sources.tables import conform, read_table, table_path


def vin_check_audit(units: DataFrame) -> DataFrame:
    """Distinct unit rows per VIN class: missing, malformed, placeholder, bad_check_digit, valid."""
    return units.distinct().groupBy(vin_status("VIN").alias("vin_status")).agg(F.count(F.lit(1)).alias("unit_rows"))


def vin_check_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return vin_check_audit(read_table(spark, root, "units"))


def valid_vins(units: DataFrame) -> DataFrame:
    """Unit keys with their normalised VIN, for VINs that pass every check."""
    return units.where(vin_status("VIN") == "valid").select(*UNIT_KEY, normal_vin("VIN").alias("VIN"))


def repeat_vehicles(units: DataFrame) -> DataFrame:
    """Valid VINs found in two or more distinct crashes."""
    return (
        valid_vins(units).groupBy("VIN")
        .agg(F.count_distinct("CRASH_ID").alias("crashes"), F.count_distinct(*UNIT_KEY).alias("unit_keys"))
        .where(F.col("crashes") >= 2)
    )


def repeat_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_vehicles(read_table(spark, root, "units"))


def vehicle_crash_components(units: DataFrame) -> DataFrame:
    """Groups of crashes linked, transitively, by sharing a valid VIN.

    Each VIN contributes a star - every crash it appears in linked to its
    smallest crash id - rather than all pairs, so the edge list grows with the
    number of (VIN, crash) pairs, never with its square.
    """
    pairs = valid_vins(units).select("VIN", "CRASH_ID").distinct()
    first = pairs.groupBy("VIN").agg(F.min("CRASH_ID").alias("dst"))
    edges = pairs.join(first, "VIN").where(F.col("CRASH_ID") != F.col("dst")).select(
        F.col("CRASH_ID").alias("src"), "dst")
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("CRASH_ID"), F.col("component").alias("component_id"), "component_size")


def vehicle_crash_components_job(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_crash_components(read_table(spark, root, "units"))


def _vin_status_sql(c: str = "VIN") -> str:
    v = f"upper(trim({c}))"
    t = f"translate({v}, 'ABCDEFGHJKLMNPRSTUVWXYZ', '12345678123457923456789')"
    weights = (8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2)
    total = " + ".join(f"CAST(substring({t}, {i + 1}, 1) AS INT) * {w}" for i, w in enumerate(weights) if w)
    check = f"CASE WHEN ({total}) % 11 = 10 THEN 'X' ELSE CAST(({total}) % 11 AS VARCHAR) END"
    return (f"CASE WHEN {c} IS NULL OR {v} = '' THEN 'missing' "
            f"WHEN NOT regexp_full_match({v}, '[0-9A-HJ-NPR-Z]{{17}}') THEN 'malformed' "
            f"WHEN {v} = repeat(substring({v}, 1, 1), 17) THEN 'placeholder' "
            f"WHEN substring({v}, 9, 1) <> {check} THEN 'bad_check_digit' ELSE 'valid' END")


VIN_CHECK_AUDIT_SQL = f"""
SELECT {_vin_status_sql()} AS vin_status, count(*) AS unit_rows FROM (SELECT DISTINCT * FROM units) GROUP BY 1
"""

REPEAT_VEHICLES_SQL = f"""
SELECT upper(trim(VIN)) AS VIN, count(DISTINCT CRASH_ID) AS crashes, count(DISTINCT (CRASH_ID, UNIT_NBR)) AS unit_keys
FROM units WHERE {_vin_status_sql()} = 'valid'
GROUP BY 1 HAVING count(DISTINCT CRASH_ID) >= 2
"""

VEHICLE_CRASH_COMPONENTS_SQL = f"""
WITH RECURSIVE v AS (SELECT DISTINCT upper(trim(VIN)) AS vin, CRASH_ID FROM units WHERE {_vin_status_sql()} = 'valid'),
e AS (SELECT DISTINCT a.CRASH_ID AS src, b.CRASH_ID AS dst FROM v a JOIN v b ON a.vin = b.vin AND a.CRASH_ID <> b.CRASH_ID),
r(node, other) AS (SELECT src, dst FROM e UNION SELECT r.node, e.dst FROM r JOIN e ON r.other = e.src)
SELECT node AS CRASH_ID, min(other) AS component_id, count(DISTINCT other) AS component_size FROM r GROUP BY node
"""


def one_character_corrections(vins: DataFrame) -> DataFrame:
    """Every valid VIN that differs in one place from a ``keyed_vin`` of 17 characters: ``(keyed_vin, position, vin)``.

    The check digit leaves one value for each place, which a digit and up to three letters have, so a VIN has
    about fifty corrections.
    """
    keyed = F.col("keyed_vin")
    signs = "0123456789" + VIN_LETTERS
    value_of = dict(zip(signs, "0123456789" + VIN_LETTER_VALUES, strict=True))
    with_value = [[c for c in signs if int(value_of[c]) == v] for v in range(10)]
    inverse = [pow(w, -1, 11) if w else 0 for w in VIN_WEIGHTS]
    # The value of each character; -1 where a VIN can't have it.
    values = F.transform(F.split(keyed, ""), lambda c: F.coalesce(F.translate(F.when(c.rlike("^[0-9A-HJ-NPR-Z]$"), c), VIN_LETTERS, VIN_LETTER_VALUES).cast("int"), F.lit(-1)))
    weights, inverses = F.array(*map(F.lit, VIN_WEIGHTS)), F.array(*map(F.lit, inverse))
    total = F.aggregate(F.zip_with("values", weights, lambda v, w: F.greatest(v, F.lit(0)) * w), F.lit(0), lambda a, x: a + x)
    check = F.substring(keyed, 9, 1)
    places = (vins.select("keyed_vin", values.alias("values")).withColumn("total", total)
              .withColumn("wrong", F.size(F.filter("values", lambda v: v < 0)))
              .select("*", F.posexplode("values").alias("at", "value"))
              # A character that no VIN has must be the one to change.
              .where((F.col("wrong") == 0) | ((F.col("wrong") == 1) & (F.col("value") < 0))))
    rest = F.col("total") - F.greatest("value", F.lit(0)) * F.element_at(weights, F.col("at") + 1)
    wanted = F.when(check == "X", 10).otherwise(check.try_cast("int"))
    needed = F.pmod((wanted - rest) * F.element_at(inverses, F.col("at") + 1), F.lit(11))
    letters = F.array(*(F.array(*map(F.lit, own)) for own in with_value), F.array().cast("array<string>"))
    digit = F.pmod(rest, F.lit(11))
    options = F.when(F.col("at") == 8, F.array(F.when(digit == 10, "X").otherwise(digit.cast("string")))).otherwise(F.element_at(letters, needed + 1))
    return (places.select("keyed_vin", (F.col("at") + 1).cast("int").alias("position"), F.explode(options).alias("sign"))
            .select("keyed_vin", "position", F.overlay("keyed_vin", "sign", "position", F.lit(1)).alias("vin"))
            .where((F.col("vin") != F.col("keyed_vin")) & (vin_status("vin") == "valid")))


def vin_keying_errors(units: DataFrame, registrations: DataFrame) -> DataFrame:
    """Mistyped VINs of units and the registered ones that differ from them in one place.

    The corrections of each mistyped VIN are looked up in the register, so no two VINs are compared.
    """
    placeholder = F.col("keyed_vin") == F.repeat(F.substring("keyed_vin", 1, 1), 17)
    mistyped = (units.select(*UNIT_KEY, normal_vin("VIN").alias("keyed_vin"))
                .where((F.length("keyed_vin") == 17) & (vin_status("keyed_vin") != "valid") & ~placeholder)
                .distinct().groupBy("keyed_vin").agg(F.count(F.lit(1)).alias("unit_keys")))
    registered = registrations.where(vin_status("VIN") == "valid").select(normal_vin("VIN").alias("vin")).distinct()
    found = one_character_corrections(mistyped).join(registered, "vin")
    return found.join(mistyped, "keyed_vin").select("keyed_vin", F.col("vin").alias("registered_vin"), "position", "unit_keys")


def vin_keying_errors_job(spark: SparkSession, root: str) -> DataFrame:
    registrations = conform(spark.read.parquet(table_path(root, "registrations")), REGISTRATIONS)
    return vin_keying_errors(read_table(spark, root, "units"), registrations)


VIN_KEYING_ERRORS_SQL = f"""
WITH u AS (SELECT upper(trim(VIN)) AS v, count(DISTINCT (CRASH_ID, UNIT_NBR)) AS unit_keys FROM units
           WHERE length(upper(trim(VIN))) = 17 AND {_vin_status_sql()} <> 'valid' AND upper(trim(VIN)) <> repeat(left(upper(trim(VIN)), 1), 17) GROUP BY 1),
r AS (SELECT DISTINCT upper(trim(VIN)) AS v FROM registrations WHERE {_vin_status_sql()} = 'valid'),
places AS (SELECT unnest(range(1, 18)) AS p)
SELECT u.v AS keyed_vin, r.v AS registered_vin, CAST(a.p AS INTEGER) AS position, u.unit_keys
FROM u CROSS JOIN places a JOIN (SELECT v, p FROM r CROSS JOIN places) r
  ON r.p = a.p AND left(u.v, a.p - 1) || '?' || substr(u.v, a.p + 1) = left(r.v, r.p - 1) || '?' || substr(r.v, r.p + 1) AND u.v <> r.v
"""


def lapsed_registrations(crashes: DataFrame, units: DataFrame, registrations: DataFrame) -> DataFrame:
    """Vehicles in a current crash whose registration had run out, with the day it did and the full days since.

    No period of the vehicle holds the time of the crash, and at least one had ended by then.
    """
    periods = (registrations.where((vin_status("VIN") == "valid") & F.col("VALID_FROM_TS").isNotNull()
                                   & (F.col("VALID_TO_TS").isNull() | (F.col("VALID_TO_TS") > F.col("VALID_FROM_TS"))))
               .select(normal_vin("VIN").alias("VIN"), "VALID_FROM_TS", "VALID_TO_TS").distinct())
    crashed = (valid_vins(units).distinct()
               .join(current_crashes(crashes, ["CRASH_TS"]).where(F.col("CRASH_TS").isNotNull()).select("CRASH_ID", "CRASH_TS"), "CRASH_ID"))
    holds = (F.col("VALID_FROM_TS") <= F.col("CRASH_TS")) & (F.col("VALID_TO_TS").isNull() | (F.col("VALID_TO_TS") > F.col("CRASH_TS")))
    return (crashed.join(periods, "VIN").groupBy(*UNIT_KEY, "VIN", "CRASH_TS")
            .agg(F.max(holds).alias("held"), F.max(F.when(F.col("VALID_TO_TS") <= F.col("CRASH_TS"), F.col("VALID_TO_TS"))).alias("lapsed_since"))
            .where(~F.col("held") & F.col("lapsed_since").isNotNull())
            .select(*UNIT_KEY, "VIN", "lapsed_since", F.floor(micros_between("lapsed_since", "CRASH_TS") / MICROS_PER_DAY).cast("long").alias("days_lapsed")))


def lapsed_registrations_job(spark: SparkSession, root: str) -> DataFrame:
    registrations = conform(spark.read.parquet(table_path(root, "registrations")), REGISTRATIONS)
    return lapsed_registrations(read_table(spark, root, "crashes"), read_table(spark, root, "units"), registrations)


LAPSED_REGISTRATIONS_SQL = f"""
WITH u AS (SELECT DISTINCT u.CRASH_ID, UNIT_NBR, upper(trim(VIN)) AS VIN, CRASH_TS FROM units u JOIN {_CURRENT} c ON u.CRASH_ID = c.CRASH_ID
           WHERE {_vin_status_sql()} = 'valid' AND CRASH_TS IS NOT NULL),
p AS (SELECT upper(trim(VIN)) AS VIN, VALID_FROM_TS AS f, coalesce(VALID_TO_TS, 'infinity'::TIMESTAMPTZ) AS t FROM registrations
      WHERE {_vin_status_sql()} = 'valid' AND VALID_FROM_TS IS NOT NULL AND coalesce(VALID_TO_TS, 'infinity'::TIMESTAMPTZ) > VALID_FROM_TS)
SELECT u.CRASH_ID, u.UNIT_NBR, u.VIN, max(t) AS lapsed_since, CAST(floor((epoch_us(any_value(CRASH_TS)) - epoch_us(max(t))) / 86400000000) AS BIGINT) AS days_lapsed
FROM u JOIN p ON p.VIN = u.VIN AND t <= CRASH_TS
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.VIN = u.VIN AND q.f <= u.CRASH_TS AND q.t > u.CRASH_TS)
GROUP BY u.CRASH_ID, u.UNIT_NBR, u.VIN
"""
