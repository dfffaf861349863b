"""Bands and code checks used by the rate and audit jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import col

# Person age bands: upper bounds (inclusive) and labels, youngest first.
AGE_BANDS = ((15, "<16"), (20, "16-20"), (24, "21-24"), (34, "25-34"), (44, "35-44"),
             (54, "45-54"), (64, "55-64"), (74, "65-74"))
AGE_BAND_OLDEST = "75+"
AGE_UNKNOWN_ABOVE = 120

# Vehicle age bands (years between model year and crash year), inclusive upper bounds.
VEHICLE_AGE_BANDS = ((2, "0-2"), (5, "3-5"), (10, "6-10"), (15, "11-15"), (20, "16-20"))
VEHICLE_AGE_OLDEST = "21+"
VEHICLE_AGE_MIN, VEHICLE_AGE_MAX = -1, 60

# North American VIN check digit: letter transliteration (I, O and Q are not
# allowed) and the weight of each of the 17 positions.
VIN_LETTERS = "ABCDEFGHJKLMNPRSTUVWXYZ"
VIN_LETTER_VALUES = "12345678123457923456789"
VIN_WEIGHTS = (8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2)
VIN_PATTERN = r"^[0-9A-HJ-NPR-Z]{17}$"


def age_band(c: str | Column = "PRSN_AGE") -> Column:
    """'unknown' for NULL, 0 or above 120; else one of the labelled bands."""
    age = col(c)
    band = F.when(age.isNull() | (age == 0) | (age > AGE_UNKNOWN_ABOVE), "unknown")
    for upper, label in AGE_BANDS:
        band = band.when(age <= upper, label)
    return band.otherwise(AGE_BAND_OLDEST)


def vehicle_age_band(age: Column) -> Column:
    """Band of a vehicle's age in years; 'unknown' when NULL or outside -1..60."""
    band = F.when(age.isNull() | (age < VEHICLE_AGE_MIN) | (age > VEHICLE_AGE_MAX), "unknown")
    for upper, label in VEHICLE_AGE_BANDS:
        band = band.when(age <= upper, label)
    return band.otherwise(VEHICLE_AGE_OLDEST)


def normal_vin(c: str | Column = "VIN") -> Column:
    return F.upper(F.trim(col(c)))


def vin_check_digit(vin: Column) -> Column:
    """The check digit ('0'-'9' or 'X') of a well-formed 17-character VIN.

    The VIN is transliterated once, split into characters and weighted in one
    pass, so the expression stays small even where Spark copies it into a
    filter.
    """
    chars = F.split(F.translate(vin, VIN_LETTERS, VIN_LETTER_VALUES), "")
    weights = F.array(*(F.lit(w) for w in VIN_WEIGHTS))
    weighted = F.zip_with(chars, weights, lambda d, w: F.coalesce(d.try_cast("int"), F.lit(0)) * w)
    rem = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x) % 11
    return F.when(rem == 10, F.lit("X")).otherwise(rem.cast("string"))


def vin_status(c: str | Column = "VIN") -> Column:
    """missing, malformed, placeholder, bad_check_digit or valid - the first rule that holds."""
    vin = normal_vin(c)
    return (
        F.when(vin.isNull() | (vin == ""), "missing")
        .when(~vin.rlike(VIN_PATTERN), "malformed")
        .when(vin == F.repeat(F.substring(vin, 1, 1), 17), "placeholder")
        .when(F.substring(vin, 9, 1) != vin_check_digit(vin), "bad_check_digit")
        .otherwise("valid")
    )


def zip5(c: str | Column = "DRVR_ZIP") -> Column:
    """Five-digit ZIP from 'NNNNN' or 'NNNNN-NNNN' (spaces trimmed); NULL otherwise."""
    z = F.trim(col(c))
    return F.when(z.rlike(r"^[0-9]{5}(-[0-9]{4})?$"), F.substring(z, 1, 5))


# Offence categories of a normalised charge text, as (category, words); the
# first category with a word contained in the text wins.
CHARGE_CATEGORIES = (
    ("speed", ("SPEED",)),
    ("impaired", ("INTOX", "DWI")),
    ("licence", ("LICENSE",)),
    ("insurance", ("INSURANCE", "FINANCIAL")),
    ("right_of_way", ("RED LIGHT", "STOP", "YIELD")),
)
NO_CHARGE_TEXTS = ("NO CHARGES", "NONE")


def charge_category(text: Column) -> Column:
    """Category of a normalised charge text (see ``functions.text.squeeze``)."""
    out = F.when(text.isNull() | (text == ""), "missing").when(text.isin(*NO_CHARGE_TEXTS), "none")
    for category, words in CHARGE_CATEGORIES:
        cond = None
        for w in words:
            cond = text.contains(w) if cond is None else (cond | text.contains(w))
        out = out.when(cond, category)
    return out.otherwise("other")
