"""The version history answers for any moment, and nobody stands out in the written release."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from crashlens.plans.alarms import county_crash_alarms
from crashlens.plans.current import current_crashes
from crashlens.plans.history import crashes_as_of, save_version_history, version_history
from crashlens.plans.release import save_public_persons
from crashlens.plans.text_fields import charge_associations
from crashlens.plans.vehicles import one_character_corrections
from crashlens.schemas import CRASHES, PERSONS
from crashlens.sources.tables import read_table

START = dt.datetime(2021, 1, 1, tzinfo=dt.UTC)


def made_up_crashes(spark, rows):
    """Made-up crash versions from (id, amendment, days after the start when it arrived, county)."""
    return spark.createDataFrame([(i, a, START, START + dt.timedelta(days=d), c, *[None] * 7) for i, a, d, c in rows], CRASHES)


def test_any_past_state_can_be_looked_up(spark, tmp_path):
    rng = random.Random(3)
    rows = {(i, a): rng.randrange(12) for i in range(60) for a in range(rng.randrange(1, 5))}
    crashes = made_up_crashes(spark, [(i, a, d, None) for (i, a), d in rows.items() for _ in range(rng.randrange(1, 3))])
    history = save_version_history(crashes, str(tmp_path / "history"))
    for day in range(-1, 13):
        want = {}
        for (i, a), d in rows.items():
            if d <= day:
                want[i] = max(a, want.get(i, 0))
        found = [(r.CRASH_ID, r.AMEND_NBR) for r in crashes_as_of(history, START + dt.timedelta(days=day)).collect()]
        assert len(found) == len(want) and dict(found) == want


def test_open_periods_are_the_current_crashes(spark, sf0001):
    crashes = read_table(spark, sf0001, "crashes")
    still = version_history(crashes).where("valid_to IS NULL").drop("valid_from", "valid_to")
    assert sorted(map(repr, still.collect())) == sorted(map(repr, current_crashes(crashes).collect()))


@pytest.mark.parametrize("k", [2, 5, 12])
def test_written_release_singles_nobody_out(spark, tmp_path, k):
    rng = random.Random(k)
    crashes = made_up_crashes(spark, [(i, 0, 0, rng.choice(["A", " a", "B", "C", "RARE%d" % i, None, ""])) for i in range(80)])
    rows = [(rng.randrange(90), 1, n, None, rng.choice(["KILLED", "", None, 'A "B", c', " x "]), rng.choice([0, 17, 30]), None, rng.choice(["MALE", "male ", "FEMALE", "", None]), *[None] * 6)
            for n in range(600)]
    rows += [(*r[:4], "OTHER", *r[5:]) for r in rows[:50]] + rows[:20]
    save_public_persons(crashes, spark.createDataFrame(rows, PERSONS), str(tmp_path / "old"), k)
    released = save_public_persons(crashes, spark.createDataFrame(rows, PERSONS), str(tmp_path / "old"), k)

    year_county = {r.CRASH_ID: (2021, (r.CNTY_NAME or "").strip().upper() or None) for r in crashes.collect()}
    held = {(r[:3], (*year_county.get(r[0], (None, None)), {0: "unknown", 17: "16-20", 30: "25-34"}[r[5]], (r[7] or "").strip().upper() or None), r[4]) for r in rows}

    def sharing():
        out = defaultdict(set)
        for person, profile, _ in held:
            out[profile].add(person)
        return out
    persons = sharing()
    held = {(who, p if len(persons[p]) >= k else (p[0], None, *p[2:]), s) for who, p, s in held}
    persons = sharing()
    want = [(*p, s) for who, p, s in held if len(persons[p]) >= k]
    assert sorted(map(repr, (tuple(r) for r in released.collect()))) == sorted(map(repr, want))
    assert any(name.endswith(".csv") for name in os.listdir(tmp_path / "old"))


def test_offences_charged_together(spark):
    rows = [(1, 1, 1, "Speeding", None), (1, 1, 1, "speeding ", None), (1, 1, 1, "DWI", None), (1, 1, 1, "None", None), (1, 1, 2, "DWI", None),
            (2, 1, 1, "DWI", None), (2, 1, 1, " SPEEDING", None), (3, 1, 1, None, None), (3, 1, 1, " ", None), (4, 1, 1, "NO  BELT", None)]
    found = {tuple(r) for r in charge_associations(spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, CHARGE string, CITATION_NBR string")).collect()}
    assert found == {("DWI", "SPEEDING", 3, 2, 2, 2 * 4 / 6), ("DWI", "NONE", 3, 1, 1, 4 / 3), ("NONE", "SPEEDING", 1, 2, 1, 2.0)}


def test_corrections_are_all_valid_neighbours(spark):
    letters, values, weights = "0123456789ABCDEFGHJKLMNPRSTUVWXYZ", "012345678912345678123457923456789", (8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2)
    value = dict(zip(letters, map(int, values)))

    def valid(vin):
        return all(c in value for c in vin) and len(set(vin)) > 1 and "0123456789X"[sum(w * value[c] for w, c in zip(weights, vin)) % 11] == vin[8]
    rng = random.Random(5)
    keyed = ["".join(rng.choice(letters) for _ in range(17)) for _ in range(60)]
    keyed += [v[:i] + c + v[i + 1 :] for v, i, c in zip(keyed, [0, 8, 16, 5, 9], "IOQ- ")] + ["IO" + keyed[0][2:], "11111111111111112", "é" + keyed[1][1:]]
    keyed = [v for v in keyed if not valid(v)]
    want = {(v, i + 1, v[:i] + c + v[i + 1 :]) for v in keyed for i in range(17) for c in letters if c != v[i] and valid(v[:i] + c + v[i + 1 :])}
    found = one_character_corrections(spark.createDataFrame([(v,) for v in keyed], "keyed_vin string")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_alarm_while_counts_stay_high(spark):
    days = [d for d in range(100) for _ in range(6 if 90 <= d < 93 else 1)]
    crashes = spark.createDataFrame([(i, 0, START + dt.timedelta(days=d), START, " x", *[None] * 7) for i, d in enumerate(days)], CRASHES)
    (alarm,) = county_crash_alarms(crashes).collect()
    score, counts, above = 0.0, [days.count(d) for d in range(100)], []
    for d in range(84, 100):
        usual = sum(counts[d - 84 : d]) / 84
        score = max(0.0, score + (counts[d] - usual) / max(1, usual ** 0.5) - 0.5)
        above += [(d, score)] if score > 5.000001 else []
    assert (alarm.county, alarm.first_day, alarm.last_day) == ("X", (START + dt.timedelta(days=above[0][0])).date(), (START + dt.timedelta(days=above[-1][0])).date())
    assert alarm.crashes == sum(counts[d] for d, _ in above) and alarm.peak_score == pytest.approx(max(s for _, s in above))
