"""Streaming jobs keep exactly-once results across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.plans.current import current_crashes, merge_current_updates
from crashlens.schemas import TABLES
from crashlens.sources.tables import read_table
from crashlens.streaming import jobs as J
from crashlens.streaming import queries as Q


def _arrive(df, folder, turn):
    df.coalesce(1).write.parquet(os.path.join(folder, f"turn-{turn}"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_current_crash_stream_survives_restart(spark, sf0001, tmp_path):
    crashes = read_table(spark, sf0001, "crashes")
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    late, early = crashes.where("AMEND_NBR > 0"), crashes.where("AMEND_NBR = 0")
    _arrive(late, src, 0)  # newer versions arrive first
    Q.stream_current_crashes(spark, src, table, ckpt)
    _arrive(early, src, 1)
    _arrive(crashes, src, 2)  # everything again: repeats change nothing
    got = Q.stream_current_crashes(spark, src, table, ckpt)
    assert _rows(got) == _rows(current_crashes(crashes))


def test_charges_keep_repeats_exactly_once(spark, sf0001, tmp_path):
    charges = read_table(spark, sf0001, "charges")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _arrive(charges.where("CRASH_ID % 2 = 0"), src, 0)
    Q.stream_charges(spark, src, out, ckpt)
    Q.stream_charges(spark, src, out, ckpt)  # a restart with nothing new appends nothing
    _arrive(charges.where("CRASH_ID % 2 = 1"), src, 1)
    got = Q.stream_charges(spark, src, out, ckpt)
    assert _rows(got) == _rows(charges)


def test_units_stream_appends_each_distinct_row_once(spark, sf0001, tmp_path):
    units = read_table(spark, sf0001, "units")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _arrive(units, src, 0)
    Q.stream_distinct_units(spark, src, out, ckpt)
    _arrive(units, src, 1)  # the same rows arrive again after a restart
    got = Q.stream_distinct_units(spark, src, out, ckpt)
    assert _rows(got) == _rows(units.distinct())


def test_charges_survive_a_crash_between_write_and_commit(spark, sf0001, tmp_path):
    charges = read_table(spark, sf0001, "charges")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _arrive(charges, src, 0)
    Q.stream_charges(spark, src, out, ckpt)
    # Simulate a stop after the batch's files were written but before its
    # progress was recorded: drop the last commit marker of the run.
    commit_dir = os.path.join(ckpt, "commits")
    last = max((p for p in os.listdir(commit_dir) if p.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commit_dir, name)):
            os.remove(os.path.join(commit_dir, name))
    got = Q.stream_charges(spark, src, out, ckpt)
    assert _rows(got) == _rows(charges)


def test_late_alerts_once_per_version_across_replays(spark, sf0001, tmp_path):
    crashes = read_table(spark, sf0001, "crashes")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _arrive(crashes, src, 0)
    Q.stream_late_alerts(spark, src, out, ckpt)
    _arrive(crashes, src, 1)  # every version arrives a second time
    got = Q.stream_late_alerts(spark, src, out, ckpt)
    keys = [(r.CRASH_ID, r.AMEND_NBR) for r in got.collect()]
    assert len(keys) == len(set(keys)) > 0
    late = crashes.where("CRASH_TS IS NOT NULL AND unix_micros(REPORTED_TS) - unix_micros(CRASH_TS) > 720 * 3600000000")
    assert set(keys) == {(r.CRASH_ID, r.AMEND_NBR) for r in late.collect()}


def test_live_daily_counts_take_late_reports(spark, sf0001, tmp_path):
    crashes = read_table(spark, sf0001, "crashes")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = crashes.where("AMEND_NBR = 0")
    _arrive(first, src, 0)
    Q.stream_daily_counts(spark, src, out, ckpt)
    _arrive(crashes.where("AMEND_NBR > 0"), src, 1)  # amendments arrive later, after a restart
    got = dict(map(tuple, Q.stream_daily_counts(spark, src, out, ckpt).collect()))
    want = {}
    for r in crashes.where("CRASH_TS IS NOT NULL").select("CRASH_ID", "CRASH_TS").distinct().collect():
        day = r.CRASH_TS.replace(tzinfo=None).date() if r.CRASH_TS.tzinfo else r.CRASH_TS.date()
        want.setdefault(day, set()).add(r.CRASH_ID)
    assert got == {d: len(ids) for d, ids in want.items()}


def test_watermarked_counts_drop_reports_past_the_allowance(spark, tmp_path):
    import datetime as dt
    from crashlens.schemas import CRASHES
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    day1, day40 = dt.datetime(2021, 3, 1, 10), dt.datetime(2021, 4, 10, 10)

    def rows(items):  # made-up crash versions: (id, crash time)
        return spark.createDataFrame([(i, 0, t, t + dt.timedelta(hours=5), None, None, None, None, None, None, None,
                                       None) for i, t in items], CRASHES)
    _arrive(rows([(1, day1), (2, day1), (3, day1), (3, day1)]), src, 0)
    _arrive(rows([(4, day40)]), src, 1)  # moves the watermark past day 1
    _arrive(rows([(6, day40)]), src, 2)  # day 1 is final and emitted after this batch
    _arrive(rows([(5, day1)]), src, 3)  # a report for day 1 arriving after that is dropped
    got = [tuple(r) for r in Q.stream_daily_counts_watermarked(spark, src, out, ckpt, files_per_batch=1).collect()]
    assert got == [(day1.date(), 3)]


def test_two_streams_fill_one_current_table(spark, sf0001, tmp_path):
    crashes = read_table(spark, sf0001, "crashes")
    table = str(tmp_path / "table")
    for part in (0, 1):
        src, ckpt = str(tmp_path / f"src{part}"), str(tmp_path / f"ckpt{part}")
        _arrive(crashes.where(f"CRASH_ID % 2 = {part}"), src, 0)
        got = Q.stream_current_crashes(spark, src, table, ckpt)
    assert _rows(got) == _rows(current_crashes(crashes))
    # A lost checkpoint starts the numbers again; everything arrives a second time and changes nothing.
    got = Q.stream_current_crashes(spark, str(tmp_path / "src0"), table, str(tmp_path / "new"))
    assert _rows(got) == _rows(current_crashes(crashes))
    assert _rows(merge_current_updates(spark, table, str(tmp_path / "merged"))) == _rows(got)
    _arrive(crashes.limit(5), str(tmp_path / "src1"), 1)
    assert _rows(Q.stream_current_crashes(spark, str(tmp_path / "src1"), str(tmp_path / "merged"), str(tmp_path / "ckpt1"))) == _rows(got)


def test_two_streams_count_shared_crashes_once(spark, sf0001, tmp_path):
    crashes = read_table(spark, sf0001, "crashes")
    result = str(tmp_path / "result")
    for part, where in enumerate(("CRASH_ID % 3 < 2", "CRASH_ID % 3 > 0")):
        _arrive(crashes.where(where), str(tmp_path / f"src{part}"), 0)
        got = Q.stream_daily_counts(spark, str(tmp_path / f"src{part}"), result, str(tmp_path / f"ckpt{part}"))
    want = crashes.where("CRASH_TS IS NOT NULL").selectExpr("CAST(CRASH_TS AS DATE) AS day", "CRASH_ID").distinct().groupBy("day").count()
    assert _rows(got) == _rows(want)
    J.merge_daily_updates(spark, result, str(tmp_path / "merged"))
    assert _rows(J.read_daily_counts(spark, str(tmp_path / "merged"))) == _rows(want)


def _notices(spark, tmp_path, turns):
    """Run the stream once per turn of (crash rows, person rows), and return all notices as they were appended."""
    folders = [str(tmp_path / name) for name in ("crashes", "persons")]
    empty = [spark.createDataFrame([], TABLES[name]) for name in ("crashes", "persons")]
    for number, turn in enumerate(turns):
        for folder, rows, none in zip(folders, turn, empty, strict=True):
            _arrive(none if rows is None else rows, folder, number)
        got = Q.stream_fatal_notices(spark, *folders, str(tmp_path / "notices"), str(tmp_path / "ckpt"), files_per_batch=1)
    appended = J.read_updates(spark, str(tmp_path / "notices"), J.NOTICES)
    assert _rows(appended) == _rows(got)  # each crash was appended once
    return _rows(got)


def test_one_notice_per_fatal_crash_in_any_order(spark, sf0001, tmp_path):
    crashes, persons = read_table(spark, sf0001, "crashes"), read_table(spark, sf0001, "persons")
    killed = persons.where("PRSN_INJRY_SEV_ID = 'KILLED'").select("CRASH_ID").distinct()
    want = _rows(crashes.join(killed, "CRASH_ID").groupBy("CRASH_ID").agg({"REPORTED_TS": "min"}))
    assert len(want) > 5
    middle = crashes.selectExpr("percentile_approx(REPORTED_TS, 0.5)").first()[0]
    early, late = crashes.where(F.col("REPORTED_TS") <= middle), crashes.where(F.col("REPORTED_TS") > middle)
    some, others = persons.where("PRSN_NBR + UNIT_NBR + CRASH_ID % 2 < 3"), persons.where("PRSN_NBR + UNIT_NBR + CRASH_ID % 2 >= 3")
    assert _notices(spark, tmp_path / "a", [(early, persons), (late, None)]) == want
    assert _notices(spark, tmp_path / "b", [(None, some), (crashes, None), (crashes, others), (None, persons)]) == want


def test_notices_survive_a_replayed_batch(spark, sf0001, tmp_path):
    crashes, persons = read_table(spark, sf0001, "crashes"), read_table(spark, sf0001, "persons")
    first = _notices(spark, tmp_path, [(crashes, persons)])
    # A stop after the notices were written but before the batch was recorded as done.
    commits = tmp_path / "ckpt" / "commits"
    last = max((p.name for p in commits.iterdir() if p.name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    got = Q.stream_fatal_notices(spark, str(tmp_path / "crashes"), str(tmp_path / "persons"), str(tmp_path / "notices"), str(tmp_path / "ckpt"))
    assert _rows(J.read_updates(spark, str(tmp_path / "notices"), J.NOTICES)) == _rows(got) == first
