"""Event validation, header choice, and the bucketed median and running sum against brute force."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from pitchlog.operators import events as E
from pitchlog.operators.quantiles import exact_median, running_sum
from pitchlog.sources.tables import MATCH_EVENTS, MATCH_HEADERS

T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


def test_validation_reasons(spark):
    rows = [
        (1, 1, "1H", 0.0, 8, 80, "e", "s", 7, 1, [(1801,)], None, T0, T0),
        (2, 1, "3H", 0.0, None, None, "e", "s", 99, 5, [(1801,), (1801,)], None, T0, T0 + dt.timedelta(minutes=11)),
        (3, 1, "1H", 0.0, 12, 80, "e", "s", 0, 1, None, None, T0, T0 + dt.timedelta(minutes=10)),
    ]
    ev = spark.createDataFrame(rows, MATCH_EVENTS)
    players = spark.createDataFrame([(7,)], "Id long")
    teams = spark.createDataFrame([(1,)], "teamId long")
    clean, bad = E.split_valid(ev.unionByName(ev), players, teams)
    assert [r.id for r in clean.collect()] == [1]
    reasons = {r.id: r.reasons for r in bad.collect()}
    assert reasons == {
        2: ["bad_period", "late", "null_event", "repeated_tag", "unknown_player", "unknown_team"],
        3: ["unknown_event"],
    }


def test_latest_and_first_headers(spark):
    def h(venue, recv_min, comp=1):
        return (5, comp, 1, 1, T0, "A - B", 1, 2, venue, "Played", T0 + dt.timedelta(minutes=recv_min))

    hd = spark.createDataFrame([h("Y", 0), h("X", 0), h(None, 5), h(None, 5), h("Z", 5, None)], MATCH_HEADERS)
    latest = E.latest_headers(hd).collect()
    assert len(latest) == 1 and latest[0].competitionId == 1 and latest[0].venue is None and latest[0].versions == 4
    first = E.first_headers(hd).collect()[0]
    assert first.venue == "X"


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(5):
        n = [1, 2, 7, 300, 1001][g]
        rows += [(g, round(rnd.choice([rnd.uniform(-5, 5), rnd.uniform(0, 1e4), 1.5]), 6)) for _ in range(n)]
    rows.append((0, None))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in range(5):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx(statistics.median(vals), abs=1e-12)


def test_running_sum_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(w, T0 + dt.timedelta(minutes=rnd.randrange(600)), rnd.choice([-1, 1]), f"t{i}") for i, w in enumerate([1, 2] * 200)]
    df = spark.createDataFrame(rows, "w int, ts timestamp, delta int, task string")
    out = running_sum(df, ["w"], ["ts", "delta", "task"], "delta", F.date_trunc("hour", "ts"), "run")
    got = {(r.w, r.task): r.run for r in out.collect()}
    for w in (1, 2):
        total = 0
        for row in sorted((r for r in rows if r[0] == w), key=lambda r: (r[1], r[2], r[3])):
            total += row[2]
            assert got[(w, row[3])] == total


def test_possession_chains_hand_case(spark, tmp_path):
    """Teams 1,1,2,1 in the first half and 1 in the second: team 1 has three chains, team 2 one."""
    from pitchlog.plans import football as FB

    rows = []
    for i, (period, team) in enumerate([("1H", 1), ("1H", 1), ("1H", 2), ("1H", 1), ("2H", 1)]):
        rows.append((i, 9, period, float(i), 8, 80, "e", "s", 7, team, [], [], T0, T0))
    spark.createDataFrame(rows, MATCH_EVENTS).write.parquet(str(tmp_path / "match_events.parquet"))
    got = {r.teamId: (r.chains, r.events, r.longest_chain) for r in FB.team_possession_chains(spark, str(tmp_path)).collect()}
    assert got == {1: (3, 4, 2), 2: (1, 1, 1)}
