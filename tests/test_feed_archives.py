"""Feed lines, archives and replay on small rows built here."""

import datetime as dt
import json
import os
import tempfile

import pytest

from pitchlog.plans.feed import replay_feed
from pitchlog.sources import archives as A
from pitchlog.sources import feed as FD
from pitchlog.sources import json_split

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def _lines(spark, values):
    rows = [("f1", i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file string, line_no int, received_at timestamp, value string")


def test_feed_routing_and_typing(spark):
    values = [
        '{"id": 1, "matchId": 5, "playerId": 7, "teamId": 2, "eventId": 8, "subEventId": 85, "tags": [{"id": 1801, "x": 1}, {"id": 1801}]}',
        '{"id": 2, "matchId": 5, "playerId": 7, "teamId": 2, "eventId": 6, "subEventId": ""}',
        '{"id": 3, "matchId": 5, "playerId": 7, "teamId": 2, "eventId": null, "competitionId": 9}',
        '{"wyId": 5, "competitionId": 9, "dateutc": "2026-10-01 12:00:00", "gameweek": 3}',
        '{"heartbeat": true}',
        '{"id": 4, "matchId": 5, "eventId": 8, "tags"',
        "",
        "[1, 2]",
        '{"id": 5, "eventId": 8} trailing',
        '{"id": 6, "eventId": "8", "subEventId": 85}',
        '{"id": "7", "playerId": 7, "eventId": 8, "assist": {"playerId": "9", "eventId": "x"}, "matchId": 5.5, "tags": [{"id": "3"}]}',
    ]
    events, headers, bad = FD.split_feed(_lines(spark, values))
    ev = {r.id: r for r in events.collect()}
    assert set(ev) == {1, 2, 3, 6, None}
    assert (ev[None].playerId, ev[None].eventId, ev[None].matchId) == (7, 8, None)
    assert ev[1].tag_ids == [1801, 1801] and ev[1].subEventId == 85
    assert ev[2].subEventId is None and ev[2].tag_ids == []
    assert ev[3].eventId is None
    assert ev[6].eventId is None and ev[6].subEventId == 85
    h = headers.orderBy("line_no").collect()
    assert [r.line_no for r in h] == [2, 3] and h[1].wyId == 5 and h[1].gameweek == 3 and h[1].dateutc == T0
    assert sorted(r.line_no for r in bad.collect()) == [5, 6, 7, 8]


def _archive_rows(spark, rounds):
    rows = []
    for name, events, headers in rounds:
        body_e = events if isinstance(events, str) else json.dumps(events)
        body_m = headers if isinstance(headers, str) else json.dumps(headers)
        rows.append((f"{name}/events.json", "events", body_e, T0))
        rows.append((f"{name}/matches.json", "matches", body_m, T0))
    return spark.createDataFrame(rows, "name string, kind string, body string, modified_at timestamp")


def test_archives_keep_order_and_quarantine_bad_bodies(spark):
    arch = _archive_rows(spark, [("r1", [{"id": 1}, {"id": 2}, {"id": 1}], []), ("r2", '[{"id": 1}, {"id"', [])])
    rows, bad = A.split_archives(arch)
    got = [(r.archive, r.pos, json.loads(r.value)["id"]) for r in rows.orderBy("archive", "pos").collect()]
    assert got == [("r1/events.json", 0, 1), ("r1/events.json", 1, 2), ("r1/events.json", 2, 1)]
    assert [r.name for r in bad.collect()] == ["r2/events.json"]


ODD_BODIES = {
    "plain": '[{"id": 1}, {"id": 2, "tags": [{"id": 3}, {}]}]',
    "empty": " [ ]\n",
    "same key twice": '[{"id":1,"id":1},{"id":2}]',
    "brackets in text": '[{"a": "}]{[\\"}"}, {"b": "\\\\"}, {"}": {"{": "\\\\\\"}"}}]',
    "mixed": ' [1, "x", {"a": 1}, null, [2, {"b": 3}], "}", true]',
    "text last": '[{"a": 1}, "b"]',
    "nested": "[[{}], [[]]]",
    "cut off": '[{"id": 1}, {"id"',
    "no end": '[{"id": 1}, {"id": 2}',
    "more after the end": '[{"id": 1}] {"id": 2}',
    "two arrays": '[{"id": 1}] [{"id": 2}]',
    "two commas": '[{"id": 1},, {"id": 2}]',
    "last comma": '[{"id": 1}, ]',
    "no comma": '[{"id": 1} {"id": 2}]',
    "single quotes": "[{'id': 1}]",
    "object": '{"id": 1}',
    "closed too often": '[{"id": 1}]}',
    "text": "none",
    "nothing": "",
}


def _parsed(body):
    try:
        found = json.loads(body)
    except ValueError:
        return None
    return found if isinstance(found, list) else None


@pytest.mark.parametrize("pieces", [100_000, 1])
def test_odd_archives_from_rows_and_files(spark, monkeypatch, pieces):
    monkeypatch.setattr(json_split, "BLOCK_PIECES", pieces)  # also with every piece in a block of its own
    folder = tempfile.mkdtemp(prefix="archives-")
    for name, body in ODD_BODIES.items():
        with open(f"{folder}/{name.replace(' ', '_')}.json", "w", encoding="utf-8") as file:
            file.write(body)
    rows = [(name.replace(" ", "_"), "events", body) for name, body in ODD_BODIES.items()]
    table = spark.createDataFrame([*rows, ("null", "events", None)], "name string, kind string, body string")
    for (found, bad), named in ((A.split_archives(table), "name"), (A.split_archive_files(spark, folder), "kind")):
        got = {}
        for r in found.orderBy("archive", "pos").collect():
            got.setdefault(r.archive if named == "name" else r.kind, []).append((r.pos, json.loads(r.value)))
        whole = {n.replace(" ", "_"): list(enumerate(v)) for n, b in ODD_BODIES.items() if (v := _parsed(b))}
        assert got == whole
        wrong = {n.replace(" ", "_") for n, b in ODD_BODIES.items() if _parsed(b) is None and (b or named == "name")}
        assert {r[named] for r in bad.collect()} == wrong | ({"null"} if named == "name" else set())
