"""Functions of the keyed streams, called on rows of one key."""

from __future__ import annotations

import datetime

import pandas as pd
from scorewright.streaming.idle import last_seen


class State:
    """Holds what a function keeps between micro-batches."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get = False, None


def test_silences_of_several_players_in_one_call():
    def events(*rows):
        frame = pd.DataFrame(rows, columns=["event_id", "name", "ts_ms"])
        return frame.assign(arrival_ts=pd.Timestamp("2026-03-02") + pd.to_timedelta(frame["event_id"], unit="s"))

    def spans(found):
        return [tuple(None if pd.isna(v) else v for v in row) for row in found[["name", "last_ts_ms", "since_id", "until_id", "newest"]].itertuples(index=False)]

    state = State()
    (found,) = last_seen((0,), iter([events((1, "Ann", 10), (2, None, 30), (3, "Ann", 5), (4, "Ann", 20))]), state)
    assert spans(found) == [("Ann", 10, 1, 4, False), ("Ann", 20, 4, None, True), (None, 30, 2, None, True)]
    (found,) = last_seen((0,), iter([events((5, "Bo", 7), (6, "Ann", 20), (7, None, 31))]), state)
    assert sorted(spans(found), key=str) == sorted([(None, 30, None, 7, False), (None, 31, 7, None, True), ("Bo", 7, 5, None, True)], key=str)
