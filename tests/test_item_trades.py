"""Item trade gaps against a plain-Python first-in first-out queue, on random event sequences.

The event sequences are generated for the test: two hosts trading swords and
knives a few seconds apart, so minute boundaries and same-second ties are common.
"""

import collections
import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.plans import games
from eventide.sources.topics import ENVELOPE_SCHEMA

BASE = dt.datetime(2022, 3, 1, 23, 58, tzinfo=dt.timezone.utc)
TYPES = ["purchase_sword", "sell_sword", "purchase_knife", "sell_knife"]

sequences = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 400), st.sampled_from(TYPES)),
                     min_size=1, max_size=50)


def _python(events):
    state = {}
    for host, second, _, kind in sorted(events, key=lambda e: (e[1], e[2])):
        item = "sword" if "sword" in kind else "knife"
        s = state.setdefault((host, item), {"q": collections.deque(), "b": 0, "s": 0, "u": 0, "holds": []})
        if kind.startswith("purchase"):
            s["b"] += 1
            s["q"].append(second)
        else:
            s["s"] += 1
            if s["q"]:
                s["holds"].append(second - s["q"].popleft())
            else:
                s["u"] += 1
    out = {}
    for key, s in state.items():
        holds = s["holds"]
        out[key] = (s["b"], s["s"], len(holds), s["u"], s["b"] - len(holds),
                    round(sum(holds) / len(holds), 9) if holds else None, max(holds) if holds else None)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(sequences)
def test_trades_follow_a_fifo_queue(spark, seq):
    events = [(host, second, i, kind) for i, (host, second, kind) in enumerate(seq)]
    rows = [(None, json.dumps({"event_type": k, "Host": h}).encode(), "game-events", 0, i,
             BASE + dt.timedelta(seconds=s), 0) for h, s, i, k in events]
    messages = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = {(r.host, r.item): (r.bought, r.sold, r.matched, r.unmatched_sells, r.held,
                              None if r.mean_hold_seconds is None else round(r.mean_hold_seconds, 9),
                              r.max_hold_seconds)
           for r in games.item_trade_gaps(messages).collect()}
    assert got == _python(events)
