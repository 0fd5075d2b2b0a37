"""Sales credited to searches, against a plain loop over each session."""

import collections
import datetime
import random

from shoplake.plans import searches
from shoplake.schemas import CLICK_ACTIVITY
from shoplake.sources import feeds
from shoplake.streaming.history import merged_clicks


def by_loop(events):
    """(searches, cart_adds, paid_adds, revenue) by phrase."""
    sessions, found = collections.defaultdict(list), collections.defaultdict(lambda: [0, 0, 0, 0])
    for e in events:
        if e.session_id is not None and e.event_time is not None:
            sessions[e.session_id].append(e)
    for own in sessions.values():
        searched = sorted((e.event_time, e.event_id, " ".join(e.search_keywords.lower().split())) for e in own
                          if e.event_name == "SEARCH" and e.search_keywords and e.search_keywords.strip())
        paid = max((e.event_time for e in own if e.event_name == "BOOKING" and e.payment_status == "Success"), default=None)
        for _, _, phrase in searched:
            found[phrase][0] += 1
        times = [t for t, _, _ in searched]
        for e in own:
            if e.event_name == "ADD_TO_CART" and times and times[0] < e.event_time:
                last = next(s for s in reversed(searched) if s[0] < e.event_time)
                sold = paid is not None and paid >= e.event_time
                value = e.quantity * e.item_price if sold and None not in (e.quantity, e.item_price) else 0
                found[last[2]] = [a + b for a, b in zip(found[last[2]], (0, 1, sold, value))]
    return {k: tuple(v) for k, v in found.items()}


def as_dict(df):
    rows = df.collect()
    assert len({r.phrase for r in rows}) == len(rows)
    return {r.phrase: tuple(r)[1:] for r in rows}


def test_last_search_before_gets_the_credit(spark):
    # made up for the test: few moments over several hours, so that many events share one
    own, start = random.Random(6), datetime.datetime(2024, 3, 1, 22, 30)
    rows = []
    for i in range(1500):
        name = own.choice(["SEARCH", "SEARCH", "ADD_TO_CART", "ADD_TO_CART", "BOOKING", "SCROLL"])
        time = None if i % 50 == 0 else start + datetime.timedelta(minutes=20 * own.randrange(20))
        rows.append((own.choice([*"abcdefgh", None]) if i % 3 else f"s{i % 90}", name, time, f"{own.random()}", "WEB", 1,
                     own.choice([1, 2, None]), own.choice([2_000_000_000, 5, None]), own.choice(["Success", "Failed", None]),
                     own.choice(["Red  shirt", "red shirt ", "hat", " ", None, "SHOE"]), None, None))
    events = spark.createDataFrame(rows, CLICK_ACTIVITY)
    assert as_dict(searches.credit_searches(events)) == by_loop(events.collect())
    assert searches.credit_searches(events.limit(0)).count() == 0


def test_whole_report_equals_the_loop(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    events = merged_clicks(feeds.click_log(spark, folder), feeds.click_messages(spark, folder)).collect()
    got = as_dict(searches.search_sales(spark, folder))
    assert got == by_loop(events) and sum(r[3] for r in got.values()) > 0
