"""The temporal blocklist join against a plain replay of the list's events."""

import random
from datetime import datetime, timedelta

from edital.llm.url_filters import filter_captures

START = datetime(2024, 1, 1)


def replayed(captures, events):
    out = {}
    for key, url, at in captures:
        hits = []
        host, _, path = (url or "").partition("://")[2].lower().partition("/")
        host = host.partition(":")[0]
        for entry in {e for e, _, _ in events if e}:
            done = [(t, a != "remove") for e, a, t in events if e == entry and t and at and t <= at]
            last = [on for t, on in done if done and t == max(done)[0]]
            domain, _, prefix = entry.partition("/")
            covers = host == domain and (path + "/").startswith(prefix + "/") if prefix else host == domain or host.endswith("." + domain)
            if last and all(last) and host and covers:
                hits.append(entry)
        best = min(hits, key=lambda e: (-len(e), e), default=None)
        out[key] = (bool(hits), len(hits), best)
    return out


def test_matches_a_replay(spark):
    rng = random.Random(4)
    hosts = ["a.example", "b.a.example", "xa.example", "c.example:80", "c.example"]
    urls = [f"https://{h}/{p}" for h in hosts for p in ("", "en", "en/1", "end")] + [None, "", "nothing", "http://A.Example"]
    captures = [(k, rng.choice(urls), START + timedelta(hours=rng.randrange(240))) for k in range(300)] + [(300, urls[0], None)]
    entries = ["a.example", "b.a.example", "example", "c.example/en", None]
    events = [(rng.choice(entries), rng.choice(["add", "remove"]), START + timedelta(hours=rng.randrange(240))) for _ in range(40)]
    events += [("c.example", "add", START), ("c.example", "remove", START), ("a.example", "add", None), events[0]]
    c = spark.createDataFrame([(*r, "x") for r in captures], "capture_id long, url string, fetched_at timestamp, entry string")
    e = spark.createDataFrame([(*r, "x") for r in events], "entry string, action string, at timestamp, id string")
    out = {r.capture_id: (r.blocked, r.n_entries, r.entry) for r in filter_captures(c, e).collect()}
    assert out == replayed(captures, events)
    assert filter_captures(c.limit(0), e).count() == 0
    assert not filter_captures(c, e.limit(0)).where("blocked").count()
