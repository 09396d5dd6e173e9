"""Delivery diagnostics against brute-force computations in pandas."""

import random

import pandas as pd
from conftest import bronze, doc

from registerlake import jobs
from registerlake.plans import deliveries
from registerlake.plans.raw import build_raw_versions
from registerlake.sources.store import TableStore


def raw_frame(spark, sf001):
    t = jobs.register(spark, sf001)
    return t, t.raw.select("uid", "_loaded_at", "_content_hash", "company_name", "shab_date").toPandas()


def parse(text):
    try:
        parts = text.split("-")
        if len(parts) != 3 or not all(p.isdigit() for p in parts) or len(parts[0]) != 4:
            return None
        return pd.Timestamp(int(parts[0]), int(parts[1]), int(parts[2])).date()
    except (ValueError, AttributeError):
        return None


def test_out_of_order_against_brute_force(spark, sf001):
    t, raw = raw_frame(spark, sf001)
    raw = raw[raw.uid.notna()].copy()
    raw["d"] = raw.shab_date.map(parse)
    expected = []
    for _, g in raw.groupby("uid"):
        for _, r in g.iterrows():
            if r.d is None:
                continue
            earlier = [d for d, ts in zip(g.d, g._loaded_at) if ts < r._loaded_at and d is not None]
            if earlier and max(earlier) > r.d:
                expected.append((r.uid, r._loaded_at, r.d, max(earlier), (max(earlier) - r.d).days))
    got = [(r.uid, pd.Timestamp(r._loaded_at), r.shab_date, r.newest_earlier_shab_date, r.lag_days)
           for r in deliveries.out_of_order_deliveries(t.raw).collect()]
    expected = [(u, pd.Timestamp(ts), d, n, lag) for u, ts, d, n, lag in expected]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert len(expected) > 0


def test_company_history_against_brute_force(spark, sf001):
    t, raw = raw_frame(spark, sf001)
    raw = raw[raw.company_name.notna() & raw.shab_date.notna()]
    versions = raw.drop_duplicates(["uid", "_loaded_at", "_content_hash"]).copy()
    versions["uid_key"] = versions.uid.fillna("\x00null")
    expected = []
    for _, g in versions.groupby("uid_key"):
        g = g.sort_values(["_loaded_at", "_content_hash"])
        starts = list(g._loaded_at)
        for i, (_, r) in enumerate(g.iterrows()):
            nxt = starts[i + 1] if i + 1 < len(starts) else None
            expected.append((r.uid, pd.Timestamp(r._loaded_at), r._content_hash,
                             None if nxt is None else pd.Timestamp(nxt), nxt is None))
    got = [(r.uid, pd.Timestamp(r.valid_from), r._content_hash,
            None if r.valid_to is None else pd.Timestamp(r.valid_to), r.is_current)
           for r in deliveries.company_history(deliveries.history_versions(t.raw)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def made_up_log(seed, count=240):
    """Random deliveries, half of them of one company, many loaded at the same moment."""
    random.seed(seed)
    names, seats = ["Alpha AG", " Alpha AG ", "alpha AG", "Beta"], ["Bern", None, "Chur "]
    return [(doc(uid=random.choice(["HOT", "HOT", "HOT", "A", "B", None]), name=random.choice(names),
                 status=random.choice(["EXISTIEREND", "existierend", "GELOESCHT", None]), legalSeat=random.choice(seats),
                 legalFormId=random.choice([3, 5, None]), shabDate=f"2024-0{random.randint(1, 9)}-11", nr=i % 200),
             f"2025-0{random.randint(1, 3)}-01 00:00:0{random.randint(0, 2)}") for i in range(count)]


def test_history_is_the_same_for_any_batches(spark, scratch):
    log = made_up_log(1)
    raw = build_raw_versions(bronze(spark, log))
    whole = sorted(map(repr, deliveries.company_history(deliveries.history_versions(raw)).collect()))
    store = TableStore(spark, f"{scratch}/store", buckets=4)
    # The newest deliveries come first and one batch comes twice.
    log.sort(key=lambda row: row[1], reverse=True)
    for batch in (log[:90], log[90:], log[30:60]):
        found = deliveries.fold_history(store, build_raw_versions(bronze(spark, batch)))
    assert sorted(map(repr, found.collect())) == whole
    before = store.manifest("company_history")["folders"]
    deliveries.fold_history(store, build_raw_versions(bronze(spark, [(doc(uid="A", name="New", shabDate="2024-01-01"), "2025-09-01 00:00:00")])))
    after = store.manifest("company_history")["folders"]
    assert sum(before[n] != after[n] for n in before) == 1
    deliveries.fold_history(store, build_raw_versions(bronze(spark, log)).where("false"))
    assert store.manifest("company_history")["folders"] == after


def test_history_changes_against_a_plain_walk(spark):
    raw = build_raw_versions(bronze(spark, made_up_log(2)))
    fields = ["company_name", "company_status", "legal_seat", "legal_form_id"]
    versions = {(r.uid, r._loaded_at, r._content_hash): r for r in raw.collect()}
    last, expected = {}, {}
    for key in sorted(versions, key=lambda k: (k[0] or "", *k[1:])):
        r = versions[key]
        now = [r.company_name.strip(" "), r.company_status and r.company_status.upper(), r.legal_seat and r.legal_seat.strip(" "), r.legal_form_id]
        before = last.get(r.uid)
        expected[key] = (before and [f for f, a, b in zip(fields, now, before) if a != b], now, before or [None] * 4)
        last[r.uid] = now
    found = deliveries.history_changes(raw).collect()
    assert len(found) == len(expected)
    assert {tuple(r[:3]): (r.changed_fields, [r[f] for f in fields], [r[f"previous_{f}"] for f in fields]) for r in found} == expected
    assert [] in [r.changed_fields for r in found]
