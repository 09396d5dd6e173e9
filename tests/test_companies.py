"""Identity groups, names, survival, stock and search against plain computations on made-up companies."""

import datetime as dt
import math
import random
import re
import unicodedata
from collections import Counter

import pytest
from conftest import bronze, doc

from registerlake.plans.companies import company_survival, identity_groups, monthly_stock, similar_names
from registerlake.plans.raw import build_raw_versions
from registerlake.plans.search import index_companies, search_companies
from registerlake.sources.store import TableStore


def test_identity_groups_follow_chains_and_hot_numbers(spark):
    rows = [("CHE1", 1, "ch-1"), ("che-1", 2, None), (None, 2, "X"), ("CHE3", None, "x"), ("CHE4", 4, "CH.4"), ("--", 5, ""), ("..", 6, None)]
    rows += [(f"HOT{i:03}", 99, None) for i in range(300)]
    found = identity_groups(spark.createDataFrame(rows, "company_uid string, company_ehraid long, company_chid string")).collect()
    chain = {(uid, "CHE1", 4) for uid in ("CHE1", "che-1", None, "CHE3")}
    assert {tuple(r) for r in found} == chain | {(f"HOT{i:03}", "HOT000", 300) for i in range(300)}
    assert len(found) == 304


def test_survival_equals_a_plain_product(spark):
    random.seed(4)
    as_of, rows = dt.date(2026, 12, 31), []
    for i in range(400):
        start = dt.date(2010, 1, 1) + dt.timedelta(random.randrange(6600))
        end = start + dt.timedelta(random.choice([random.randrange(3000), 400, 365]))
        deleted = random.random() < 0.6
        rows.append((random.choice([3, 4, None]), start, end if deleted else None, deleted))
    rows += [(3, None, None, False), (3, as_of, None, True), (3, as_of, dt.date(2020, 1, 1), True), (7, dt.date(2020, 1, 1), dt.date(2020, 1, 9), True)]
    lives = {}
    for form, start, end, deleted in rows:
        if start and (end or not deleted):
            closed = end is not None and end <= as_of
            days = ((end if closed else as_of) - start).days
            if days >= 0:
                lives.setdefault(form, []).append((days, closed))
    expected = {}
    for form, found in lives.items():
        share = 1.0
        for days in sorted({d for d, closed in found if closed}):
            risk, closed = sum(d >= days for d, _ in found), sum(d == days and c for d, c in found)
            share *= 1 - closed / risk
            expected[form, days] = (risk, closed, pytest.approx(share, abs=1e-12))
    table = spark.createDataFrame(rows, "legal_form_id long, first_observed_shab_date date, delete_date date, is_deleted boolean")
    assert {(r[0], r[1]): tuple(r[2:]) for r in company_survival(table, as_of).collect()} == expected


def test_search_equals_plain_scores_and_reads_only_its_words(spark, scratch):
    random.seed(5)
    words = ["Software", "software,", "Entwicklung", "Zürich", unicodedata.normalize("NFD", "Zürich"), "Zurich", "AG", "x_1", "GmbH", "٣"]
    rows = [(f"C{i}", " ".join(random.choices(words, k=3)), random.choice([None, " ".join(random.choices(words, k=12))]),
             random.choice(words)) for i in range(80)] + [("none", None, None, None), (None, "Software", None, None)]
    store = TableStore(spark, f"{scratch}/search")
    index_companies(spark.createDataFrame(rows, "company_uid string, company_name string, company_purpose string, legal_seat string"), store)
    texts = [Counter(w for w in re.split(r"[\W_]+", unicodedata.normalize("NFC", " ".join(filter(None, r[1:]))).lower()) if w) for r in rows]
    mean = sum(t.total() for t in texts) / len(rows)
    expected = {}
    for row, text in zip(rows, texts):
        hits = [(text[w], sum(w in t for t in texts)) for w in ("zürich", "software", "1") if text[w]]
        if hits:
            expected[row[0]] = (len(hits), pytest.approx(sum(
                math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * text.total() / mean)) for f, n in hits)))
    found = search_companies(store, "ZÜRICH software 1 Software unseen")
    ranked = found.collect()
    assert {r.company_uid: (r.matched_words, r.score) for r in ranked} == expected
    assert [r.score for r in ranked] == sorted((r.score for r in ranked), reverse=True)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*part#\d+ IN", plan) and "PushedFilters: [In(word" in plan


def test_monthly_stock_against_a_plain_calendar(spark):
    random.seed(6)
    log = [(doc(uid=random.choice([None, *"ABCDEFGH"]), name="x", status=random.choice(["EXISTIEREND", "EXISTIEREND", "GELOESCHT", None]),
                legalFormId=random.choice([3, 5, None]), shabDate=random.choice(["never", f"202{random.randint(2, 4)}-{random.randint(1, 12):02}-{random.randint(1, 28):02}"])),
            f"2025-01-01 00:00:0{random.randint(0, 9)}") for _ in range(150)]
    raw = build_raw_versions(bronze(spark, log))
    versions = sorted((r.shab_date, r._loaded_at, r._content_hash, r.uid, r.legal_form_id, r.company_status) for r in raw.collect() if r.shab_date != "never")
    as_of, expected, before = dt.date(2024, 11, 29), set(), set()
    day = dt.date.fromisoformat(versions[0][0]).replace(day=1)
    while (day := (day + dt.timedelta(31)).replace(day=1)) <= as_of + dt.timedelta(1):
        state = {v[3]: v for v in versions if v[0] < day.isoformat()}
        now = {(v[3], v[4]) for v in state.values() if v[5] == "EXISTIEREND"}
        for form in (3, 5, None):
            counts = [sum(f == form for _, f in found) for found in (now, now - before, before - now)]
            if any(counts):
                expected.add((day - dt.timedelta(1), form, *counts))
        before = now
    found = [tuple(r) for r in monthly_stock(raw, as_of).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_similar_names_against_all_pairs(spark):
    random.seed(7)
    words = ["".join(random.choices("aab", k=random.randint(1, 5))) for _ in range(60)]
    rows = [(f"C{i:02}", w, True) for i, w in enumerate(words)]
    rows += [("X1", "Zürich & Co. 1", True), ("X2", unicodedata.normalize("NFD", "ZÜRICH Co 1"), True), ("X3", "Zurich Co 1", True),
             ("X4", "Zurich Co 1", False), (None, "Zurich Co 1", True), ("X5", "&!", True), ("X6", "?", True), ("X7", None, True), ("X8", "", True)]
    keys = {uid: re.sub(r"[\W_]", "", unicodedata.normalize("NFC", name).lower()) for uid, name, active in rows if uid and name and active}

    def edits(a, b):
        if a == b:
            return 0
        near = {a[:i] + c + a[i + n:] for i in range(len(a) + 1) for n in (0, 1) for c in ("", *set(b))}
        return 1 if b in near else None

    names = {uid: name for uid, name, _ in rows}
    expected = {(a, b, names[a], names[b], edits(keys[a], keys[b])) for a in keys for b in keys
                if a < b and keys[a] and keys[b] and edits(keys[a], keys[b]) is not None}
    similar = similar_names(spark.createDataFrame(rows, "company_uid string, company_name string, is_active boolean"))
    found = similar.collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert "Broadcast" not in similar._jdf.queryExecution().executedPlan().toString()


def test_similar_names_shuffle_shortened_names_once(spark):
    rows = [("a", "Bau AG", True), ("b", "Bau A.G.", True), ("c", "Baum AG", True), ("d", "Baaum AG", True), (None, "Bau AG", True), ("e", None, True)]
    similar = similar_names(spark.createDataFrame(rows, "company_uid string, company_name string, is_active boolean"))
    found = sorted((r.company_uid, r.similar_uid, r.edits) for r in similar.collect())
    assert found == [("a", "b", 0), ("a", "c", 1), ("b", "c", 1), ("c", "d", 1)]
    plan = similar._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Generate posexplode") == 1
