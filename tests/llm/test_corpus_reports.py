"""Filter audit, passage search and ranked search against brute force on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from registerlake.llm import search as ranked
from registerlake.llm.filter_audit import audit_filters
from registerlake.llm.phrases import find_contamination, lists_of_documents
from registerlake.llm.staging import ROW, staged

DOCS = "doc_id long, text string, lang string, source string, part string, n int, position string, term string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", "clash", 1, "c", "c") for i, t, lang in rows], DOCS)


def test_filter_audit_equals_brute_force(spark):
    random.seed(1)
    words = [f"w{i}" for i in range(300)]
    rows = [(1, None, "de"), (2, "", None), (3, "", ""), (None, "x y", "en"), (4, "x y", "en"), (4, "x y", "en"), (5, "X# Y", "en")]
    for i in range(10, 90):
        text = " ".join(random.choices(words[: random.choice([40, 300])], k=random.choice([100, 199, 200, 260])))
        text += random.choice(["", " $", " ABCDEFGH" * 5, "\n\x0b "])
        rows += [(i, text, random.choice(["en", "de"]))] + [(i + 100, text, "fr")] * (i % 3 == 0)
    labels = [(i, i % 2, (i // 2) % 2) for i in range(0, 200, 3)] + [(7, None, None)]

    def fails(i, text):
        text = text or ""
        said = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        return "".join(f for f, bad in {
            "A": len(said) < 200, "B": 100 * len(set(said)) < 50 * len(said),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": any(i is not None and j is not None and j < i and (t or "") == text for j, t, _ in rows)}.items() if bad)

    good, toxic = {i for i, g, _ in labels if g == 1}, {i for i, _, t in labels if t == 1}
    judged = [(i, lang or "", fails(i, text)) for i, text, lang in rows]
    removed = Counter()
    expected = {}
    for order in map("".join, permutations("ABCDE")):
        for step, own in enumerate(order, 1):
            before = set(order[:step - 1])
            for part in {p for _, p, _ in judged}:
                here = [(i, f) for i, p, f in judged if p == part]
                gone = [i for i, f in here if own in f and not before & set(f)]
                removed[part, own] += len(gone)
                expected[part, order, step] = [
                    sum(not (before | {own}) & set(f) for _, f in here), len(gone),
                    sum(own in f and bool(before & set(f)) for _, f in here), sum(f == own for _, f in here),
                    len([i for i in gone if i in good]), len([i for i in gone if i in toxic])]
    found = audit_filters(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(expected)
    for r in found:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == removed[r.part, r.filter_order[r.step - 1]]
    assert audit_filters(documents(spark, []), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def contamination(rows, items, size=10):
    windows = {}
    for item, text in items:
        said = plain_words(text)
        for i in range(max(1, len(said) - size + 1) if said else 0):
            windows.setdefault(tuple(said[i:i + size]), set()).add(str(item))
    for doc_id, text, _ in rows:
        said, hit, found = plain_words(text), set(), set()
        for window, holders in windows.items():
            for i in range(len(said) - len(window) + 1):
                if tuple(said[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= holders
        yield (doc_id, len(said), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))


def test_contamination_equals_brute_force(spark):
    random.seed(2)
    words = ["the", "of", "a", "ÉTÉ", "日本", "x1", "rare", "B", *map(str, range(30))]
    items = [(i, " ".join(random.choices(words, k=random.choice([0, 3, 9, 10, 14, 25])))) for i in range(2, 25)]
    items += [(30, None), (31, "the the the the the the the the the the the"), (32, "quite unseen"), (3, "of A x1 b"), (3, "of A x1 b")]
    rows = [(1, None, "en"), (2, "", "en"), (3, " -- ", "en"), (4, "the " * 3000, "en"), (4, "THE!of?" * 40, "en"), (None, items[4][1], "en")]
    for i in range(10, 80):
        parts = [" ".join(random.choices(words, k=random.randrange(40))), random.choice(items)[1] or "", items[i % 20][1][3:60]]
        rows.append((i, random.choice([" ", ", ", "\n"]).join(parts), "en"))
    tests = spark.createDataFrame([(*i, 0, "clash") for i in items], "item_id int, text string, start int, words string")
    found = find_contamination(documents(spark, rows), tests).collect()
    expected = list(contamination(rows, items))
    assert sorted(map(str, (tuple(r)[:6] for r in found))) == sorted(map(str, expected))
    assert 10 < sum(c for *_, c in expected) < len(rows)
    assert find_contamination(documents(spark, []), tests).count() == 0
    assert find_contamination(documents(spark, rows), tests.limit(0)).where("not contaminated").count() == len(rows)


def test_proximity_matches_allow_some_slack(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, f"so {item}", "en"), (2, item.replace("four", "four more"), "en"), (3, item.replace("four", "four and some more"), "en")]
    found = {r.doc_id: r for r in find_contamination(documents(spark, rows), spark.createDataFrame([(7, item)], "item_id int, text string")).collect()}
    assert [(found[i].n_items, found[i].n_near_items) for i in (1, 2, 3)] == [(1, 1), (0, 1), (0, 0)]


def test_index_stays_in_place_for_few_documents_with_many_matches(spark):
    index = spark.range(1000).select(F.col("id").alias(ROW), F.lit(1).alias("term"))
    matches = staged(spark.range(50_000).select((F.col("id") % 3).alias(ROW), F.rand(1).alias("start")), "many-matches")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20KB")
    try:
        lists = lists_of_documents(index, matches)
        assert "BroadcastHashJoin" in lists._jdf.queryExecution().executedPlan().toString()
        assert sorted(row[ROW] for row in lists.collect()) == [0, 1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("size", [5, 16_384])
def test_search_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(ranked, "SEGMENT_DOCUMENTS", size)
    monkeypatch.setattr(ranked, "QUERIES", 7)
    random.seed(3)
    words = [f"w{i}" for i in range(60)] + ["The", "É", "日本", "x"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, " ".join(random.choices(words, weights, k=random.choice([1, 5, 30, 200]))), "en") for i in range(300, 0, -1)]
    rows += [(400, None, "en"), (401, "", "en"), (402, rows[5][1], "en"), (402, rows[5][1], "en"), (403, "the w1! " * 4000, "en")]
    items = [(i, " ".join(random.choices(words, k=random.choice([1, 2, 12, 30])))) for i in range(20)]
    items += [(50, None), (51, "unseen"), (None, "w1 w2"), (3, "w9")]
    terms = [(i, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))))
             for i, t, _ in rows]
    n, length = sum(bool(t) for _, t in terms), sum(t.total() for _, t in terms)
    uses = Counter(w for _, t in terms for w in t)
    expected = []
    for item, text in items:
        scores = []
        for doc_id, times in terms:
            m = 75 + (25 * times.total() * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * uses[w] + 1))) * (10**9 * times[w] // (1000 * times[w] + 12 * m))
                        for w in re.sub("[A-Z]", lambda c: c[0].lower(), text or "").split() if times[w])
            scores += [(-score, doc_id)] * (score > 0)
        expected += [(item, r, doc_id, -s) for r, (s, doc_id) in enumerate(sorted(scores)[:20], 1)]
    tests = spark.createDataFrame([(*i, "clash") for i in items + items[:2]], "item_id int, text string, term string")
    found = ranked.search(documents(spark, rows).repartition(3), tests)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert ranked.search(documents(spark, []), tests).count() == 0
    assert ranked.search(documents(spark, rows), tests.limit(0)).count() == 0
