"""Near-duplicate operators against brute force on small made-up rows."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from registerlake.operators.components import connected_components
from registerlake.llm.simhash import fingerprint_links, simhash_groups
from registerlake.llm.vectors import near_vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def smallest_reachable(ids, linked):
    """Component of each position, by following links until nothing changes."""
    label = list(ids)
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    random.seed(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3)]
    edges += [(random.randrange(1000, 1100), random.randrange(1000, 1100)) for _ in range(70)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    real = [e for e in edges if None not in e and e[0] != e[1]]
    nodes = sorted({n for e in real for n in e})
    place = {n: i for i, n in enumerate(nodes)}
    assert found == dict(zip(nodes, smallest_reachable(nodes, [(place[a], place[b]) for a, b in real])))
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    random.seed(5)
    vocabulary = [f"word{i}" for i in range(200)]
    texts = [None, "", "  \t ", "One", "one", "one two", "É x y z", "a" * 30_000, "a b " * 5000]
    for _ in range(12):
        base = [random.choice(vocabulary) for _ in range(400)]
        for _ in range(6):
            copy = list(base)
            copy[random.randrange(400)] = random.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(i * 3, t, "en", "s", 0, "clash") for i, t in enumerate(texts)] + [(27, texts[9], "en", "s", 0, "clash")]
    prints = [plain_fingerprint(r[1]) for r in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = sorted(zip([r[0] for r in rows], [f"{p:016x}" for p in prints],
                          smallest_reachable([r[0] for r in rows], linked)))
    found = simhash_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected
    assert len({c for *_, c in expected}) < len(rows) - 20
    assert simhash_groups(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("crowded", [3, 32])
@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, distance, crowded):
    monkeypatch.setattr("registerlake.llm.simhash.CROWDED", crowded)
    random.seed(distance)
    prints = {random.getrandbits(64) for _ in range(4)}
    for p in list(prints):
        for _ in range(12):
            for b in random.sample(range(64), random.randint(1, 3)):
                p ^= 1 << b
            prints.add(p)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "bits long"), distance)
    found = dict(map(tuple, connected_components(links).collect()))
    close = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i])
             if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance]
    assert [found.get(p, p) for p in prints] == smallest_reachable(prints, close)


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("registerlake.llm.vectors.BLOCK", 16)  # lists then span several blocks
    draw = np.random.default_rng(4)
    base = draw.normal(size=(150, 24))
    hot = base[0] + draw.normal(size=(90, 24)) * 0.12
    near = base[1:40] + draw.normal(size=(39, 24)) * 0.15
    vectors = [v.tolist() for v in np.concatenate([base, hot, near, base[:5], base[:5], 3 * base[5:9]])]
    vectors += [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    rows = [(i * 2 + 1, v, 0, 5) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int, rep int")).collect()}
    usable = len(vectors) - 6
    matrix = np.array(vectors[:usable])
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    links = matrix @ matrix.T >= 0.95
    np.fill_diagonal(links, False)
    counts = [found[i * 2 + 1].n_links for i in range(len(rows))]
    assert all(c <= n for c, n in zip(counts, links.sum(axis=1)))  # none below the threshold
    assert sum(counts) >= 0.9 * links.sum() > 1000
    assert counts[usable:] == [0] * 6
    expected = smallest_reachable(range(1, 2 * usable, 2), list(zip(*np.nonzero(np.triu(links)))))
    same = [found[i * 2 + 1].component_id == c for i, c in enumerate(expected)]
    assert np.mean(same) >= 0.95
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vector_recall_on_the_embeddings_table(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    noisy = table.select((F.col("vec_id") + 1_000_000).alias("vec_id"),
                         F.transform("embedding", lambda x, i: x + F.lit(0.03) * F.sin(i * 7 + F.col("vec_id"))
                                     .cast("float")).alias("embedding"))
    both = table.select("vec_id", "embedding").unionAll(noisy)
    rows = both.collect()
    matrix = np.array([r.embedding for r in rows], dtype=float)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    expected = (matrix @ matrix.T >= 0.95).sum() - len(rows)
    assert expected > 0
    assert near_vectors(both).agg(F.sum("n_links")).first()[0] >= 0.9 * expected


def test_vector_recall_in_a_group_with_a_third_of_all_vectors(spark):
    draw = np.random.default_rng(6)
    base = draw.normal(size=(6000, 24))
    vectors = np.concatenate([base, base[0] + draw.normal(size=(3000, 24)) * 0.15])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    expected = (vectors @ vectors.T >= 0.95).sum() - len(rows)
    assert expected > 8_000_000
    assert 0.9 * expected <= found.agg(F.sum("n_links")).first()[0] <= expected
