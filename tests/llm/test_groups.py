"""Operators that compare rows with each other, against brute force. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from recordflow.llm import mixing, projections, simhash
from recordflow.llm.components import connected_components

DOCS = "doc_id long, text string, source string, component_id int"


def components(links: list[tuple[int, int]]) -> dict[int, int]:
    root = {x: x for link in links for x in link}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


@pytest.mark.parametrize("kind", ["chain", "star", "random", "none"])
def test_connected_components(spark, kind):
    dice = random.Random(2)
    links = {
        "chain": [(i, i + 1) for i in range(60)],
        "star": [(99, i) for i in range(50)],
        "random": [(dice.randint(0, 80), dice.randint(0, 80)) for _ in range(50)],
        "none": [],
    }[kind]
    found = connected_components(spark.createDataFrame(links, "node long, other long")).collect()
    expected = components([link for link in links if link[0] != link[1]])
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def plain_simhash(text: str | None) -> int:
    from xxhash import xxh64_intdigest

    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("most_together", [20_000, 2])
def test_simhash_groups_equal_all_pairs(spark, most_together):
    dice = random.Random(4)
    vocabulary = ["".join(dice.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = [(900, None, None, 1), (901, "", "a", 2), (902, "one", "b", 3), (903, "Two WORDS", "c", 4)]
    for group in range(12):
        words = dice.choices(vocabulary, k=400)
        for copy in range(8):
            changed = list(words)
            for _ in range(copy % 4):
                changed[dice.randrange(400)] = dice.choice(vocabulary)
            rows.append((group * 8 + copy, " ".join(changed), "s", 0))
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs, most_together=most_together).collect()}
    prints = {doc: plain_simhash(text) for doc, text, *_ in rows}
    assert {doc: int(r.fingerprint, 16) for doc, r in found.items()} == prints
    ids = list(prints)
    links = [(a, b) for a in ids for b in ids if a <= b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {doc: r.component_id for doc, r in found.items()} == components(links)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_copies_go_row_by_row(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(50)) for word in ("river", "table", "music"))
    rows = [(5, one), (3, one), (5, two), (3, one), (None, three), (None, three), (None, one)]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in rows], DOCS)
    found = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in found} == {(3, one), (5, two), (None, three)} and len(found) == 3


def test_vector_groups_equal_all_pairs(spark):
    noise = np.random.default_rng(6)
    centres = noise.standard_normal((20, 16))
    vectors = [(centres[i % 20] + 0.08 * noise.standard_normal(16) * (i % 3)).tolist() for i in range(200)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0], [1e300] * 16]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    found = {r.vec_id: r for r in projections.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert [found[i].n_links for i in range(200)] == (near.sum(axis=1) - 1).tolist()
    expected = components([(int(a), int(b)) for a, b in np.argwhere(near)])
    assert {i: found[i].component_id for i in range(200)} == expected
    assert [found[200 + i].n_links for i in range(5)] == [0] * 5 and found[200].kept
    assert (found[205].n_links, found[206].component_id, found[207].n_links) == (1, 205, 0)


def test_every_near_pair_of_a_dense_table_is_linked(spark):
    noise = np.random.default_rng(7)
    n, wide = 12_000, 64
    topic = noise.standard_normal(wide)
    near = topic * np.sqrt(0.85) / np.linalg.norm(topic) + np.sqrt(0.15 / wide) * noise.standard_normal((n, wide))
    near /= np.linalg.norm(near, axis=1)[:, None]
    vectors = np.concatenate([near, near + 0.3 / np.sqrt(wide) * noise.standard_normal((n, wide))])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(int(a) + i, int(b)) for i in range(0, 2 * n, 2_000) for a, b in np.argwhere(unit[i : i + 2_000] @ unit.T >= 0.95)]
    links = [(a, b) for a, b in links if a != b]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in projections.near_duplicate_vectors(table).collect()}
    expected = components(links)
    assert len(expected) > n
    assert {i: r.component_id for i, r in found.items()} == {i: expected.get(i, i) for i in range(2 * n)}
    assert sum(r.n_links for r in found.values()) == len(links)


def test_rows_that_repeat_an_id_are_grouped_each_by_its_own_vector(spark):
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (5, [0.0, 2.0]), (7, [1.0, 0.1]), (9, [0.1, -1.0])]
    found = projections.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(5, 1, 5), (5, 1, 5), (5, 1, 5), (7, 1, 5), (9, 0, 9)]


def water_filled(sizes: list[int], weights: list[int], share: float, repeats: int) -> list[float]:
    """Shares by weight; what exceeds a limit is shared again among the others."""
    targets, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        level = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > repeats * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = level * weights[i]
            break
        for i in full:
            targets[i] = repeats * sizes[i]
            rest -= targets[i]
        open_ -= full
    return targets


def test_source_mix_meets_its_targets(spark):
    dice = random.Random(8)
    names = ["a", "b", "c", "d", None]
    rows = [(i, "w " * dice.randint(0, 40), dice.choice(names[:1] * 3 + names), 0) for i in range(3_000)] + [(9_999, None, "e", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix_sources(docs).collect()
    order = ["a", "b", "c", "d", "e", None]
    sizes = [sum(len(t.split()) for _, t, s, _ in rows if s == name and t) for name in order]
    targets = water_filled(sizes, [5, 2, 1, 5, 2, 1], 1.5, 2)
    for name, size, target in zip(order, sizes, targets):
        mine = [r for r in found if r.source == name]
        assert mine[0].source_size == size and mine[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in mine) - target) <= 20
        assert all(r.taken in (0, r.size, 2 * r.size) for r in mine)
    assert set(found) == set(mixing.mix_sources(docs).collect())
    rows_taken = mixing.mixed_documents(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in rows_taken} == {r.doc_id: r.copies for r in found if r.copies}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_a_smaller_share_takes_a_subset(spark):
    docs = spark.createDataFrame([(i, "one two three", "a", 0) for i in range(500)], DOCS)
    few, many = ({r.doc_id for r in mixing.mix_sources(docs, share=s).collect() if r.taken} for s in (0.2, 0.6))
    assert few < many and len(few) == 100 and len(many) == 300
