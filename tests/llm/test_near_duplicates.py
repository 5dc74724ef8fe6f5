"""SimHash groups, vector links and components against plain comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from ledgerlens.llm import caps, simhash
from ledgerlens.llm.components import connected_components


def smallest_reachable(ids, linked) -> dict:
    """Component of each id by repeated minimum over all pairs."""
    root = {i: i for i in ids}
    while True:
        new = {i: min(root[j] for j in ids if j == i or linked(i, j)) for i in ids}
        if new == root:
            return root
        root = new


def test_components_of_a_chain_a_star_and_a_ring(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 400)]
    ring = [(500, 503), (503, 501), (501, 502), (502, 500)]
    edges = spark.createDataFrame([*chain, *star, *ring, (7, 7), (None, 3), (500, 503)], "a long, b long")
    found = {r.id: r.component_id for r in connected_components(edges).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 400)} | {501: 500, 502: 500, 503: 500}


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The quick  brown\tfox jumps over the lazy dog the quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == bits
    assert simhash.fingerprint(b"Two words", 3) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint("É".encode(), 3) != simhash.fingerprint("é".encode(), 3)  # only A to Z are lowered
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \n", 3) == 0


def test_every_value_has_an_anchor_within_one_bit_of_each_block():
    values = np.random.default_rng(1).integers(0, 1 << 32, 1000)
    distance = np.bitwise_count(values ^ simhash.anchors(values, 32))
    assert distance.max() <= 2
    assert set(np.bincount(np.unique(simhash.nearest_codeword(7), return_counts=True)[1]).nonzero()[0]) == {8}


def test_linked_fingerprints_are_exactly_those_within_the_distance(spark):
    rng = random.Random(3)
    values = {0, 1, 3, 7}
    for _ in range(60):
        value = rng.getrandbits(64)
        values |= {value, *(value ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 2, 2, 3, 4))}
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    prints = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    for most in (0, 1, 2, 4):
        found = {tuple(sorted(r)) for r in simhash.linked_fingerprints(prints, most).collect()}
        near = {(i, j) for j in range(len(signed)) for i in range(j) if ((signed[i] ^ signed[j]) & (1 << 64) - 1).bit_count() <= most}
        assert found == near


def test_simhash_groups_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 10
    assert groups[7] == groups[1] == 1 and groups[5] == 5
    assert groups[2] == groups[3] == groups[4] == 2  # without words: fingerprint zero, linked
    assert simhash.near_duplicates(no_docs).collect() == []


def test_vector_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(caps, "BLOCK", 20)  # so that the larger group is split
    rng = np.random.default_rng(5)
    rows = []
    for label, copies in ((1, 70), (2, 5), (3, 1)):
        for _ in range(6):
            centre = rng.normal(size=64)
            rows += [(label, (centre + rng.normal(size=64) * rng.uniform(0, 0.25)).tolist()) for _ in range(copies)]
    rows += [(1, rows[0][1]), (1, rows[0][1]), (1, [2 * x for x in rows[0][1]])]
    odd = [(None, rows[0][1]), (1, None), (1, [0.0] * 64), (1, [float("nan")] * 64), (1, []), (1, [None, 1.0]), (1, [1.0, 0.0]), (1, [1.0, 0.001])]
    table = [(i, v, label, "x") for i, (label, v) in enumerate([*rows, *odd])]
    found = {r.vec_id: r for r in caps.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, key string")).collect()}
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in rows])
    labels = np.array([label for label, _ in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    ids = range(len(rows))
    root = smallest_reachable(ids, lambda i, j: near[i, j])
    assert len(found) == len(table)
    assert [found[i].n_links for i in ids] == (near.sum(1) - 1).tolist()
    assert [found[i].component_id for i in ids] == [root[i] for i in ids]
    assert [found[i].n_links for i in range(len(rows), len(table))] == [0] * 6 + [1, 1]
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert caps.near_duplicate_vectors(empty).collect() == []


@pytest.mark.parametrize(("dims", "size"), [(2, 32), (16, 32), (64, 128)])
def test_codes_of_every_size_list_all_near_directions(dims, size):
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(60, dims))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    first, second = caps._products(unit, 3, size)
    row, direction = caps._exceeding(first, second, 0.3)
    every = (first[:, :, None] + second[:, None, :]).reshape(len(unit), -1)
    assert sorted(zip(row, direction)) == sorted(zip(*(every >= 0.3).nonzero()))


@pytest.mark.parametrize("size", [32, 256])
def test_partners_are_looked_for_where_a_vector_is_stored(size):
    rng = np.random.default_rng(5)
    unit, aside = rng.normal(size=(2, 2000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside -= (aside * unit).sum(1, keepdims=True) * unit
    partner = 0.98 * unit + np.sqrt(1 - 0.98**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    (code, home, row, at), (code_2, home_2, row_2, at_2) = caps.assign(unit, 0.98, size), caps.assign(partner, 0.98, size)
    sought, sought_2 = set(zip(row, at)), set(zip(row_2, at_2))
    met = [(i, home[i]) in sought_2 if code[i] <= code_2[i] else (i, home_2[i]) in sought for i in range(len(unit))]
    assert np.mean(met) > 0.999


def test_codebooks_follow_the_number_of_vectors():
    assert [caps.codewords(n, 64) for n in (0, 10**4, 10**6, 10**7)] == [32, 32, 128, 512]
    assert caps.codewords(10**12, 8) == 32
