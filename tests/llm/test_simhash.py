"""SimHash groups against brute force over all pairs of small rows made up for the test."""

import random

import pytest
import xxhash

from tessera.llm.components import connected_components
from tessera.llm.simhash import drop_near_duplicates, fingerprint_groups, links_at_three, near_duplicates, simhash


def groups_of(items, linked):
    root = {x: x for x in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in items:
        for b in items:
            if a < b and linked(a, b):
                ra, rb = sorted((find(a), find(b)))
                root[rb] = ra
    return {x: find(x) for x in items}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in ("a b c", "b c é", "c é a")]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash(" A b\tC é\n a") == want
    assert simhash("A  B") == xxhash.xxh64_intdigest("a b", seed=42)
    assert simhash(None) == simhash(" \n") == 0


def test_components_equal_brute_force(spark):
    random.seed(3)
    edges = [(random.randrange(300), random.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    edges += [(500, 501 + i) for i in range(50)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    pairs = {(a, b) for a, b in edges if a is not None and a != b}
    nodes = {x for p in pairs for x in p}
    want = groups_of(sorted(nodes), lambda a, b: (a, b) in pairs or (b, a) in pairs)
    assert got == want


def test_links_up_to_three_bits_and_no_further(spark):
    random.seed(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = random.getrandbits(64)
        for bits in (0, 1, 2, 3, 4, 5):
            prints.add(base ^ sum(1 << b for b in random.sample(range(64), bits)))
    prints = {signed(p) for p in prints}
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    roots = {r.fp: r.root for r in fingerprint_groups(df).collect()}
    want = groups_of(sorted(prints), lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3)
    assert roots.keys() == prints
    assert groups_of(sorted(prints), lambda a, b: roots[a] == roots[b]) == want


def test_fingerprints_are_never_broadcast(spark):
    prints = spark.createDataFrame([(1, 1), (6, 6)], "fp long, group long")
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (links_at_three(prints), fingerprint_groups(prints.select("fp")))]
    assert not any("Broadcast" in plan for plan in plans)


TEXT = " ".join(f"w{i * 7919 % 1009}" for i in range(400))


def test_documents_with_copies_nulls_and_clashing_columns(spark):
    rows = [(9, TEXT, "x"), (4, TEXT.upper(), None), (7, TEXT + " extra", "x"), (5, None, "x"), (6, "", "y"),
            (8, " ".join(reversed(TEXT.split())), "x"), (None, TEXT, "x"), (4, TEXT.upper(), None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = {(r.doc_id, r.component_id) for r in near_duplicates(df).collect()}
    assert got == {(9, 4), (4, 4), (7, 4), (5, 5), (6, 5), (8, 8), (None, 4)}
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 4, 5, 8]
    assert near_duplicates(df.limit(0)).count() == 0 == drop_near_duplicates(df.limit(0)).count()


@pytest.mark.parametrize("copies", [300])
def test_long_chains_and_large_groups_stay_whole(spark, copies):
    rows = [(i, TEXT) for i in range(copies)] + [(copies + i, TEXT + f" tail{i}") for i in range(copies)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 2 * copies and {r.component_id for r in found if r.doc_id < copies} == {0}
