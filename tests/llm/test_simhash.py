import random
from itertools import combinations

import pytest
import xxhash

from fleetvitals.llm.hamming_join import find_hamming_edges
from fleetvitals.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import reference_component_ids, generate_text, table
from tests.support import values


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force(fingerprints: list[int], max_distance: int) -> dict[int, int]:
    nodes = range(len(fingerprints))
    edges = (
        (a, b)
        for a, b in combinations(nodes, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_component_ids(nodes, edges)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    ("max_distance", "max_pair_size"),
    [(4, 10_000), (4, 12), (0, 10_000), (7, 10_000)],
    ids=str,
)
def test_trie_join_components_match_brute_force(spark, max_distance, max_pair_size):
    rng = random.Random(max_distance)

    def flip_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    seeds = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    boundary_cases = [
        flip_bits(seed, max_distance + rng.randint(0, 1)) for seed in seeds
    ]
    fingerprints = list(
        {
            *seeds,
            *boundary_cases,
            *(flip_bits(seeds[2], rng.randint(1, 6)) for _ in range(300)),
        }
    )
    nodes_df = table(
        spark, "node bigint, fingerprint bigint", enumerate(map(signed, fingerprints))
    )
    edges = values(find_hamming_edges(nodes_df, max_distance, max_pair_size))
    assert reference_component_ids(range(len(fingerprints)), edges) == brute_force(
        fingerprints, max_distance
    )


def test_dense_cluster_is_connected_with_few_edges(spark):
    fingerprints = [1 << a | 1 << b for a, b in combinations(range(63), 2)]
    edges = values(
        find_hamming_edges(
            table(spark, "node bigint, fingerprint bigint", enumerate(fingerprints)), 4
        )
    )
    assert set(reference_component_ids(range(len(fingerprints)), edges).values()) == {
        0
    } and len(edges) < 5 * len(fingerprints)


def test_near_duplicate_groups_match_brute_force(documents):
    rng = random.Random(8)
    texts = [generate_text(rng, 400) for _ in range(15)]
    texts += [
        rng.choice(texts) + " " + generate_text(rng, rng.randint(1, 30))
        for _ in range(60)
    ]
    texts += [
        "",
        " \n",
        "One",
        "oNE\t",
        "É a",
        "é a",
        "a\N{NO-BREAK SPACE}b c d e",
        "x y " * 20_000,
        texts[0].upper(),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = brute_force(fingerprints, 4)
    expected = [
        (doc_id, signed(fingerprints[doc_id]), component_ids[doc_id], 1)
        for doc_id in range(len(texts))
    ]
    assert values(near_duplicate_groups(documents(enumerate(texts)))) == expected
    assert len(set(component_ids.values())) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group(documents):
    df = documents(
        [
            (1, "a b"),
            (1, "a b"),
            (2, "A  b"),
            (3, None),
            (4, ""),
            (None, "a b"),
            (5, "other words"),
        ]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (1, "a b"),
        (3, None),
        (5, "other words"),
    ]


def test_handles_empty_input(documents):
    assert values(drop_near_duplicates(documents([]))) == []
