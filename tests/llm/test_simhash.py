import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from civicstats.llm import corpus, jobs
from civicstats.llm.components import connected_components
from civicstats.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import read_rows, collect_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "max_distance, segments", [(0, 32), (1, 32), (2, 32), (2, 2), (3, 8)]
)
def test_similarity_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, max_distance, segments
):
    rng, fingerprints = Random(0), set()
    for centre in (0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))):
        bits = [0, 1, 62, 63, *rng.sample(range(2, 62), 4)]
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(30)
        }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    expected = sorted(tuple(sorted(map(signed, pair))) for pair in similar_pairs)
    assert (
        collect_tuples(find_similar_pairs(fingerprints_df, max_distance, segments))
        == expected
    )


@pytest.mark.parametrize("broadcast_size", [corpus.BROADCAST_SIZE, -1])
def test_connected_components_on_chain_and_star_graphs(
    spark, monkeypatch, broadcast_size
):
    monkeypatch.setattr(corpus, "BROADCAST_SIZE", broadcast_size)
    edges = [
        *((node, node + 1) for node in range(20)),
        *((100, leaf) for leaf in range(101, 400)),
        (-5, -6),
        (-6, -5),
    ]
    roots = dict(
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
    )
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: component_ids[root] for node, root in roots.items()
    } == component_ids and len(set(roots.values())) == 3


def test_sample_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert collect_tuples(jobs.simhash_groups(spark, sample_dir)) == expected


def test_handles_edge_case_rows(spark):
    text = generate_prose(1, 50)
    rows = [
        *make_edge_case_rows(text),
        (6, "One\x0bTWO"),
        (7, " one two\r\n"),
        (8, "É\xa0x\x1cy"),
        (None, "alone"),
        (4, "other"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    component_ids = [1, 1, 1, 4, 4, 4, 5, 6, 6, 8, None, 4]
    expected = [
        (doc_id, signed(reference_fingerprint(doc_text)), component_id)
        for (doc_id, doc_text), component_id in zip(rows, component_ids)
    ]
    groups = collect_tuples(
        find_near_duplicate_groups(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert sorted(groups, key=repr) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and [
        row[0] for row in collect_tuples(deduplicated_df, "doc_id")
    ] == [None, 1, 4, 4, 5, 6, 8]


def test_heavily_duplicated_text_does_not_skew_partitions(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(corpus, "BROADCAST_SIZE", -1)
    docs_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )
    rows = collect_tuples(
        find_near_duplicate_groups(docs_df).selectExpr(
            "doc_id", "component_id", "spark_partition_id() AS task"
        )
    )
    assert [row[:2] for row in rows] == [
        (doc_id, doc_id if doc_id % 3 else 0) for doc_id in range(9_000)
    ]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 0.2 * len(
        rows
    )


def test_empty_table(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []
