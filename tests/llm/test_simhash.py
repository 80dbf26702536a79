import random

import pytest

from starmart.llm.queries import simhash_dedup
from starmart.llm.simhash import SimHashConfig, drop_near_duplicates, link_fingerprints
from tests.helpers import collect_multiset, make_df, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_leading_columns_equal,
    write_data_dir,
    make_documents_df,
    random_text,
    read_rows,
)


def random_walks():
    """Generate fingerprint chains by flipping 1-4 bits per step, starting from varied popcounts."""
    rng, fingerprints = random.Random(0), set()
    for current in (0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))):
        for _ in range(40):
            fingerprints.add(current - 2**64 * (current >> 63))
            current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    return fingerprints


def test_fingerprints_and_components_match_brute_force(
    spark, larger_sample_dir, tmp_path
):
    rows = (
        read_rows(larger_sample_dir, "documents", "doc_id", "text")
        + EDGE_CASE_DOCUMENTS
    )
    result = simhash_dedup(
        spark, write_data_dir(tmp_path, documents=(rows, DOCUMENT_SCHEMA))
    )
    assert_leading_columns_equal(result, brute_force.near_duplicates(rows))


@pytest.mark.parametrize(
    "simhash",
    [
        SimHashConfig(),
        SimHashConfig(shard_size=20),
        SimHashConfig(radius=3, tile_size=4),
        SimHashConfig(radius=0),
    ],
    ids=["one shard", "many shards", "crowded tiles", "no radius"],
)
def test_tiled_comparison_finds_same_components_as_all_pairs(spark, simhash):
    fingerprints = random_walks()
    edges = link_fingerprints(
        make_df(spark, list(zip(fingerprints)), "fingerprint bigint"), simhash
    )
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for src, dst in edges.collect():
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    assert components == brute_force.connected_components(fingerprints, simhash.radius)


def test_keeps_one_row_per_duplicate_group_under_skew(spark, like_a_cluster):
    text = random_text("original", 5000)
    rows = [(n, random_text(n, 9) if n % 3 else "the same text") for n in range(1, 900)]
    rows += [
        (902, text),
        (901, f"{text} edited"),
        (901, f"{text} edited"),
        (None, text.upper()),
    ]
    rows += [(None, "no id"), (None, "no id"), (904, None), (903, " ")]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert "Exchange" not in get_executed_plan(deduplicated).partition("Join")[0]
    assert collect_multiset(deduplicated, "doc_id") == dict.fromkeys(
        [*(n for n in range(900) if n % 3), 3, 901, 903, None], 1
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
