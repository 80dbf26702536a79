"""Compare the distributed algorithms with brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from starmart.operators import components
from starmart.operators.bags import find_duplicate_multisets
from starmart.operators.frequent import find_frequent_values
from starmart.operators.quantiles import exact_median
from starmart.operators.spelling import find_one_edit_pairs
from tests.helpers import collect_multiset, make_df


def brute_force_components(edges):
    component_by_node = defaultdict(set)
    for a, b in edges:
        if a != b:
            merged = component_by_node[a] | component_by_node[b] | {a, b}
            component_by_node.update(dict.fromkeys(merged, merged))
    return {(node, min(component)): 1 for node, component in component_by_node.items()}


def test_connected_components_of_sparse_graph_with_hub(spark):
    rng = random.Random(3)
    edges = [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(150)]
    edges += [("hub", f"leaf{n}") for n in range(100)] + [("", "0"), ("alone", "alone")]
    result = components.connected_components(
        make_df(spark, edges, "a string, b string")
    )
    assert collect_multiset(result) == brute_force_components(edges)


def test_long_chain_converges_in_few_iterations(spark, caplog):
    edges = list(pairwise(f"{n:04d}" for n in range(2000)))
    with caplog.at_level("DEBUG", components.__name__):
        result = components.connected_components(
            make_df(spark, edges, "a string, b string")
        )
    assert collect_multiset(result, "component") == {"0000": 2000}
    assert (
        0
        < len(
            [record for record in caplog.records if record.name == components.__name__]
        )
        <= 11
    )


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def test_finds_one_edit_pairs_at_any_position_in_short_and_long_strings(spark):
    rng = random.Random(4)
    alphabet = "ab é\U0001f697"
    texts = {"".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(150)} | {
        ""
    }
    for length in (63, 64, 65, 128, 200):
        base = "".join(rng.choices(alphabet, k=length))
        texts |= {base, "a" * length}
        for pos in (0, 62, 63, 64, 65, 127, 128, length - 1, length):
            head, tail = base[:pos], base[pos:]
            texts |= {head + tail[1:], head + "Z" + tail, head + "Z" + tail[1:]}
    expected = {
        pair: 1 for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    }
    df = make_df(spark, [(text,) for text in [None, *texts]], "name string")
    assert collect_multiset(find_one_edit_pairs(df, "name")) == expected


def test_exact_median(spark, like_a_cluster):
    rng = random.Random(5)
    groups = {
        "single": [4.0],
        "far apart": [-3.0, 1e12],
        "one bucket": [1000 + rng.random() for _ in range(400)],
        "copies": [7.0] * 300 + [1.0, 9.0, 9.0],
        None: [rng.lognormvariate(10, 2) for _ in range(201)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [None, *values]]
    medians = exact_median(
        make_df(spark, rows, "key string, value double"), ["key"], "value", "m"
    )
    assert collect_multiset(medians) == {
        (key, statistics.median(values)): 1 for key, values in groups.items()
    }


def test_frequent_values_are_counted_exactly(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice([None, "", "a", str(n)]), str(n % 9000 // 3)) for n in range(20_000)
    ]
    expected = {
        (column, value, count, len(rows)): 1
        for column, values in zip(("x", "y"), zip(*rows))
        for value, count in Counter(values).items()
        if count >= 9
    }
    result = find_frequent_values(
        make_df(spark, rows, "x string, y string"), ["x", "y"], 8.5 / len(rows)
    )
    assert collect_multiset(result) == expected


@pytest.mark.parametrize(
    "item_hash", [xxhash64, F.length], ids=["good hash", "colliding hash"]
)
def test_duplicate_multisets_require_same_items_and_counts(spark, item_hash):
    multisets = {"1": "aab", "2": "abb", "3": "baa", "4": "bab", "5": "ab", "6": "abc"}
    rows = [(key, item) for key, items in multisets.items() for item in items]
    items_df = make_df(spark, rows, "bag string, item string")
    result = find_duplicate_multisets(items_df, "bag", "item", item_hash)
    canonical_keys = {"1": "1", "2": "2", "3": "1", "4": "2", "5": "5", "6": "6"}
    assert collect_multiset(result) == {
        (key, len(multisets[key]), canonical): 1
        for key, canonical in canonical_keys.items()
    }
