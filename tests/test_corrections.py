"""Tests for corrections, pending corrections and delivery rollback."""

import pytest

from starmart.model import DEALER, DELIVERY_SCHEMA
from starmart.plans.corrections import apply_corrections, retry_corrections
from starmart.plans.gold import refresh_dimension, refresh_star
from starmart.plans.rollback import merge_revocably, withdraw_delivery
from tests.helpers import (
    collect_multiset,
    get_file_mtimes,
    make_df,
    import_small_star,
    simulate_restart,
    make_sale,
    stopped_at,
)


@pytest.fixture
def star(warehouse):
    import_small_star(warehouse.star, [("D1", "Acme", 1)], [1, 1, None])
    return warehouse.star


def delivery(star, *sales):
    return make_df(star.spark, sales, DELIVERY_SCHEMA)


def collect_facts(star):
    return collect_multiset(star.read_joined(), DEALER.id, "revenue", "batch_no")


def collect_pending_corrections(star):
    return collect_multiset(
        star.spark.table(f"{star.schema}.unapplied_corrections"), DEALER.id
    )


def test_reapplying_old_delivery_preserves_applied_and_pending_corrections(star):
    first_batch = [
        make_sale(batch_no=1, revenue=1),
        make_sale(batch_no=1, dealer_id="unknown"),
    ]
    second_batch = [make_sale(batch_no=2, revenue=None)] * 2
    for sales in (first_batch + second_batch, second_batch, first_batch):
        apply_corrections(star, delivery(star, *sales))
        assert collect_multiset(star.facts.read(), "revenue", "batch_no") == {
            (None, 2): 2,
            (100, None): 1,
        }
        assert collect_pending_corrections(star) == {"unknown": 1}


def test_replay_preserves_corrections(spark, star):
    apply_corrections(star, delivery(star, make_sale(batch_no=1, revenue=7)))
    refresh_star(
        star, make_df(spark, [make_sale(), make_sale(dealer_id=None, revenue=5)])
    )
    assert collect_facts(star) == {("D1", 7, 1): 1, (None, 5, None): 1}


def test_correction_stays_pending_until_member_exists_and_merge_succeeds(
    spark, warehouse, star
):
    early_sale = make_sale(batch_no=1, dealer_id="D2")
    null_dealer_sale = make_sale(batch_no=2, dealer_id=None)
    apply_corrections(star, delivery(star, early_sale, early_sale, null_dealer_sale))
    refresh_dimension(star, DEALER, make_df(spark, [early_sale]))
    with stopped_at(star.facts, "commit"):
        retry_corrections(star)
    assert collect_pending_corrections(star) == {"D2": 2, None: 1}

    star = simulate_restart(warehouse).star
    retry_corrections(star)
    assert (collect_facts(star)["D2", 100, 1], collect_pending_corrections(star)) == (
        2,
        {None: 1},
    )
    mtimes_after_retry = get_file_mtimes(star.folder)
    retry_corrections(star)
    assert get_file_mtimes(star.folder) == mtimes_after_retry


def test_withdrawing_delivery_rolls_back_its_fact_changes(warehouse, star):
    for batch_no, dealers in enumerate(
        (["earlier"], ["D1", "earlier", "later", "own"], ["later"])
    ):
        sales = [
            make_sale(batch_no=batch_no, dealer_id=dealer_id, revenue=batch_no)
            for dealer_id in dealers
        ]
        merge_revocably(star, delivery(star, *sales))
    merged_facts, dealers = collect_facts(star), collect_multiset(
        star.dimensions[DEALER].read()
    )
    with stopped_at(star.facts, "commit"):
        withdraw_delivery(star, 1)
    assert collect_facts(star) == merged_facts
    with stopped_at(star.fact_history, "commit"):
        withdraw_delivery(star, 1)

    star = simulate_restart(warehouse).star
    withdraw_delivery(star, 1)
    baseline_facts = {("D1", 100, None): 2, (None, 100, None): 1, ("earlier", 0, 0): 1}
    assert collect_facts(star) == baseline_facts | {("later", 2, 2): 1}
    assert collect_multiset(star.dimensions[DEALER].read()) == dealers

    mtimes_after_rollback = get_file_mtimes(star.folder)
    for batch_no in (1, 99):
        withdraw_delivery(star, batch_no)
    assert get_file_mtimes(star.folder) == mtimes_after_rollback
    withdraw_delivery(star, 2)
    assert collect_facts(star) == baseline_facts
