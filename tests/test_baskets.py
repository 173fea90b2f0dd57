import json

import pytest

from tallywake.plans.activity import baskets
from tests.support import assert_rows_equal, at, make_event


def make_purchase(event_id, *skus, event_type="Purchase "):
    props = json.dumps({"cart": [{"sku": sku} for sku in skus] + [7]})
    return make_event(event_id, at(0), event_type=event_type, props=props)


@pytest.mark.parametrize("tile", [2, 128])
def test_co_purchased_products_rank_by_basket_count_then_sku(
    on_activity, monkeypatch, tile
):
    monkeypatch.setattr(baskets, "TILE_PRODUCTS", tile)
    rows = [
        make_purchase(1, "a", "c", "B", "b", "a"),
        make_purchase(2, "c", "a"),
        make_purchase(3, "a", "c"),
    ]
    rows += [
        make_purchase(4, "a"),
        make_purchase(5, 1, None),
        make_purchase(6, "a", "b", event_type="view"),
    ]
    result_df = on_activity(baskets.products_bought_together, rows * 2, partners=2)
    assert_rows_equal(
        result_df.filter("sku in ('a', 'b')"),
        [
            ("a", 1, "c", 3, 0.75, 1.0),
            ("a", 2, "B", 1, 0.25, 1.0),
            ("b", 1, "B", 1, 1.0, 4.0),
            ("b", 2, "a", 1, 1.0, 1.0),
        ],
    )
