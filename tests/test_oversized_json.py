"""Test jobs on JSON that exceeds Spark's parser limits. All payloads are synthetic."""

from tallywake.ingest.uploads import upload_ingest
from tallywake.plans.activity import properties
from tallywake.sources.tables import EVENTS, UPLOAD_LINES
from tests.support import add_file, assert_rows_equal, at, make_event

VALID_JSON_MEMBERS = [
    f'"z":{"9" * 5_000}',
    f'"z":{"[" * 2_000}{"]" * 2_000}',
    f'"{"z" * 60_000}":1',
]
MALFORMED_JSON_MEMBERS = [
    f'"z":0{"9" * 5_000}',
    f'"z":{"[" * 2_000}1,{"]" * 2_000}',
    f'"{"z" * 60_000}\\x":1',
]


def make_oversized_json_rows(fields):
    """Return (index, JSON string) pairs containing ``fields``: 0-2 are valid, 3-5 malformed."""
    return list(
        enumerate(
            f"{{{fields},{member}}}"
            for member in VALID_JSON_MEMBERS + MALFORMED_JSON_MEMBERS
        )
    )


def test_properties_are_extracted(on_activity):
    rows = [
        make_event(n, at(0), props=text)
        for n, text in make_oversized_json_rows('"load_ms":5')
    ]
    result_df = on_activity(properties.activity_props_extract, rows)
    expected = [(n, "ok", 5) if n < 3 else (n, "malformed", None) for n in range(6)]
    assert_rows_equal(result_df["event_id", "props_status", "load_ms"], expected)


def test_cart_totals_are_computed(on_activity):
    cart = '"cart":[{"sku":"a","qty":2,"price_cents":5}]'
    rows = [
        make_event(n, at(0), event_type="purchase", props=text)
        for n, text in make_oversized_json_rows(cart)
    ]
    assert_rows_equal(
        on_activity(properties.activity_cart_totals, rows), [("a", 3, 3, 6, 30)]
    )


def test_properties_are_aggregated(spark, tmp_path):
    add_file(
        tmp_path,
        EVENTS,
        [{"props": text} for _, text in make_oversized_json_rows('"k":5')],
    )
    assert_rows_equal(
        properties.event_props_summary(spark, tmp_path), [(None, 6, 3, 5, 5, 5.0)]
    )


def test_uploads_load_oversized_amount_as_null(spark, tmp_path):
    fields = f'"event_id":@,"ts":"2024-03-10T00:00:00Z","amount_cents":{"7" * 5_000}'
    lines = [
        (n, "file", at(0), text.replace("@", str(n)))
        for n, text in make_oversized_json_rows(fields)
    ]
    add_file(tmp_path, UPLOAD_LINES, lines)
    expected = [(n, "loaded" if n < 3 else "malformed", None) for n in range(6)]
    assert_rows_equal(
        upload_ingest(spark, tmp_path)["line_id", "status", "amount_cents"], expected
    )
