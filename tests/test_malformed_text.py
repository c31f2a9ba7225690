"""Malformed JSON and numbers in the event log and in requests, all made up for these tests."""

from hearth.plans import noslots
from hearth.plans.product import page_loads
from hearth.streaming.events import typed_events
from tests.fixtures import catalog, ts

AT = ts("2025-03-05T10:00:00")


def test_only_numbers_in_digits_convert(spark):
    texts = {"12": 12.0, " 1.5e3 ": 1500.0, "12d": None, "0x1p3": None, "NaN": None, "Infinity": None, "1 2": None, ".5": 0.5, "": None}
    rows = [(text, "performance", AT, AT, "u", f'{{"value": "{text}"}}') for text in texts]
    cat = catalog(spark, product_event=rows)
    assert {r.uuid: r.value for r in typed_events(spark, cat).collect()} == texts
    assert sorted(r.v for r in page_loads(cat).collect()) == [0.5, 12.0, 1500.0]


def test_only_whole_json_is_read(spark):
    texts = {'{"scope": "a"}': "a", "{'scope': 'a'}": None, '{"scope": "a"} x': None, '{"scope": "a"}}': None, '{"scope": "a"}, {}': None, "5": None, "": None}
    rows = [(text, "view", AT, AT, "u", text) for text in texts]
    assert {r.uuid: r.scope for r in typed_events(spark, catalog(spark, product_event=rows)).collect()} == texts
    requests = ['[{"frequency": "once"}, {"frequency": "every-day"}]', '{"frequency": "once"}', '[{"frequency": "once"}] x', "[{'frequency': 'once'}]", "[]", None]
    cat = catalog(spark, noslot_event=[(n, 1, AT, 1.0, text) for n, text in enumerate(requests)])
    found = sorted((r.id, r.item or 0, r.frequency) for r in noslots.noslot_request_items(spark, cat).collect())
    assert found == [(0, 1, "once"), (0, 2, "every-day"), (1, 1, "once"), (2, 0, None), (3, 0, None), (4, 0, None), (5, 0, None)]
