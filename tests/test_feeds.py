"""SIEM pages and endpoint lines with blocks of unexpected types."""

from __future__ import annotations

import json

from alertflow.operators import feeds


def test_feed_blocks_of_another_type_take_nothing_else_along(spark):
    # Made-up pages and lines with blocks that are text or lists.
    items = [
        {"id": "a", "rule": {"level": 9, "mitre": {"id": ["T1"]}}, "agent": {"name": "n"}, "data": {"srcip": "1.2.3.4"}},
        {"id": "b", "rule": {"level": "7"}, "agent": ["n"], "data": "text"},
        {"id": "c", "rule": "text", "agent": {"name": ["n"]}, "data": {"srcip": "1.2.3.5"}},
        "text",
    ]
    body = json.dumps({"data": {"affected_items": items, "total_affected_items": "4"}, "error": "none"})
    pages = spark.createDataFrame([(1, None, body)], "page_id long, fetched_at timestamp, body string")
    got = [tuple(r) for r in feeds.scan_siem_pages(pages).orderBy("item_pos")
           .select("item_id", "rule_level", "mitre", "agent_name", "srcip").collect()]
    assert got == [("a", 9, '{"id":["T1"]}', "n", "1.2.3.4"), ("b", 7, None, None, None), ("c", None, None, '["n"]', "1.2.3.5"), (None,) * 5]
    assert feeds.siem_page_failures(pages).count() == 0
    lines = [(i, json.dumps({"EventID": 1, "Computer": "pc", "EventData": data})) for i, data in enumerate([{"User": "u"}, "text", ["u"]])]
    events = feeds.flatten_endpoint(spark.createDataFrame(lines, "line_id long, line string"), "2025-07-01 00:00:00")
    assert [tuple(r) for r in events.orderBy("line_id").select("computer_name", "user").collect()] == [("pc", "u"), ("pc", "unknown"), ("pc", "unknown")]


def test_only_whole_json_values_count(spark):
    # Made-up damaged pages and lines: text after the value, two values, other types, very large ids.
    page = json.dumps({"data": {"affected_items": [{"id": "a"}]}})
    bodies = [page, page + " trailing", page + page, page + "],[" + page, page[:-1], "", "[1]", '{"data":"text"}', page.replace('"', "'"), f"\n{page} "]
    pages = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "page_id long, fetched_at timestamp, body string")
    assert sorted(r.page_id for r in feeds.scan_siem_pages(pages).collect()) == [0, 9]
    assert sorted(r.page_id for r in feeds.siem_page_failures(pages).collect()) == [1, 2, 3, 4, 5, 8]
    lines = ['{"EventID":1}{"EventID":2}', '{"EventID":12345678901}', '{"EventID":22}', '{"EventID":1} x', '[{"EventID":1}]', '{"EventID":"x"}', " "]
    table = spark.createDataFrame([(i, "c", None, x) for i, x in enumerate(lines)], "line_id long, collector string, received_at timestamp, line string")
    events = {r.line_id: r.event_type for r in feeds.flatten_endpoint(table, "2025-07-01 00:00:00").collect()}
    assert events == {1: "Sysmon Event 12345678901", 2: "DNS Query"}
    reasons = {r.line_id: r.reason for r in feeds.unreadable_endpoint_lines(table).collect()}
    assert reasons == {0: "not a JSON object", 3: "not a JSON object", 4: "not a JSON object", 5: "no EventID", 6: "blank line"}
