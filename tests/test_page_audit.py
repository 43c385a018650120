"""Completeness of service requests."""

from __future__ import annotations

import datetime as dt

from limnos.sources.service_pages import audit_requests


def test_landed_against_announced_pages(spark):
    body = lambda count, rows: f'{{"count": {count}, "data": [{", ".join(["{}"] * rows)}]}}'
    pages = [  # request, page, body, hour of landing; pages hold two rows
        ("whole", 1, body(3, 2), 1), ("whole", 2, body(3, 1), 1), ("whole", 2, "Error 500", 2),
        ("short", 1, body(5, 2), 1), ("short", 3, body(5, 2), 1), ("short", 3, body(5, 1), 3), ("short", 4, body(5, 1), 1),
        ("empty", 1, body(0, 0), 1), ("error", 1, "Error 500", 1), ("late start", 2, body(3, 1), 1), ("late start", 1, '{"count": 3}', 1),
        ("odd", 1, '{"count": 1, "data": {}}', 1), ("odd", 2, "[1]", 1), ("shrunk", 1, body(2, 1), 1)]
    rows = [(k, "works", request, page, 2, dt.datetime(2024, 1, 1, hour), text) for k, (request, page, text, hour) in enumerate(pages)]
    schema = "page_id long, service string, request string, page int, size int, fetched_at timestamp, body string"
    found = {row["request"]: tuple(row)[2:] for row in audit_requests(spark.createDataFrame(rows + rows[:1], schema)).collect()}
    assert found == {
        "whole": (3, 2, 2, 3, [], True), "short": (5, 3, 2, 3, [2], False), "empty": (0, 1, 1, 0, [], True),
        "error": (None, None, 0, 0, [1], False), "late start": (None, None, 1, 1, [1], False), "odd": (None, None, 0, 0, [1], False),
        "shrunk": (2, 1, 1, 1, [], False)}
