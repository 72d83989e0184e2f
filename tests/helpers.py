"""Builders of small landed tables for tests. All values are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

FEED_COLUMNS = "run_id bigint, page int, fetched_at timestamp, status int, body string"
OFFER_COLUMNS = (
    "run_id bigint, page int, batch int, requested array<string>, fetched_at timestamp, "
    "status int, body string"
)
T0 = datetime(2026, 9, 1, 6, 0, 0)


def entry(offer_id, **fields):
    e = {
        "OfferId": offer_id, "Title": f"Feed title {offer_id}", "Condition": "New",
        "Url": f"https://shop.test/{offer_id}", "Categories": ["HOME/Bath"],
        "StartDate": "2026-09-01T00:00:00Z", "EndDate": "2026-09-03T00:00:00Z",
        "ListPrice": {"Minimum": 20.0, "Maximum": 20.0}, "SalePrice": {"Minimum": 10.0, "Maximum": 10.0},
        "IsSoldOut": False, "IsFeatured": False,
    }
    e.update(fields)
    return e


def page_body(entries, total_pages=1):
    return json.dumps({"Items": entries, "MarketingName": "Deals", "TotalPages": total_pages})


def variant(item_id, list_price=20.0, sale_price=10.0, attributes=None, photos=None):
    return {
        "Id": item_id, "Asin": "A" + item_id, "ListPrice": list_price, "SalePrice": sale_price,
        "Attributes": [{"Key": "Condition", "Value": "New"}] if attributes is None else attributes,
        "Photos": [{"Url": f"https://img.test/{item_id}-0.jpg"}] if photos is None else photos,
    }


def offer(offer_id, item_id, **fields):
    o = {
        "Id": offer_id, "FullTitle": f"Detail title {offer_id}", "BrandName": "Acme",
        "Url": f"https://shop.test/{offer_id}?ref=api", "Features": "", "Specs": "<p>spec</p>",
        "WriteUpBody": "<p>body & more</p>", "Items": [variant(item_id)],
        "ShippingMethods": [{"ExcludePOBox": False, "ExcludedStates": []}],
    }
    o.update(fields)
    return o


def feed_row(run_id, page, body, status=200, minutes=0):
    return (run_id, page, T0 + timedelta(minutes=minutes), status, body)


def offer_row(run_id, page, batch, offers_, requested=None, status=200, minutes=0, body=None):
    requested = requested if requested is not None else [o["Id"] for o in offers_]
    text = body if body is not None else json.dumps(offers_)
    return (run_id, page, batch, requested, T0 + timedelta(minutes=minutes), status, text)
