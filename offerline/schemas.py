"""Declared schemas for landed JSON bodies and for the relational store.

JSON field names are matched exactly (case included). Prices are read as
``decimal(18,6)`` so that the exact decimal text of the feed is kept and
rounding happens once, where a column is stored.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)

PRICE_RANGE = T.StructType([
    T.StructField("Minimum", PRICE),
    T.StructField("Maximum", PRICE),
])

FEED_ENTRY = T.StructType([
    T.StructField("OfferId", T.StringType()),
    T.StructField("Title", T.StringType()),
    T.StructField("Subtitle", T.StringType()),
    T.StructField("Condition", T.StringType()),
    T.StructField("Url", T.StringType()),
    T.StructField("ForumUrl", T.StringType()),
    T.StructField("Photo", T.StringType()),
    T.StructField("Categories", T.ArrayType(T.StringType())),
    T.StructField("StartDate", T.StringType()),
    T.StructField("EndDate", T.StringType()),
    T.StructField("ListPrice", PRICE_RANGE),
    T.StructField("SalePrice", PRICE_RANGE),
    T.StructField("IsSoldOut", T.BooleanType()),
    T.StructField("IsFeatured", T.BooleanType()),
    T.StructField("IsFulfilledByPartner", T.BooleanType()),
    T.StructField("IsFlashEvent", T.BooleanType()),
    T.StructField("IsAvailableOnMobileAppOnly", T.BooleanType()),
])

# One feed page body. ``_corrupt`` receives the text of a body that is not a
# JSON object matching the declared types.
FEED_PAGE = T.StructType([
    T.StructField("Items", T.ArrayType(FEED_ENTRY)),
    T.StructField("MarketingName", T.StringType()),
    T.StructField("TotalPages", T.IntegerType()),
    T.StructField("_corrupt", T.StringType()),
])

PHOTO = T.StructType([
    T.StructField("Url", T.StringType()),
    T.StructField("Caption", T.StringType()),
    T.StructField("Tags", T.ArrayType(T.StringType())),
    T.StructField("Height", T.IntegerType()),
    T.StructField("Width", T.IntegerType()),
])

ATTRIBUTE = T.StructType([
    T.StructField("Key", T.StringType()),
    T.StructField("Value", T.StringType()),
])

VARIANT = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("Asin", T.StringType()),
    T.StructField("Win", T.StringType()),
    T.StructField("Title", T.StringType()),
    T.StructField("ListPrice", PRICE),
    T.StructField("SalePrice", PRICE),
    T.StructField("Attributes", T.ArrayType(ATTRIBUTE)),
    T.StructField("Photos", T.ArrayType(PHOTO)),
])

SHIPPING_METHOD = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("ExcludePOBox", T.BooleanType()),
    T.StructField("ExcludedStates", T.ArrayType(T.StringType())),
    T.StructField("ExcludedPostalCodes", T.ArrayType(T.StringType())),
])

OFFER = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("EventId", T.StringType()),
    T.StructField("Win", T.StringType()),
    T.StructField("Slug", T.StringType()),
    T.StructField("Url", T.StringType()),
    T.StructField("Title", T.StringType()),
    T.StructField("FullTitle", T.StringType()),
    T.StructField("Subtitle", T.StringType()),
    T.StructField("Teaser", T.StringType()),
    T.StructField("Snippet", T.StringType()),
    T.StructField("Features", T.StringType()),
    T.StructField("Specs", T.StringType()),
    T.StructField("WriteUpIntro", T.StringType()),
    T.StructField("WriteUpBody", T.StringType()),
    # Some offers spell the body field this way; it is used when the
    # usual spelling is missing.
    T.StructField("WriteupBody", T.StringType()),
    T.StructField("ExtendedWarranty", T.StringType()),
    T.StructField("SoldOutOn", T.StringType()),
    T.StructField("PurchaseLimit", T.IntegerType()),
    T.StructField("QuantityLimit", T.IntegerType()),
    T.StructField("PercentageRemainingBlurred", T.IntegerType()),
    T.StructField("Photos", T.ArrayType(PHOTO)),
    T.StructField("ShippingMethods", T.ArrayType(SHIPPING_METHOD)),
    T.StructField("BrandName", T.StringType()),
    T.StructField("Items", T.ArrayType(VARIANT)),
    T.StructField("OfferId", T.StringType()),
    T.StructField("StartDate", T.StringType()),
    T.StructField("EndDate", T.StringType()),
    T.StructField("IsSoldOut", T.BooleanType()),
    T.StructField("Categories", T.ArrayType(T.StringType())),
])

# A detail response body is a JSON array of offers.
OFFER_ARRAY = T.ArrayType(OFFER)

# The fields jobs read. Parsing with this narrower schema skips the rest of
# each offer (marketing text, limits, offer-level photos) while tokenising.
_READ_OFFER_FIELDS = {
    "Id", "OfferId", "FullTitle", "BrandName", "Url", "Features", "Specs", "WriteUpBody",
    "WriteupBody", "StartDate", "EndDate", "IsSoldOut", "Categories", "Items", "ShippingMethods",
}
_READ_VARIANT = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("Asin", T.StringType()),
    T.StructField("ListPrice", PRICE),
    T.StructField("SalePrice", PRICE),
    T.StructField("Attributes", T.ArrayType(ATTRIBUTE)),
    T.StructField("Photos", T.ArrayType(T.StructType([T.StructField("Url", T.StringType())]))),
])
_READ_SHIPPING = T.StructType([
    T.StructField("ExcludePOBox", T.BooleanType()),
    T.StructField("ExcludedStates", T.ArrayType(T.StringType())),
])
OFFER_READ = T.StructType([
    T.StructField(
        f.name,
        T.ArrayType(_READ_VARIANT) if f.name == "Items"
        else T.ArrayType(_READ_SHIPPING) if f.name == "ShippingMethods"
        else f.dataType,
    )
    for f in OFFER.fields
    if f.name in _READ_OFFER_FIELDS
])
OFFER_READ_ARRAY = T.ArrayType(OFFER_READ)

# Field names are resolved without regard to case, so after parsing the two
# spellings of the body field are told apart by renaming the second one.
OFFER_RESOLVED = T.StructType([
    T.StructField("WriteupBodyAlt" if f.name == "WriteupBody" else f.name, f.dataType)
    for f in OFFER_READ.fields
])
OFFER_RESOLVED_ARRAY = T.ArrayType(OFFER_RESOLVED)

# Declared limits of the store, checked before writing. Lengths are in
# characters; ``None`` means the column is not checked.
ITEM_LENGTH_LIMITS = {
    "source_item_id": 50,
    "condition": 50,
    "asin": 50,
    "color": 50,
    "title": 300,
    "source_url": 500,
}
DEAL_LENGTH_LIMITS = {"source_offer_id": 36}
# The deal status domain of the store.
DEAL_STATUSES = ["upcoming", "live", "sold out", "expired", "invalid"]

# Store tables written by ingest, with the stored table they extend.
STORE_TABLES = {
    "items": "stored_items",
    "deals": "stored_deals",
    "brands": "stored_brands",
    "categories": "stored_categories",
    "deal_categories": "stored_deal_categories",
    "item_brands": "stored_item_brands",
}
