"""Column expressions applied to whole tables.

Most helpers are plain Spark SQL expressions and stay inside whole-stage
code generation. Two need Python and run as Arrow-batched pandas UDFs:
accent folding for label keys and strict JSON re-serialisation of features.
"""

from offerline.functions.text import (
    blank_to_null,
    first_attribute,
    html_escape,
    label_key,
    display_default,
)
from offerline.functions.times import normalize_timestamp, timestamp_text, ISO_DATE_PATTERN
from offerline.functions.prices import to_cents, to_whole_units, expected_price
from offerline.functions.features import feature_kind, render_features, features_json_render
from offerline.functions.display import format_money, format_date

__all__ = [
    "blank_to_null",
    "first_attribute",
    "html_escape",
    "label_key",
    "display_default",
    "normalize_timestamp",
    "timestamp_text",
    "ISO_DATE_PATTERN",
    "to_cents",
    "to_whole_units",
    "expected_price",
    "feature_kind",
    "render_features",
    "features_json_render",
    "format_money",
    "format_date",
]
