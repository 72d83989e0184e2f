"""Classification and display of free-form feature text.

Feature text may be JSON, HTML or plain text. JSON is recognised only when
the whole text is exactly one JSON value (scalars included, surrounding
white space allowed, repeated keys allowed; ``NaN``, trailing commas and
trailing text rejected). Spark's own JSON readers accept trailing text, so
the check and the re-serialisation run in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json
import math
import re
import sys
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


# Executors run this module's UDFs without having the package installed:
# the functions travel by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name: str):
    raise ValueError(f"not a JSON value: {name}")


def parse_strict_json(text: str, **numbers):
    """Parse ``text`` as exactly one RFC 8259 JSON value, or raise ValueError.

    A repeated key keeps its last value at its first position.
    """
    return json.loads(text, parse_constant=_reject_constant, **numbers)


def read_json(text: str, exact: bool = False) -> tuple[object, Callable[[str], str]]:
    """The value of a JSON text, and a function that completes texts made from it.

    Numbers that Python cannot hold, or with ``exact`` all with a fraction or exponent, are
    marks in the value; the function puts their source text back. It also escapes surrogates,
    which no text can hold. Raises ValueError or RecursionError if the text is no JSON value.
    """
    mark, kept = uuid.uuid4().hex, []

    def keep(number: str) -> str:
        kept.append(number)
        return f"{mark}{len(kept) - 1}"

    def whole(number: str):
        return int(number) if len(number) < 4000 else keep(number)

    def real(number: str):
        return keep(number) if exact or math.isinf(float(number)) else float(number)

    value = parse_strict_json(text, parse_int=whole, parse_float=real)

    def complete(made: str) -> str:
        if kept:
            made = re.sub(f'"?{mark}(\\d+)"?', lambda m: kept[int(m[1])], made)
        return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", made)

    return value, complete


def render_json_text(text: str) -> str | None:
    """Indented form of a JSON text, or None when it is not one JSON value."""
    try:
        value, complete = read_json(text)
    except (ValueError, RecursionError):
        return None
    return complete(json.dumps(value, indent=2, ensure_ascii=False))


@pandas_udf(T.StringType())
def features_json_render(texts: pd.Series) -> pd.Series:
    """Indented JSON of each text that is one JSON value, else NULL."""
    return texts.map(render_json_text, na_action="ignore")


def feature_kind(features: Column | str, rendered_json: Column | None = None) -> Column:
    """``empty``, ``json`` or ``other``."""
    text = F.col(features) if isinstance(features, str) else features
    pretty = features_json_render(text) if rendered_json is None else rendered_json
    return (
        F.when(text.isNull() | (text == ""), F.lit("empty"))
        .when(pretty.isNotNull(), F.lit("json"))
        .otherwise(F.lit("other"))
    )


def render_features(features: Column | str, rendered_json: Column | None = None) -> Column:
    """``N/A`` when empty, indented JSON inside ``<pre>``, else the text as is."""
    text = F.col(features) if isinstance(features, str) else features
    pretty = features_json_render(text) if rendered_json is None else rendered_json
    return (
        F.when(text.isNull() | (text == ""), F.lit("N/A"))
        .when(pretty.isNotNull(), F.concat(F.lit("<pre>"), pretty, F.lit("</pre>")))
        .otherwise(text)
    )
