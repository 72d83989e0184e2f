"""Text dumps of the relational database: declared tables, lines and typed values.

A dump holds one file or folder for each table, ``<table>.tsv``, with one row a line. Values
stand in declared order between tabs, ``\\N`` is NULL, and a backslash escapes tabs, line
breaks and backslashes inside values. A line is therefore always a whole row, and Spark can
read one large file in many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Declared:
    """The declared type of a column, its longest text and the only values it may take."""

    type: str
    length: int | None = None
    domain: tuple[str, ...] = ()


ID = NUMBER = Declared("bigint")
TIME = Declared("timestamp")
TEXT = Declared("string")
WHOLE_PRICE, PRICE = Declared("decimal(10,0)"), Declared("decimal(10,2)")


def upto(length: int) -> Declared:
    return Declared("string", length)


def one_of(*values: str) -> Declared:
    return Declared("string", domain=values)


# Every declared table with its columns in order.
DECLARED_TABLES: dict[str, dict[str, Declared]] = {
    "items": {
        "id": ID, "timestamp_inserted": TIME, "source_item_id": upto(50), "title": upto(300), "description": TEXT,
        "condition": upto(50), "image_url": TEXT, "source_url": upto(500), "source_start_date": TIME,
        "source_end_date": TIME, "asin": upto(50), "color": upto(50), "features": TEXT, "specs": TEXT,
    },
    "deals": {
        "id": ID, "timestamp_inserted": TIME, "status": one_of("upcoming", "live", "sold out", "expired", "invalid"),
        "timestamp_expires": TIME, "price_expected": WHOLE_PRICE, "price_discounted": WHOLE_PRICE,
        "source_offer_id": upto(36), "id_items": ID, "list_price": PRICE, "sale_price": PRICE,
    },
    "brands": {
        "id": ID, "timestamp_inserted": TIME, "label": upto(300), "website": upto(300),
        "relationship": one_of("standard", "sponsor", "preferred", "popular"),
    },
    "categories": {"id": ID, "timestamp_inserted": TIME, "id_parent_category": ID, "label": upto(300)},
    "deal_categories": {"id": ID, "timestamp_inserted": TIME, "id_deals": ID, "id_categories": ID},
    "item_brands": {"id": ID, "timestamp_inserted": TIME, "id_items": ID, "id_brands": ID},
    "deal_brands": {"id": ID, "timestamp_inserted": TIME, "id_deals": ID, "id_brands": ID},
    "features": {"id": ID, "label": upto(300), "value": TEXT, "additional_info": TEXT},
    "item_features": {"id": ID, "timestamp_inserted": TIME, "id_items": ID, "id_features": ID, "sequence": NUMBER},
    "steps": {
        "id": ID, "timestamp_inserted": TIME, "id_deals": ID, "type": one_of("coupon", "configuration", "action"),
        "description": TEXT, "optional": NUMBER,
    },
    "deal_steps": {"id": ID, "timestamp_inserted": TIME, "id_deals": ID, "id_steps": ID, "sequence": NUMBER},
    "users": {
        "id": ID, "timestamp_inserted": TIME, "status": one_of("registered", "activated", "pro", "dealmaster", "partner"),
        "email": upto(300), "username": upto(300), "first_name": upto(300), "last_name": upto(300),
        "reputation": one_of("brand new", "active", "inactive", "dealmaker", "troublemaker", "helpful in comments"),
    },
    "user_deals": {"id": ID, "timestamp_inserted": TIME, "id_users": ID, "id_deals": ID, "type": one_of("posted", "saved", "shared")},
    "forum_posts": {"id": ID, "timestamp_inserted": TIME, "id_users": ID, "id_deals": ID, "title": upto(300), "body": TEXT},
    "comments": {
        "id": ID, "timestamp_inserted": TIME, "status": one_of("live", "reported", "restored", "removed"),
        "type": one_of("comment", "question", "answer"), "id_deals": ID, "id_forum_posts": ID, "id_users": ID,
        "id_parent_comment": ID, "number_of_likes": NUMBER, "number_of_dislikes": NUMBER, "number_of_shares": NUMBER,
    },
    "comment_reports": {"id": ID, "timestamp_inserted": TIME, "id_users": ID, "id_comments": ID, "description": TEXT},
    "notifications": {
        "id": ID, "timestamp_inserted": TIME, "id_users": ID, "status": one_of("seen", "unseen"),
        "type": one_of("deal recommendation", "upcoming expiration", "comment reply", "deal update"),
        "id_deals": ID, "id_comments": ID, "id_forum_posts": ID,
    },
}

# What stands after a backslash for characters that a line cannot hold as they are.
ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\0", "b": "\b", "Z": "\x1a"}
# The text of a whole value of each type.
FORMS = {
    "bigint": r"[+-]?[0-9]+",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?",
    "decimal(10,0)": r"[+-]?[0-9]+([.]0*)?",
    "decimal(10,2)": r"[+-]?[0-9]+([.][0-9]{0,2}0*)?",
}
NO_DATE = r"\A0000-00-00 00:00:00([.]0+)?\z"


def dumped_lines(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The lines of every declared table that the dump in ``folder`` has."""
    found = {}
    for name in DECLARED_TABLES:
        try:
            found[name] = spark.read.text(f"{folder.rstrip('/')}/{name}.tsv", lineSep="\n")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return found


def unescaped(field: Column) -> Column:
    """The text or NULL that a dumped field stands for."""
    def plain(piece: Column) -> Column:
        for letter, character in ESCAPES.items():
            piece = F.replace(piece, F.lit("\\" + letter), F.lit(character))
        return F.replace(piece, F.lit("\\"), F.lit(""))

    # Between two escaped backslashes, every backslash starts an escape.
    whole = F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\")
    return F.when(field != "\\N", F.when(F.contains(field, F.lit("\\")), whole).otherwise(field))


def typed(text: Column, declared: Declared) -> Column:
    """The value of a text, NULL if it is none of the declared type."""
    if declared.type == "string":
        return text
    return F.when(text.rlike(rf"\A{FORMS[declared.type]}\z"), text.try_cast(declared.type))


def misfit(text: Column, value: Column, declared: Declared) -> Column:
    """Whether a dumped text breaks its declaration; NULL never does."""
    broken = value.isNull()
    if declared.type == "timestamp":
        broken = broken & ~text.rlike(NO_DATE)
    if declared.length:
        broken = broken | (F.char_length(text) > declared.length)
    if declared.domain:
        broken = broken | ~text.isin(*declared.domain)
    return text.isNotNull() & broken


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """The typed columns of a dumped table, ``violations`` and the dumped ``line``.

    ``violations`` names the columns whose values do not fit, in ascending order. A line with
    another number of values than the table has columns fits in none of them.
    """
    columns = DECLARED_TABLES[table]
    # Texts are a column of their own first, so that no value is unescaped twice.
    split = lines.select(F.col("value").alias("line"), F.split("value", "\t", -1).alias("fields"))
    texts = split.select("line", (F.size("fields") == len(columns)).alias("whole"), *[
        unescaped(F.get("fields", F.lit(i))).alias(name) for i, name in enumerate(columns)
    ])
    values = {name: typed(F.col(name), declared) for name, declared in columns.items()}
    broken = F.array_compact(F.array(*[
        F.when(~F.col("whole") | misfit(F.col(name), values[name], columns[name]), F.lit(name)) for name in sorted(columns)
    ]))
    return texts.select(*[value.alias(name) for name, value in values.items()], broken.alias("violations"), "line")
