"""License notices in whole texts, found despite small spelling differences.

A notice of m characters that may hold k edits is cut into k + 1 pieces; by the
pigeonhole principle any match keeps one piece intact. Exact hits of the pieces
give places to look at, and there bounded-error matching of the ``regex``
library decides and reports the span and its edits. Texts are compared as
lower-cased words joined by single spaces, so line breaks and punctuation
between words do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.llm import words as W


@dataclass(frozen=True)
class Notice:
    """A phrase of lower-case words, its label and how many edits it may hold."""

    phrase: str
    label: str
    edits: int


# Common license notices; short ones must match exactly.
NOTICES = (
    Notice("cc by", "cc-by", 0),
    Notice("general public license", "gpl", 2),
    Notice("all rights reserved", "reserved", 2),
    Notice("apache license version 2 0", "apache-2.0", 2),
    Notice("mit license", "mit", 0),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("permission is hereby granted free of charge", "permissive", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
)
# Phrases whose exact occurrences are counted and located.
BASE_NOTICES = NOTICES[:3]

FOUND_SCHEMA = (
    "doc_id bigint, n_words bigint, notices array<struct<label:string,phrase:string,first_word:bigint,"
    "n_words:bigint,edits:int,text:string>>"
)
_SPACE, _BREAK = 32, 10


def pieces(notice: Notice) -> list[tuple[int, bytes]]:
    """The notice cut into edits + 1 pieces: (offset, bytes)."""
    body = notice.phrase.encode()
    cuts = np.linspace(0, len(body), notice.edits + 2).astype(int)
    return [(int(a), body[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def plain(block: W.Block, found: W.Words) -> tuple[bytes, np.ndarray]:
    """The block's words joined by spaces, each text between line breaks, and
    where each word starts in it."""
    lengths = found.ends - found.starts
    texts = np.arange(len(found.bounds))
    # Each word is followed by a space, and each text is preceded by a line break.
    total = np.append(0, np.cumsum(lengths + 1))
    starts = total[:-1] + np.repeat(texts[1:], np.diff(found.bounds))
    out = np.full(int(total[-1]) + len(texts), _SPACE, np.uint8)
    out[total[found.bounds] + texts] = _BREAK
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(starts, lengths) + step] = W.lower(block.raw[np.repeat(found.starts, lengths) + step])
    return out.tobytes(), starts


@lru_cache(maxsize=1 << 16)
def verify(phrase: str, edits: int, around: str) -> tuple[int, int, int] | None:
    """(start, end, edits) of the best match of a phrase in a short text."""
    best = _pattern(phrase, edits).search(around)
    return best and (best.start(), best.end(), sum(best.fuzzy_counts))


@lru_cache(maxsize=None)
def _pattern(phrase: str, edits: int):
    limit = f"{{e<={edits}}}" if edits else ""
    return regex.compile(rf"(?b)(?<![^ \n])(?:{regex.escape(phrase, literal_spaces=True)}){limit}(?![^ \n])")


def scan(text: bytes, notice: Notice) -> Iterator[tuple[int, int, int, str]]:
    """(start byte, end byte, edits, matched text) of every match of a notice.

    Exact matches are found first; every byte of a non-ASCII character belongs to a word,
    so the bytes beside a match tell whether it ends there.
    """
    slack = notice.edits + 1
    size = len(notice.phrase.encode())
    seen = set()
    for hit in re.finditer(re.escape(notice.phrase.encode()), text):
        if text[hit.start() - 1] in (_SPACE, _BREAK) and text[hit.end()] in (_SPACE, _BREAK):
            seen.add(hit.start())
            yield hit.start(), hit.end(), 0, notice.phrase
    if not notice.edits:
        return
    for offset, piece in pieces(notice):
        for hit in re.finditer(re.escape(piece), text):
            low = max(hit.start() - offset - slack, 0)
            high = min(low + size + 2 * slack, len(text))
            # Characters at the rim stay whole, since they decide whether a match ends a word.
            while 0x80 <= text[low] < 0xC0:
                low -= 1
            while high < len(text) and 0x80 <= text[high] < 0xC0:
                high += 1
            around = text[low:high].decode()
            match = verify(notice.phrase, notice.edits, around)
            if match:
                start = low + len(around[:match[0]].encode())
                found = around[match[0]:match[1]]
                if start not in seen and "\n" not in found:
                    seen.add(start)
                    yield start, start + len(found.encode()), match[2], found


def find_notices(documents: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Every notice in every document, exact and fuzzy, with its place in words.

    Null and empty texts have no words and no notices; repeated rows are
    scanned one by one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(1)):
                found = W.words(block)
                text, starts = plain(block, found)
                rows: list[list[dict]] = [[] for _ in range(block.last - block.first)]
                for notice in notices:
                    for start, end, edits, matched in scan(text, notice):
                        word = int(np.searchsorted(starts, start))
                        doc = int(np.searchsorted(found.bounds, word, "right")) - 1
                        rows[doc].append({
                            "label": notice.label, "phrase": notice.phrase, "first_word": word - int(found.bounds[doc]),
                            "n_words": matched.strip().count(" ") + 1, "edits": edits, "text": matched,
                        })
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[block.first:block.last], pa.array(np.diff(found.bounds), pa.int64()),
                    pa.array(rows, pa.list_(pa.struct([
                        ("label", pa.string()), ("phrase", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                        ("edits", pa.int32()), ("text", pa.string()),
                    ]))),
                ], names=["doc_id", "n_words", "notices"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(search, FOUND_SCHEMA)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with the places of the three phrases
    that are matched word for word.

    ``score`` is the share of characters that the closest notice got right, 0
    without any notice.
    """
    found = find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    phrases = [n.phrase for n in BASE_NOTICES]
    base = F.filter("notices", lambda x: (x["edits"] == 0) & x["phrase"].isin(phrases))
    names = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda x: x["label"]))), ",")
    closeness = F.transform("notices", lambda x: 1.0 - x["edits"] / F.length(x["phrase"]))
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min(F.transform("base", lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda x: x["first_word"])).alias("last_word"),
        names(F.col("base")).alias("base_labels"), names(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
    )
