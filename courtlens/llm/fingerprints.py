"""Locality-sensitive document digests from byte triplets.

Every triplet of bytes is hashed into one of ``BUCKETS`` counters. The digest
holds, for each counter, the quartile of the counters it falls into (two bits),
and the text's length on a logarithmic scale. Small edits move few counters
across a quartile, so similar texts have similar digests.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.plans.store import cut_lineage

ship_with_tasks(__name__)

BUCKETS = 128
# Score of one length step, an eighth of a doubling, in quartile steps.
LENGTH_WEIGHT = 1


def fingerprint(text: str | None) -> str:
    """Hex digest of a text: one length byte and two bits for each bucket.

    Null counts as empty. Texts of fewer than three bytes have no triplet and
    differ by their length alone.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(0, len(data) - 2), 1 << 16):
        part = data[start : start + (1 << 16) + 2].astype(np.uint32)
        triplets = part[:-2] | (part[1:-1] << np.uint32(8)) | (part[2:] << np.uint32(16))
        buckets = (triplets * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        counts += np.bincount(buckets, minlength=BUCKETS)
    ordered = np.sort(counts)
    quartiles = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(quartiles, counts, side="left").astype(np.uint8)
    packed = codes[0::4] | (codes[1::4] << 2) | (codes[2::4] << 4) | (codes[3::4] << 6)
    length = min(255, round(8 * math.log2(1 + len(data))))
    return bytes([length]).hex() + packed.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """1 for equal digests, falling to 0 as bucket quartiles and lengths drift apart."""
    x, y = np.frombuffer(bytes.fromhex(a), np.uint8), np.frombuffer(bytes.fromhex(b), np.uint8)
    steps = sum(np.abs(((x[1:] >> s) & 3).astype(int) - ((y[1:] >> s) & 3)).sum() for s in (0, 2, 4, 6))
    score = int(steps) + LENGTH_WEIGHT * abs(int(x[0]) - int(y[0]))
    # Two independent quartile codes differ by 1.25 on average.
    return max(0.0, 1.0 - score / (1.25 * BUCKETS))


def edit_tail(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _compare(doc: object, text: str, own: str, next_text: str, following: str) -> tuple:
    edited = edit_tail(text, next_text)
    changed = fingerprint(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc, len(text), digest, own, changed, likeness(own, changed), likeness(own, following)


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of every text, of an edited version of it, and their likeness.

    Returns (id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next). The edited text ends with the start of the next
    document's text; next means the next smaller id, and the largest for the
    smallest. Null texts count as empty, null ids come last, rows with equal
    ids follow each other by text, and a single document is its own next. An
    empty table gives no rows.

    Texts are moved once, into id ranges. Inside a range each row meets its
    successor as it streams by; only the first and last row of each range are
    kept aside and joined afterwards.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = [F.desc_nulls_last("id"), F.asc("text")]
    columns = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    ends = ["part", "head", "tail"]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, last, head = TaskContext.get().partitionId(), None, None
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                row = (doc, text, fingerprint(text))
                if last is None:
                    head = text
                else:
                    rows.append((*_compare(*last, *row[1:]), None, None, None))
                last = row
            yield pd.DataFrame(rows, columns=columns + ends, dtype=object)
        if last is not None:
            edge = (last[0], *[None] * 6, part, head, last[1])
            yield pd.DataFrame([edge], columns=columns + ends, dtype=object)

    id_type = source.schema["id"].dataType.simpleString()
    result = (
        f"id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    rows = cut_lineage(
        source.repartitionByRange(order[0])
        .sortWithinPartitions(*order)
        .mapInPandas(stream, f"{result}, part int, head string, tail string")
    )
    # One row per range: what follows its last text heads the next range.
    by_part = Window.orderBy("part")
    edges = (
        rows.where("part is not null")
        .withColumn("first_head", F.first("head").over(by_part))
        .withColumn("following", F.coalesce(F.lead("head").over(by_part), F.col("first_head")))
    )

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                _compare(doc, text, fingerprint(text), following, fingerprint(following))
                for doc, text, following in zip(batch["id"], batch["tail"], batch["following"], strict=True)
            ]
            yield pd.DataFrame(found, columns=columns, dtype=object)

    joined = edges.select("id", "tail", "following").mapInPandas(finish, result)
    return rows.where("part is null").select(*columns).unionByName(joined).withColumnRenamed("id", id_col)
