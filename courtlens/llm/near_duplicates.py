"""Near-duplicate documents by an LSH forest of MinHash signatures.

1. Every text becomes its set of five-word shingles and a signature of 64
   MinHash values. Documents with the same set collapse into one class.
2. Each class is sorted under several orders of its signature. In every order
   its nearest neighbours, those with the longest common prefix, are its
   candidates. How deep that prefix is differs by region: where few sets are
   alike two values suffice, in a crowd of copies only deep matches are
   neighbours. Candidates grow with the number of classes, not with pairs.
3. Candidates whose signatures agree widely join their classes into clusters.
   Inside a cluster the full shingle sets are compared, so neighbours only have
   to connect a cluster, not to name every similar pair. Large clusters are cut
   into blocks and compared block by block: no task holds more than two
   blocks, and nothing is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtlens.functions.tasks import ship_with_tasks
from courtlens.llm.components import connected_components
from courtlens.llm.memory import freeing
from courtlens.llm.text import hash_runs, hash_words, mix, signed, split_words
from courtlens.plans.store import cut_lineage

ship_with_tasks(__name__)

SHINGLE_WORDS = 5
N_HASHES = 64
N_ORDERS = 16
# Signature values read by one order, and how many must agree for a candidate.
DEPTH = 12
LEAST_DEPTH = 2
# Following rows each row is compared with in an order.
NEIGHBOURS = 2
# Signature agreement that puts two candidates into one cluster. Five standard
# errors under the lowest similarity that counts as a link.
CLUSTER_MARGIN = 0.24
# A block of a cluster holds about this many sets and shingles.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000

_RANDOM = np.random.default_rng(20240501)
_FACTORS = _RANDOM.integers(1, 1 << 63, N_HASHES, dtype=np.uint64) | np.uint64(1)
_MASKS = _RANDOM.integers(0, 1 << 63, N_HASHES, dtype=np.uint64)
_ORDERS = np.stack([_RANDOM.permutation(N_HASHES)[:DEPTH] for _ in range(N_ORDERS)])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles, A-Z folded.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words = split_words(text, lower=True)
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words(words)
    if len(words) < SHINGLE_WORDS:
        # Mixed with the length, so that short sequences never equal long ones.
        return mix(hash_runs(hashes, len(words)) + np.uint64(len(words)))
    return np.unique(hash_runs(hashes, SHINGLE_WORDS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """64 MinHash values of 16 bits, big-endian so that their bytes sort as they do."""
    lowest = np.full(N_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        block = shingles[start : start + 512, None]
        lowest = np.minimum(lowest, ((block ^ _MASKS) * _FACTORS).min(axis=0))
    return (mix(lowest) >> np.uint64(48)).astype(">u2")


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["id"], batch["text"], strict=True):
            shingles = shingle_set(text)
            digest = xxhash.xxh3_128_digest(shingles.tobytes())
            rows.append((doc, len(shingles), digest, signature(shingles).tobytes() if len(shingles) else b""))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_hash", "sig"])


def _orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not len(batch):
            continue
        values = np.frombuffer(b"".join(batch["sig"]), ">u2").reshape(len(batch), N_HASHES)
        for number, order in enumerate(_ORDERS):
            keys = np.ascontiguousarray(values[:, order])
            yield pd.DataFrame({"tree": np.int32(number), "key": [k.tobytes() for k in keys], "id": batch["id"]})


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of rows that follow each other closely and agree in the first values.

    A pair split by the border of two partitions is missed in this order only;
    the other orders have their borders elsewhere.
    """
    carried = None
    for batch in batches:
        rows = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
        carried = rows.tail(NEIGHBOURS)
        tree, ids = rows["tree"].to_numpy(), rows["id"].to_numpy()
        prefix = np.array([k[: 2 * LEAST_DEPTH] for k in rows["key"]], dtype=object)
        for step in range(1, NEIGHBOURS + 1):
            near = (tree[step:] == tree[:-step]) & (prefix[step:] == prefix[:-step])
            yield pd.DataFrame({"a": ids[:-step][near], "b": ids[step:][near]})


def _agreement(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in pairs:
        if len(batch):
            a = np.frombuffer(b"".join(batch["sig_a"]), ">u2").reshape(len(batch), N_HASHES)
            b = np.frombuffer(b"".join(batch["sig_b"]), ">u2").reshape(len(batch), N_HASHES)
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "agreement": (a == b).mean(axis=1)})


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the positions of ``sets`` exactly as all similar pairs would.

    Similar means 100 * intersection >= ``percent`` * union. A search from set
    to set compares each one with those not reached yet, so only one link for
    each reached set comes out.
    """
    sizes = np.array([len(s) for s in sets])
    local = np.unique(np.concatenate(sets), return_inverse=True)[1]
    present = np.zeros(local.max() + 1, np.int64)
    own = np.split(local, np.cumsum(sizes)[:-1])
    left, flat, links = np.arange(len(sets)), local, []
    while len(left) > 1:
        queue, left, flat = [int(left[0])], left[1:], flat[sizes[left[0]] :]
        while queue and len(left):
            at = queue.pop()
            present[own[at]] = 1
            starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
            common = np.add.reduceat(present[flat], starts)
            present[own[at]] = 0
            similar = 100 * common >= percent * (sizes[left] + sizes[at] - common)
            if similar.any():
                reached = left[similar]
                links += [(at, int(i)) for i in reached]
                queue += reached.tolist()
                flat = flat[np.repeat(~similar, sizes[left])]
                left = left[~similar]
    return links


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates of every document: (id, n_shingles, component_id, kept).

    Two documents are linked if their shingle sets have at least ``percent``
    percent of their union in common. ``component_id`` is the smallest id that
    links lead to; ``kept`` marks that document. Texts that are null or have no
    words are linked with nothing. Repeated ids with different texts join their
    groups; rows with a null id never link. Ids are whole numbers or texts. An
    empty table gives no rows.
    """
    id_type = "string" if docs.schema[id_col].dataType == StringType() else "long"
    source = docs.select(F.col(id_col).cast(id_type).alias("id"), F.col(text_col).alias("text"))
    described = cut_lineage(source.mapInPandas(freeing(_describe), f"id {id_type}, n_shingles long, set_hash binary, sig binary"))
    classes = cut_lineage(
        described.where("n_shingles > 0 and id is not null")
        .groupBy("set_hash")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sig").alias("sig"))
    )

    ordered = classes.select("id", "sig").mapInPandas(_orders, f"tree int, key binary, id {id_type}")
    keys = ["tree", "key", "id"]
    pairs = (
        ordered.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(_neighbours, f"a {id_type}, b {id_type}")
        .where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    compared = (
        pairs.join(classes.select(F.col("id").alias("a"), F.col("sig").alias("sig_a")), "a")
        .join(classes.select(F.col("id").alias("b"), F.col("sig").alias("sig_b")), "b")
        .mapInPandas(_agreement, f"a {id_type}, b {id_type}, agreement double")
    )
    clusters = connected_components(compared.where(F.col("agreement") >= percent / 100 - CLUSTER_MARGIN))

    links = connected_components(_verified(source, classes, clusters, percent))
    members = described.join(classes.select("set_hash", F.col("id").alias("class_id")), "set_hash", "left")
    grouped = members.join(links.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        F.col("id"),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "class_id", "id")).alias("component_id"),
    )
    return grouped.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))).withColumnRenamed("id", id_col)


def _verified(source: DataFrame, classes: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Exact links (a, b) between the classes of each cluster, enough to connect them."""
    sized = clusters.join(classes.select("id", "n_shingles", "set_hash"), "id")
    blocks = sized.groupBy("component").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).cast("int").alias("n_blocks")
    )
    wanted = cut_lineage(sized.join(blocks, "component").select("id", "component", "n_blocks", "set_hash"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text) for text in batch["text"]]
            # A repeated id may carry another text; only the class's own set counts.
            same = [xxhash.xxh3_128_digest(s.tobytes()) == h for s, h in zip(found, batch["set_hash"], strict=True)]
            out = batch[["component", "n_blocks", "id"]].assign(shingles=[s.tobytes() for s in found])
            yield out[np.array(same, dtype=bool)]

    # Both sides grow with the corpus, so neither is ever sent to all tasks.
    id_type = source.schema["id"].dataType.simpleString()
    texts = source.join(wanted.hint("shuffle_hash"), "id").mapInPandas(
        freeing(sets), f"component {id_type}, n_blocks int, id {id_type}, shingles binary"
    )
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    tasks = (
        texts.withColumn("own", own)
        .withColumn("other", other)
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "shingles")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        links: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda r: r[:3]):
            # Repeated rows count once; an id may stand for several sets.
            found = list(dict.fromkeys((r[3], r[4]) for r in group))
            if len(found) > 1:
                members = [np.frombuffer(shingles, np.uint64) for _, shingles in found]
                links += [(found[a][0], found[b][0]) for a, b in spanning_links(members, percent)]
            if len(links) > 10_000:
                yield pd.DataFrame(links, columns=["a", "b"])
                links = []
        if links:
            yield pd.DataFrame(links, columns=["a", "b"])

    keys = ["component", "i", "j"]
    return tasks.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(freeing(compare), f"a {id_type}, b {id_type}")
