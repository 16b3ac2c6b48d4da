"""Near-duplicate classes by ProbMinHash, banding and exact verification.

Texts are weighted sets of five-word shingles. Each shingle arrives at random registers in a Poisson
process whose rate is its weight, and every register keeps the first to arrive; arrivals stop once no
register can change. Two texts agree on a register with their probability Jaccard similarity. Bands
of registers put similar texts into common buckets.

A bucket first proposes only the strongest links: two maximum spanning trees over its texts that share
no link, by estimated similarity. Each proposed link is verified on the texts' full shingles, and linked
texts form a class. That joins most groups without writing all their pairs down. Where a bucket had more
links than it proposed and its texts are still in different classes, their shingles are brought together
and every pair across classes is compared. Equal texts count once throughout.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.corpus import cut_lineage, free_name, scan, text_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_SIZE = 20, 5
REGISTERS = BANDS * BAND_SIZE
#: How far below the threshold an estimate may lie for its link to be verified: four deviations.
MARGIN = 4 * math.sqrt(THRESHOLD * (1 - THRESHOLD) / REGISTERS)
#: Texts of one bucket that a task compares at once; larger buckets are split into pairs of parts.
PART = 2000
#: Bytes of shingles in such a part when whole texts are compared.
PART_BYTES = 8 << 20
CACHED_WORDS = 200_000

_words = re.compile(r"\w+").findall
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """Word to hash, filled in as words are looked up."""

    def __missing__(self, word: str) -> int:
        found = self[word] = int.from_bytes(
            hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=8).digest())
        return found


class Shingler:
    """Hashes of a text's words and shingles, with a bounded cache of word hashes."""

    def __init__(self):
        self.cache = WordHashes()

    def word_hashes(self, text: str) -> np.ndarray:
        """One hash per lower-case word."""
        words = _words(text.lower())
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        return np.fromiter(map(self.cache.__getitem__, words), np.uint64, len(words))

    @staticmethod
    def shingles(words: np.ndarray) -> np.ndarray:
        """A hash per run of five words, repeats included; a shorter text is one shingle."""
        size = min(SHINGLE_WORDS, len(words))
        if not size:
            return np.empty(0, np.uint64)
        joined = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            joined = joined * _GOLDEN + words[i:len(words) - size + 1 + i]
        return _mix(joined)


def signature(shingles: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The shingle that arrives first at each register; all zero for a text without words."""
    items, weights = np.unique(shingles, return_counts=True)
    first, winner = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    if not len(items):
        return winner
    # About as many arrivals as fill every register, dealt evenly; most texts need one block.
    block = max(1, math.ceil(registers * (math.log(registers) + 2) / weights.sum()))
    clock, done = np.zeros(len(items)), 0
    while len(items):
        steps = np.arange(done + 1, done + block + 1, dtype=np.uint64) * _GOLDEN
        drawn = _mix(items[:, None] ^ steps)
        waits = -np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        times = clock[:, None] + np.cumsum(waits, axis=1) / weights[:, None]
        at = (_mix(drawn + _GOLDEN) % np.uint64(registers)).astype(np.int64)
        early = times < first.max()
        times_, at_ = times[early], at[early]
        owner = np.broadcast_to(items[:, None], times.shape)[early]
        order = np.argsort(-times_, kind="stable")
        best, who = np.full(registers, np.inf), np.zeros(registers, np.uint64)
        best[at_[order]], who[at_[order]] = times_[order], owner[order]  # the last write is the first
        sooner = best < first
        first[sooner], winner[sooner] = best[sooner], who[sooner]
        clock, done = times[:, -1], done + block
        alive = clock < first.max()
        items, weights, clock = items[alive], weights[alive], clock[alive]
    return winner


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two multisets of shingles; 1 for two empty ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    items, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(place[:len(a)], minlength=len(items)).astype(float)
    y = np.bincount(place[len(a):], minlength=len(items)).astype(float)
    with np.errstate(divide="ignore"):
        order = np.argsort(-(x / y), kind="stable")
    x, y = x[order], y[order]
    # Items up to i weigh more in the first text, relative to i, and items after it in the second.
    shared = (x > 0) & (y > 0)
    left, right = np.cumsum(x), y.sum() - np.cumsum(y)
    return float((1 / (left[shared] / x[shared] + right[shared] / y[shared])).sum())


def strongest_links(codes: np.ndarray, least: float, trees: int = 2) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links of edge-disjoint maximum spanning forests over rows of ``codes``, and rows with further links.

    Two rows are as similar as the share of columns that they agree on; links below ``least`` are
    left out.
    """
    n, columns = len(codes), np.ascontiguousarray(codes.T)
    taken: dict[int, list[int]] = {}
    links, further = [], np.zeros(n, np.int64)
    for tree_number in range(min(trees, n - 1)):
        reach, parent = np.full(n, -1.0), np.zeros(n, np.int64)
        outside, current, tree = np.ones(n, bool), 0, []
        for _ in range(n - 1):
            outside[current] = False
            alike = (columns == columns[:, current, None]).sum(axis=0, dtype=np.uint16) / len(columns)
            if not tree_number:
                near = outside & (alike >= least)
                further += near
                further[current] += near.sum()
            alike[taken.get(current, [])] = -1.0
            closer = outside & (alike > reach)
            reach[closer], parent[closer] = alike[closer], current
            current = int(np.argmax(np.where(outside, reach, -2.0)))
            if reach[current] >= least:
                tree.append((int(parent[current]), current))
        for left, right in tree:
            taken.setdefault(left, []).append(right)
            taken.setdefault(right, []).append(left)
        links += tree
    for row, others in taken.items():
        further[row] -= len(others)
    return links, np.flatnonzero(further)


def missing_links(texts: list[np.ndarray], classes: np.ndarray) -> list[tuple[int, int]]:
    """Links of similar texts that join all ``classes`` which any similar pair would join.

    Each text is compared with those after it, the largest class standing last, by a bound that no
    similarity exceeds; only pairs above the threshold by that bound are measured.
    """
    order = np.argsort(classes == np.bincount(classes).argmax(), kind="stable")
    classes, found = classes[order], []
    apart = int((classes != classes[-1]).sum())
    sets = [np.unique(texts[i], return_counts=True) for i in order]
    starts = np.cumsum([0, *(len(items) for items, _ in sets)])
    names, place = np.unique(np.concatenate([items for items, _ in sets]), return_inverse=True)
    weights = np.concatenate([counts for _, counts in sets])
    totals = np.add.reduceat(weights, starts[:-1])
    own = np.zeros(len(names), weights.dtype)
    for i in range(apart):
        mine, after = slice(starts[i], starts[i + 1]), starts[i + 1]
        own[place[mine]] = weights[mine]
        here, there = own[place[after:]], weights[after:]
        own[place[mine]] = 0
        low = np.add.reduceat(np.minimum(here, there), starts[i + 1:-1] - after)
        high = np.add.reduceat(np.maximum(here, there) * (here > 0), starts[i + 1:-1] - after)
        bound = high / (totals[i] + totals[i + 1:] - low)
        for j in i + 1 + np.flatnonzero(bound > THRESHOLD - 1e-9):
            if classes[i] != classes[j] and similarity(texts[order[i]], texts[order[j]]) >= THRESHOLD:
                found.append((int(order[i]), int(order[j])))
                classes[classes == classes[j]] = classes[i]
    return found


_SKETCH = T.StructType([T.StructField("node", T.BinaryType()),
                        T.StructField("bands", T.ArrayType(T.LongType())),
                        T.StructField("codes", T.BinaryType())])


def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    shingler = Shingler()
    for batch in batches:
        rows = []
        for text in batch:
            words = shingler.word_hashes(text.as_py() or "")
            winners = signature(shingler.shingles(words))
            bands = np.zeros(BANDS, np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for column in winners.reshape(BANDS, BAND_SIZE).T:
                bands = _mix(bands * _GOLDEN + column)
            rows.append({"node": hashlib.md5(words.tobytes()).digest(),
                         "bands": bands.view(np.int64).tolist() if len(words) else [],
                         "codes": winners.astype(np.uint16).tobytes()})
        yield pa.array(rows, pa.struct([("node", pa.binary()), ("bands", pa.list_(pa.int64())),
                                        ("codes", pa.binary())]))


def _shingle(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    shingler = Shingler()
    for batch in batches:
        yield pa.array([shingler.shingles(shingler.word_hashes(x.as_py() or "")).astype(np.uint32)
                        .tobytes() for x in batch], pa.binary())


def _similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for left, right in batches:
        yield pa.array([similarity(np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32))
                        for a, b in zip(left, right, strict=True)], pa.float64())


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Frames of whole (bucket, cell) groups, whose rows follow each other, and where groups start and end."""
    def groups(frame: pd.DataFrame) -> list[tuple[int, int]]:
        keys = frame[["bucket", "cell"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True])
        return [(a, b) for a, b in zip(starts[:-1], starts[1:], strict=True) if b - a > 1]

    rest = None
    for batch in batches:
        frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (frame["bucket"] == frame["bucket"].iloc[-1]) & (frame["cell"] == frame["cell"].iloc[-1])
        rest = frame[last]
        if not last.all():
            yield frame[~last], groups(frame[~last])
    if rest is not None:
        yield rest, groups(rest)


def _propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strongest links (a, b, 0) of every cell, and (a, null, bucket) for each text with further links."""
    for frame, groups in _cells(batches):
        nodes, codes, buckets = (frame[c].to_numpy() for c in ("node", "codes", "bucket"))
        found = set()
        for a, b in groups:
            links, further = strongest_links(np.stack([np.frombuffer(c, np.uint16) for c in codes[a:b]]),
                                             THRESHOLD - MARGIN)
            found.update((min(nodes[a + i], nodes[a + j]), max(nodes[a + i], nodes[a + j]), 0) for i, j in links)
            found.update((nodes[a + i], None, buckets[a]) for i in further)
        yield pd.DataFrame(list(found), columns=["a", "b", "bucket"])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the classes of every cell."""
    for frame, groups in _cells(batches):
        nodes, shingles, roots = (frame[c].to_numpy() for c in ("node", "shingles", "root"))
        found = set()
        for a, b in groups:
            classes = pd.factorize(roots[a:b])[0]
            if classes.any():
                found.update((nodes[a + i], nodes[a + j]) for i, j in missing_links(
                    [np.frombuffer(x, np.uint32) for x in shingles[a:b]], classes))
        yield pd.DataFrame(list(found), columns=["a", "b"])


def _dealt(members: DataFrame) -> DataFrame:
    """Members of buckets in cells: part i of a bucket meets every part j in a cell of its own."""
    part, other = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.col("other")
    return members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn(
        "cell", F.least(part, other) * F.col("parts") + F.greatest(part, other)).drop("other", "parts")


def proposed_links(nodes: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of nodes to verify, from their bands and codes.

    Rows without b name a node that has further links in a bucket.
    """
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    # Similar texts meet in many bands; of buckets with the same members one is enough.
    shared = banded.groupBy("bucket").agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("members")).where(
        "count > 1").groupBy("count", "members").agg(F.min("bucket").alias("bucket")).drop("members")
    members = banded.join(shared, "bucket").select(
        "node", "bucket", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    coded = _dealt(members).join(nodes.select("node", "codes"), "node")
    dealt = coded.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
    return dealt.mapInPandas(_propose, "a binary, b binary, bucket long").distinct()


def joined_classes(links: DataFrame, further: DataFrame, shingled: DataFrame) -> DataFrame:
    """Roots of nodes, as in ``components``, by verified links and those still missing between classes.

    ``further`` holds the nodes of each bucket that have links nobody has verified, and ``shingled``
    the shingles of these nodes.
    """
    roots = components(links)
    members = further.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).join(
        shingled.select("node", F.length("shingles").alias("size")), "node")
    mixed = members.groupBy("bucket").agg(
        F.ceil(F.sum("size") / PART_BYTES).cast("int").alias("parts"), F.min("root").alias("first"),
        F.max("root").alias("last")).where("first != last").select("bucket", "parts")
    members = cut_lineage(members.drop("size").join(mixed, "bucket"))
    if members.isEmpty():
        return roots
    dealt = _dealt(members).join(shingled, "node").repartition("bucket", "cell").sortWithinPartitions(
        "bucket", "cell")
    missing = dealt.mapInPandas(_compare, "a binary, b binary")
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(missing))


def components(links: DataFrame) -> DataFrame:
    """The smallest node (root) that each linked node is connected to, itself excluded.

    Every round hangs neighbours onto the smallest node around them, first those above a node and
    then those below, until all links lead straight to a root.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .where("node != root").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        above = both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = above.groupBy("node").agg(F.min("root").alias("least"))
        below = above.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("link"))
        links = cut_lineage(below.select("link.*").where("node != root").distinct())


def _row_keys(document: str, text: str) -> dict:
    return {"row_1": F.xxhash64(f"`{document}`"), "row_2": F.xxhash64(text_of(text))}


def near_classes(df: DataFrame, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``df``: row_1, row_2 (hashes of id and text), document and its class.

    The class is the smallest (document, row_1, row_2) among texts that are linked by a similarity of
    0.8 or more, directly or through others. Null and empty texts have no words and are one class. Of
    rows that share an id, each is its own document; a null id sorts first.
    """
    sketch = F.arrow_udf(_sketch, _SKETCH).asNondeterministic()
    rows = df.select(F.col(f"`{document}`").alias("document"), text_of(text).alias("text")).withColumns(
        _row_keys("document", "text")).withColumn("sketch", sketch("text"))
    rows = cut_lineage(rows.select("document", "row_1", "row_2", "sketch.*"))
    nodes = rows.select("node", "bands", "codes").dropDuplicates(["node"])
    proposed = cut_lineage(proposed_links(nodes))
    pairs = proposed.where("b is not null").select("a", "b")
    further = proposed.where("b is null").select(F.col("a").alias("node"), "bucket")

    # One text stands for each node in a pair; only those are cut into shingles again.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stand_in = rows.join(ends, "node", "left_semi").groupBy("node").agg(
        F.min(F.struct("row_1", "row_2")).alias("row")).select("node", "row.*").dropDuplicates(["row_1", "row_2"])
    texts = df.select(text_of(text).alias("text"), *[c.alias(n) for n, c in _row_keys(document, text).items()])
    cut = F.arrow_udf(_shingle, T.BinaryType()).asNondeterministic()
    shingled = texts.join(stand_in.hint("shuffle_hash"), ["row_1", "row_2"]).select(
        "node", cut("text").alias("shingles"))
    shingled = cut_lineage(shingled)
    alike = F.arrow_udf(_similar, T.DoubleType())
    verified = pairs.join(shingled.withColumnsRenamed({"node": "a", "shingles": "left"}), "a").join(
        shingled.withColumnsRenamed({"node": "b", "shingles": "right"}), "b").where(
        alike("left", "right") >= THRESHOLD).select("a", "b")

    roots = joined_classes(verified, further, shingled)
    rooted = rows.select("document", "row_1", "row_2", "node").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    classes = rooted.groupBy("root").agg(F.min(F.struct("document", "row_1", "row_2")).alias("class"),
                                         F.count("*").alias("class_size"))
    return rooted.join(classes, "root").select("document", "row_1", "row_2", "class", "class_size")


def without_near_copies(df: DataFrame, document: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class, that with the smallest id, with its columns as they were.

    Of rows equal in id and text one stays.
    """
    kept = near_classes(df, document, text).select("class.row_1", "class.row_2").distinct()
    names = {key: free_name(df, key) for key in ("row_1", "row_2")}
    keyed = df.withColumns({names[k]: c for k, c in _row_keys(document, text).items()})
    return keyed.join(kept.withColumnsRenamed(names).hint("shuffle_hash"), list(names.values()), "left_semi") \
        .dropDuplicates(list(names.values())).select(*[f"`{c}`" for c in df.columns])


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate class, named by the class's smallest id, and its size."""
    documents = scan(spark, data_dir, "documents").select("doc_id", "text")
    return near_classes(documents).select(F.col("document").alias("doc_id"),
                                          F.col("class.document").alias("class_id"), "class_size")
