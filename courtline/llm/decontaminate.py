"""Benchmark decontamination: documents that hold a test item, also with small edits.

An item may differ by a number of character edits. Cut into one piece more than that number, it must
leave at least one piece intact (the pigeonhole principle). An automaton finds all pieces of all
items in one pass over a text, and Myers' bit-parallel edit distance verifies the place around each
hit: first with the neighbouring pieces, to which the same principle applies, and then with the whole
item. Texts are compared as lower-case words joined by one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.corpus import free_name, scan, text_of

#: Edits allowed per character of an item.
ERROR_RATE = 0.08
#: Characters of items that one pass over the documents looks for; it bounds the automaton.
BLOCK_CHARS = 1_000_000

MATCH = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("distance", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))

_words = re.compile(r"\w+").findall


def normalise(text: str) -> str:
    """Lower-case words joined by one space."""
    return " ".join(_words(text.lower()))


def closest_end(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """Least edit distance of ``pattern`` to any stretch of ``text``, and where that stretch ends.

    None if it is above ``most``. One step per character of ``text``: the bits of an integer hold a
    whole column of the distance table.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rises, falls, distance, best = full, 0, len(pattern), None
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        right_up = falls | (full & ~(diagonal | rises))
        right_down = rises & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        rises = right_down | (full & ~(diagonal | right_up))
        falls = right_up & diagonal
        if distance <= most and (best is None or distance < best[0]):
            best = (distance, end)
    return best


class ItemFinder:
    """Finds the closest place of each of a bounded set of items in a text."""

    def __init__(self, items: Iterable[tuple[int, str]], rate: float = ERROR_RATE):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (item, text) in enumerate((item, text) for item, text in items if text):
            edits = int(rate * len(text))
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            self.items.append((item, text, edits, cuts))
            for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                pieces.setdefault(text[a:b], []).append((number, i))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        if pieces:
            self.pieces.make_automaton()

    def neighbours_fit(self, number: int, piece: int, start: int, text: str) -> bool:
        """Whether the pieces around a hit may be part of a copy of the item that begins at ``start``.

        Pieces are grouped by two, four and so on. If every group of m pieces had m edits or more, so
        would the item; so some piece of each copy lies in groups that all have fewer.
        """
        _, item, edits, cuts = self.items[number]
        size = 2
        while size <= edits:
            first = piece // size * size
            last = min(first + size, edits + 1)
            most = last - first - 1
            window = text[max(0, start + cuts[first] - most):start + cuts[last] + most]
            if most and not closest_end(item[cuts[first]:cuts[last]], window, most):
                return False
            size *= 2
        return True

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item_id, distance, start, end) per item found; places are those of normalised text.

        The start is exact for a match without edits and else the end less the item's length.
        """
        if not self.items:
            return []
        seen: dict[int, int] = {}
        found: dict[int, tuple[int, int, int]] = {}
        for last, places in self.pieces.iter(text):
            for number, piece in places:
                _, item, edits, cuts = self.items[number]
                start = last + 1 - cuts[piece + 1]
                # Pieces of one copy point to about the same start; its window is searched once.
                if found.get(number, (1,))[0] == 0 or abs(start - seen.get(number, -1 << 60)) * 2 <= edits:
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[number] = (0, start, start + len(item))
                    continue
                if not self.neighbours_fit(number, piece, start, text):
                    continue
                seen[number] = start
                low = max(0, start - 2 * edits)
                match = closest_end(item, text[low:start + len(item) + 2 * edits], edits)
                if match and (number not in found or match[0] < found[number][0]):
                    end = low + match[1]
                    found[number] = (match[0], max(0, end - len(item)), end)
        return [(self.items[number][0], *place) for number, place in sorted(found.items())]


def item_blocks(items: DataFrame, item_id: str = "item_id", text: str = "text",
                block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of at most ``block_chars`` characters (or one longer item)."""
    block, size = [], 0
    rows = items.select(F.col(f"`{item_id}`").cast("long"), text_of(text)).distinct()
    for item, raw in rows.toLocalIterator():
        plain = normalise(raw)
        if block and size + len(plain) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, plain))
        size += len(plain)
    yield block


_ARROW_MATCH = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()),
                                   ("start", pa.int64()), ("end", pa.int64())]))


def _item_search(items: Broadcast, rate: float):
    """A column function from text to the matches of one block of items."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder, names = ItemFinder(items.value, rate), MATCH.elementType.names
        for batch in batches:
            found = (finder.find(normalise(x.as_py() or "")) for x in batch)
            yield pa.array([[dict(zip(names, m, strict=True)) for m in row] for row in found],
                           type=_ARROW_MATCH)

    return F.arrow_udf(search, MATCH).asNondeterministic()


def find_items(df: DataFrame, items: DataFrame, text: str = "text", column: str = "matches",
               rate: float = ERROR_RATE) -> DataFrame:
    """Add the test items found in ``text`` as an array of (item_id, distance, start, end).

    Items with an empty text match nothing; null texts hold nothing. Short items allow few edits, and
    those of under 1 / ``rate`` characters none. Repeated rows stay. Without items or documents the
    arrays or the result are empty. A name that is taken gets a trailing underscore. Each block of
    items is broadcast on its own, so the size of the item set bounds no task.
    """
    column = free_name(df, column)
    out, parts = df, []
    for number, block in enumerate(item_blocks(items)):
        look = _item_search(df.sparkSession.sparkContext.broadcast(block), rate)
        parts.append(free_name(df, f"{column}_{number}"))
        out = out.withColumn(parts[-1], look(text_of(text)))
    return out.select(*[f"`{c}`" for c in df.columns],
                      F.flatten(F.array(*[f"`{p}`" for p in parts])).alias(column))


def without_items(df: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text holds no test item, with their columns as they were."""
    column = free_name(df, "matches")
    return find_items(df, items, text, column).where(F.size(f"`{column}`") == 0).drop(column)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds the item."""
    documents = scan(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(documents, scan(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("matches"))
