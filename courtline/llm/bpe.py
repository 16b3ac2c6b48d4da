"""Byte-pair encoding and decoding with a public vocabulary file.

A word starts as a doubly linked list of single-byte symbols. A priority queue holds the merge rank
of every neighbouring pair; the lowest rank merges first, leftmost among equals. Entries whose
symbols have since changed are stale and are skipped. Decoding joins the vocabulary strings.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.corpus import free_name, scan, text_of

VOCABULARY = "word_bpe_49k.json"
CACHED_RUNS = 400_000
LONGEST_CACHED = 40
#: Python splits at these control characters; the vocabulary's pattern counts them as symbols.
SEPARATORS = regex.compile("[\x1c-\x1f]").search


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from
    U+0100 on, in order.
    """
    symbols, spare = [], 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            symbols.append(chr(byte))
        else:
            symbols.append(chr(spare))
            spare += 1
    return symbols


def merge_word(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge the symbols of one word until no neighbouring pair has a rank.

    ``ranks`` maps a pair of ids to its rank, and ``merged`` a rank to the id of the merged symbol. The
    queue holds rank and place as one number; an entry is stale if the pair at its place has another
    rank by now.
    """
    ids = list(symbols)
    end = len(ids)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    rank_of, push, pop = ranks.get, heapq.heappush, heapq.heappop
    pairs = [*map(rank_of, zip(ids, ids[1:], strict=False)), None]
    queue = [rank * end + i for i, rank in enumerate(pairs) if rank is not None]
    heapq.heapify(queue)
    while queue:
        rank, left = divmod(pop(queue), end)
        if pairs[left] != rank:
            continue
        right, previous = after[left], before[left]
        ids[left], ids[right] = merged[rank], -1
        after[left] = following = after[right]
        pairs[left] = pairs[right] = None
        if following < end:
            before[following] = left
            pairs[left] = found = rank_of((ids[left], ids[following]))
            if found is not None:
                push(queue, found * end + left)
        if previous >= 0:
            pairs[previous] = found = rank_of((ids[previous], ids[left]))
            if found is not None:
                push(queue, found * end + previous)
    return [i for i in ids if i >= 0]


class Runs(dict):
    """Packed ids per run of text, filled in as runs are looked up; long runs are not kept."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, run: str) -> bytes:
        found = self.encode(run)
        if len(run) <= LONGEST_CACHED:
            self[run] = found
        return found


class Codec:
    """Encoder and decoder of one vocabulary file whose words end in a suffix.

    Text is split at the special tokens, then normalised (canonical composition, lower case) and cut
    into words by the file's pattern; what the pattern skips, such as white space, is dropped.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model = data["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        strings = {i: s for s, i in vocab.items()} | {i: s for s, i in self.special.items()}
        self.strings = pa.array([strings.get(i, "") for i in range(max(strings) + 1)], pa.large_string())
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + suffix] for s in symbols]
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split).findall
        self.runs = regex.compile(r"\S+").findall
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.recent, self.older = Runs(self.encode_run), {}

    def encode_run(self, run: str) -> bytes:
        """Packed ids of a run of normalised text that holds no white space."""
        found = self.older.get(run)
        if found is not None:
            return found
        if not run.isalpha():
            words = self.words(run)
            if words != [run]:
                return b"".join(map(self.recent.__getitem__, words))
        raw = run.encode("utf-8")
        symbols = [*map(self.inner.__getitem__, raw[:-1]), self.last[raw[-1]]]
        return array("i", merge_word(symbols, self.ranks, self.merged)).tobytes()

    def pack(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers.

        Runs, and the words in them, are kept in a cache of two halves: when the recent half is full
        it replaces the older one, so frequent runs survive.
        """
        if len(self.recent) >= CACHED_RUNS:
            self.recent, self.older = Runs(self.encode_run), self.recent
        packed = []
        for part in self.split_special(text) if "<|" in text else [text]:
            if part in self.special:
                packed.append(array("i", [self.special[part]]).tobytes())
                continue
            # A capital sigma becomes the plain small one everywhere, also at the end of a word.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            runs = self.runs(plain) if SEPARATORS(plain) else plain.split()
            packed.append(b"".join(map(self.recent.__getitem__, runs)))
        return b"".join(packed)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        return array("i", self.pack(text)).tolist()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Vocabulary strings of each list of ids, joined by one space."""
        strings = pa.ListArray.from_arrays(ids.offsets, self.strings.take(ids.values))
        return pc.binary_join(strings, pa.scalar(" ", self.strings.type))


def encoder(path: str):
    """A column function from text to an array of token ids; null text counts as empty."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(path)
        for batch in batches:
            rows = [codec.pack(x.as_py() or "") for x in batch]
            offsets = [0, *accumulate(len(row) // 4 for row in rows)]
            ids = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(rows))])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    # Marked so that the optimiser never evaluates it twice for two uses of its result.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()


def decoder(path: str):
    """A column function from an array of token ids to text; a null array gives an empty text."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(path)
        for batch in batches:
            yield codec.decode(batch).cast(pa.string())

    return F.arrow_udf(decode, "string").asNondeterministic()


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the word vocabulary in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_and_decode(df: DataFrame, text: str = "text", path: str | None = None,
                      ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the token ids of ``text`` and the text decoded from them.

    Null and empty texts have no tokens and decode to an empty text. Repeated rows stay. A name that
    is taken gets a trailing underscore.
    """
    path = vocabulary_path(path)
    ids = free_name(df, ids)
    encoded = df.withColumn(ids, encoder(path)(text_of(text)))
    return encoded.withColumn(free_name(encoded, decoded), decoder(path)(F.col(f"`{ids}`")))


def token_digests(df: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: token count, and digests of the joined ids and of the decoded text."""
    coded = encode_and_decode(df.select("doc_id", "text"), path=path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the word vocabulary."""
    return token_digests(scan(spark, data_dir, "documents"))
