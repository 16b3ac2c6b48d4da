"""Secret scan: fixed credential formats, and sliding-window entropy of random-looking strings.

A candidate is a long unbroken string that mixes digits and letters. Within it, a window slides over
every run of one character class while letter counts are kept up to date, so the Shannon entropy of
each window costs one step. Windows above the class's threshold merge into a span. Harmless parts, such
as identifiers, words of web paths and alphabets, are taken out first and the rest is judged without them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.corpus import free_name, scan, text_of

#: Order of the kinds among spans that start at one place.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

WINDOW = 20
#: Character classes: the runs to slide over, and the least entropy in bits of a suspicious window.
CLASSES = ((re.compile(r"[0-9a-fA-F]{20,}"), 3.0), (re.compile(r"[A-Za-z0-9+/_-]{20,}"), 3.9))
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
#: Web paths, whose segments are judged one by one. Keys with slashes have capitals too.
PATH = re.compile(r"/?[a-z]+/[a-z0-9/_-]*")
#: Least length of a counter or alphabet: characters that rise by one, or by two where one is left out.
RISING = 10

_COUNT_BITS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_windows(run: str, least: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged spans of ``run`` that are covered by windows with at least ``least`` bits."""
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for end, char in enumerate(run, 1):
        n = counts.get(char, 0)
        total += _COUNT_BITS[n + 1] - _COUNT_BITS[n]
        counts[char] = n + 1
        if end >= window:
            if math.log2(window) - total / window >= least:
                if spans and end - window <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((end - window, end))
            gone = run[end - window]
            n = counts[gone]
            total += _COUNT_BITS[n - 1] - _COUNT_BITS[n]
            counts[gone] = n - 1
    return spans


def _harmless(string: str) -> list[tuple[int, int]]:
    """Spans of counters, alphabets and the word "example", in any case."""
    string = string.lower()
    spans, start = [m.span() for m in re.finditer("example", string)], 0
    for i in range(1, len(string) + 1):
        if i == len(string) or not 1 <= ord(string[i]) - ord(string[i - 1]) <= 2:
            if i - start >= RISING:
                spans.append((start, i))
            start = i
    return sorted(spans)


def suspicious_parts(string: str) -> Iterator[tuple[int, int]]:
    """Spans of a candidate that are long enough for a secret and not known to be harmless."""
    is_path = PATH.fullmatch(string) is not None
    for segment in re.finditer("[^/]+" if is_path else ".+", string):
        if len(segment[0]) < WINDOW or UUID.fullmatch(segment[0]):
            continue
        if is_path and all(w.isalpha() or w.isdigit() for w in re.split("[_-]+", segment[0]) if w):
            continue
        start = 0
        for a, b in [*_harmless(segment[0]), (len(segment[0]),) * 2]:
            if a - start >= WINDOW:
                yield segment.start() + start, segment.start() + a
            start = b


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end) in code points, by start and then in the order of KINDS."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    for candidate in CANDIDATE.finditer(text):
        string = candidate[0]
        if not any(map(str.isdigit, string)) or not any(map(str.isalpha, string)):
            continue
        spans = {(candidate.start() + run.start() + a, candidate.start() + run.start() + b)
                 for part in suspicious_parts(string)
                 for runs, least in CLASSES for run in runs.finditer(string, *part)
                 for a, b in random_windows(run[0], least)}
        found += [("entropy", a, b) for a, b in sorted(spans)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([[dict(zip(("kind", "start", "end"), span, strict=True))
                         for span in find_secrets(x.as_py() or "")] for x in batch], pa.list_(_SPAN))


secret_spans = F.arrow_udf(_scan, T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType())]))).asNondeterministic()


def scan_secrets(df: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """Add the secret spans of ``text`` as an array of (kind, start, end).

    Null and empty texts have no spans. Repeated rows stay. A name that is taken gets a trailing
    underscore.
    """
    return df.withColumn(free_name(df, spans), secret_spans(text_of(text)))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                     s["end"].cast("string"))), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"] == kind)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per fixed format, a digest of their spans, and all spans."""
    found = scan_secrets(scan(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    fixed = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *counts, F.sha2(_written(fixed), 256).alias("base_sha256"),
                        _written(F.col("secrets")).alias("spans"))
