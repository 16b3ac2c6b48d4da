"""Token counts of texts, kept in a cache so that no text is encoded twice.

The cache is a Parquet table per tokenizer version with one row per distinct content: its SHA-256 digest and
its number of tokens. Texts are looked up by digest, only those that are missing are brought together and
encoded, each once, and their counts are appended. Copies of a text, later runs and other tables that share
texts therefore cost a lookup.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.corpus import cut_lineage, free_name, scan, text_of
from courtline.session import output_root
from courtline.sources.files import exists

VOCABULARY = "piece_bpe_32k.model"
#: Texts with more tokens than this do not fit a training window.
WINDOW_TOKENS = 4096
#: sentencepiece puts this mark in place of every space before it splits a text.
SPACE_MARK = "▁"
#: Missing digests that are sent to every task, at most; with 32 bytes each they stay within a few megabytes.
SENT_DIGESTS = 50_000
CACHE_SCHEMA = "digest binary, n_tokens long"


@lru_cache(maxsize=2)
def token_counter(path: str) -> Callable[[Sequence[str]], list[int]]:
    """A function from texts to their numbers of tokens, without begin, end or other added tokens.

    A path ending in ``.json`` is read by the tokenizers library, any other by sentencepiece.
    """
    if path.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch(list(texts), add_special_tokens=False)]
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda texts: [len(ids) for ids in processor.encode(list(texts), num_threads=1)]


def tokenizer_version(path: str) -> str:
    """Digest of the vocabulary file and of the library release that reads it."""
    library = tokenizers if path.endswith(".json") else sentencepiece
    digest = hashlib.sha256(f"{library.__name__} {library.__version__}\n".encode())
    with open(path, "rb") as file:
        digest.update(file.read())
    return digest.hexdigest()


def normalised(content: Column, path: str) -> Column:
    """The content with differences removed that its tokens cannot show.

    sentencepiece writes spaces as a visible mark, so that mark and a space are the same text to it. A
    vocabulary that trims spaces would still tell them apart; a probe finds that out.
    """
    if path.endswith(".json"):
        return content
    probe = f" {SPACE_MARK}a {SPACE_MARK}{SPACE_MARK}b{SPACE_MARK} "
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    if processor.encode(probe) != processor.encode(probe.replace(SPACE_MARK, " ")):
        return content
    return F.replace(content, F.lit(SPACE_MARK), F.lit(" "))


def _missing_texts(texts: DataFrame, cached: DataFrame) -> DataFrame | None:
    """One row of ``texts`` for each digest that the cache lacks; None if it has them all.

    Digests alone decide which are missing. A few are sent to the texts, so only missing texts are shuffled; many
    are joined after the texts' own shuffle, so no text is shuffled twice.
    """
    missing = cut_lineage(texts.select("digest").distinct().join(cached, "digest", "left_anti"))
    count = missing.count()
    if not count:
        return None
    if count <= SENT_DIGESTS:
        return texts.join(F.broadcast(missing), "digest", "left_semi").dropDuplicates(["digest"])
    return texts.dropDuplicates(["digest"]).join(missing, "digest", "left_semi")


def fill_cache(texts: DataFrame, path: str, folder: str) -> None:
    """Encode the texts that the cache in ``folder`` lacks and append their counts.

    ``texts`` has the columns digest and content. Appended rows are right whatever else is in the folder, so a
    run that stops halfway, or two at once, leave at worst repeated rows, which readers merge.
    """
    spark = texts.sparkSession
    # Copies are dropped within each task before any text is shuffled.
    if exists(spark, folder):
        missing = _missing_texts(texts, read_cache(spark, folder))
    else:
        missing = texts.dropDuplicates(["digest"])
    if missing is None:
        return

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(path)
        for batch in batches:
            yield pa.array(counter(batch.to_pylist()), pa.int64())

    missing.select(
        "digest", F.arrow_udf(count, T.LongType())("content").alias("n_tokens")
    ).write.mode("append").parquet(folder)


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The cached counts, one row per digest."""
    return spark.read.schema(CACHE_SCHEMA).parquet(folder).groupBy("digest").agg(
        F.max("n_tokens").alias("n_tokens"))


def count_tokens(df: DataFrame, path: str, cache: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, the UTF-8 length of ``text``, and ``n_tokens``, its number of tokens.

    ``path`` names the vocabulary file, on the driver and on every executor; ``cache`` is a folder on shared
    storage. Null and empty texts have no bytes and no tokens. Texts of any length are encoded whole. Repeated
    rows stay, and an empty table gives an empty result. A name that is taken gets a trailing underscore.
    """
    folder = f"{cache.rstrip('/')}/tokenizer={tokenizer_version(path)}"
    content = normalised(text_of(text), path)
    digest = F.unhex(F.sha2(content, 256))
    fill_cache(df.select(digest.alias("digest"), content.alias("content")), path, folder)
    size, tokens, key = (free_name(df, name) for name in ("n_bytes", "n_tokens", "digest"))
    counts = read_cache(df.sparkSession, folder).select(F.col("digest").alias(key), F.col("n_tokens").alias(tokens))
    return df.withColumns({size: F.octet_length(text_of(text)).cast("long"), key: digest}).join(
        counts, key, "left").select(*[f"`{c}`" for c in df.columns], size, tokens)


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training window.

    The vocabulary file is taken from the folder that ``TOKENIZER_DIR`` names. The cache lies under the
    output folder and serves all data folders.
    """
    counted = count_tokens(scan(spark, data_dir, "documents").select("doc_id", "text"),
                           os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY),
                           f"{output_root(spark)}/token_counts")
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > WINDOW_TOKENS).alias("over_limit"))
