"""URL filter: host and path rules, and boosted trees on lexical features where no rule fits.

Everything is a DataFrame expression or a ``pyspark.ml`` stage. The trees see the length of a URL, the
depth of its path, its share of digits, the entropy of its characters, its parameters, and how often
labelled URLs with the same host suffix were unwanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.corpus import cut_lineage, distinct_sample, free_name, scan, text_of

#: (rule, verdict); a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Words in a host name that label its URLs as unwanted for training.
UNWANTED = ("ads", "adult", "bets", "casino", "pills", "spam")

#: Labelled rows that the trees are fitted on, at most; suffix statistics cover all labelled rows.
TRAIN_ROWS = 20_000
TREES, DEPTH = 10, 4
#: Enough bins to tell rare high shares from the many low ones.
BINS = 256
#: Host suffixes of so many names get statistics.
SUFFIXES = (1, 2, 3)
#: Rows' worth of evidence for the overall share in the share of a suffix.
PRIOR_ROWS = 5.0

FEATURES = ("length", "depth", "digit_share", "entropy", "parameters",
            *(f"suffix_{n}" for n in SUFFIXES))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it is null or has no ``://``.

    The host lies between the first ``://`` and the next slash, question mark, number sign or end,
    with A to Z in lower case; the path follows up to a question mark, number sign or end.
    """
    url = F.coalesce(url.cast("string"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest fitting rule as a struct (rule, verdict), null if none fits."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def lexical_features(df: DataFrame, url: str, host: str, path: str) -> DataFrame:
    """Add the features that a URL has by itself, and its host suffixes as ``name_1`` and so on."""
    text = text_of(url)
    size = F.greatest(F.length(text), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: F.length(text) - F.length(F.replace(text, c, F.lit(""))))
    used = F.aggregate(counts, F.lit(0.0), lambda total, n: total + F.when(
        n > 0, n * F.log2(n.cast("double"))).otherwise(0.0))
    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    return df.withColumns({
        "length": F.length(text).cast("double"),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")).cast("double"),
        "digit_share": (F.length(text) - F.length(F.translate(text, "0123456789", ""))) / size,
        "entropy": F.log2(size.cast("double")) - used / size,
        "parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")).cast("double"),
        **{f"name_{n}": F.substring_index(host, ".", -n) for n in SUFFIXES}})


def _half(url: str = "url") -> Column:
    """0 or 1 by a hash of the URL."""
    return F.pmod(F.xxhash64(F.lit("half"), url), F.lit(2))


def suffix_counts(labelled: DataFrame, n: int) -> DataFrame:
    """Unwanted and all labelled URLs per host suffix of ``n`` names, in total and in the first half."""
    first = F.when(_half() == 0, 1).otherwise(0)
    return labelled.groupBy(f"name_{n}").agg(
        F.sum("label").alias("unwanted"), F.count("*").alias("rows"),
        F.sum(F.col("label") * first).alias("unwanted_first"), F.sum(first).alias("rows_first"))


def with_suffix_features(df: DataFrame, tables: list[DataFrame], overall: float,
                         training: bool = False) -> DataFrame:
    """Add the smoothed unwanted share of each host suffix.

    Training rows take it from the half of the labelled URLs that they are not in, so that no share
    tells of the row's own label.
    """
    for n, table in zip(SUFFIXES, tables, strict=True):
        df = df.join(table, f"name_{n}", "left")
        bad, rows = F.coalesce("unwanted", F.lit(0.0)), F.coalesce("rows", F.lit(0))
        if training:
            bad, rows = (F.when(_half() == 0, total - part).otherwise(part) for total, part in (
                (bad, F.col("unwanted_first")), (rows, F.col("rows_first"))))
        df = df.withColumn(f"suffix_{n}", (bad + PRIOR_ROWS * overall) / (rows + PRIOR_ROWS)).drop(
            *[c for c in table.columns if c != f"name_{n}"])
    return df


def fit_trees(labelled: DataFrame, tables: list[DataFrame], overall: float,
              train_rows: int = TRAIN_ROWS) -> GBTClassificationModel:
    """Boosted trees fitted on at most ``train_rows`` distinct labelled URLs."""
    known = with_suffix_features(distinct_sample(labelled, train_rows), tables, overall, training=True)
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, seed=7).fit(
        cut_lineage(data.select("features", "label")))


def unwanted_host(host: Column, words: Sequence[str] = UNWANTED) -> Column:
    """1.0 if the host name holds one of the words between dots and hyphens, else 0.0."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words))).cast("double")


def judge_urls(df: DataFrame, labelled: DataFrame, url: str = "url",
               rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every row of ``df``.

    ``labelled`` has the columns url and label, 1.0 for unwanted URLs. The verdict is that of the
    longest fitting rule, or else that of the trees. Without labelled rows the trees allow everything.
    Null URLs and those without ``://`` have an empty host and path. Repeated rows stay, and an empty
    table gives an empty result. Columns of ``df`` named like a new one keep their name, and the new
    one gets a trailing underscore.
    """
    def prepared(frame: DataFrame, *more: str) -> DataFrame:
        host, path = split_url(F.col("url"))
        return lexical_features(frame.select("url", *more, host.alias("host"), path.alias("path")),
                                "url", F.col("host"), F.col("path"))

    known = prepared(labelled.where("label is not null"), "label")
    rows, overall = known.agg(F.count("*"), F.avg("label")).first()
    packed = df.select(F.col(f"`{url}`").alias("url"), F.struct(*[f"`{c}`" for c in df.columns]).alias("row"))
    judged = prepared(packed, "row")
    if rows:
        tables = [suffix_counts(known, n) for n in SUFFIXES]
        model = fit_trees(known, tables, overall)
        judged = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            with_suffix_features(judged, tables, overall))
        judged = model.transform(judged).withColumn("unwanted", vector_to_array("probability")[1])
    else:
        judged = judged.withColumn("unwanted", F.lit(0.0))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    trees = F.when(F.col("unwanted") > 0.5, "block").otherwise("allow")
    return judged.withColumn("match", rule).select(
        *[F.col("row")[c].alias(c) for c in df.columns],
        F.col("host").alias(free_name(df, "host")), F.col("path").alias(free_name(df, "path")),
        F.col("match.rule").alias(free_name(df, "rule")),
        F.coalesce("match.verdict", trees).alias(free_name(df, "verdict")))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page; hosts with telling names label the training URLs."""
    pages = scan(spark, data_dir, "pages").select("page_id", "url")
    labelled = pages.select("url", unwanted_host(split_url(F.col("url"))[0]).alias("label"))
    return judge_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict")
