"""Quality classifier trained without labels, from heuristics that disagree.

Simple labellers each vote good, poor or nothing on a text. Expectation-maximisation over the counts
of vote patterns estimates how often each labeller is right and so how likely each pattern is to mean
a poor text. These posteriors are the soft labels of a linear scorer over hashed features, which
judges every text, also where labellers are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.corpus import distinct_sample, free_name, scan, text_of

#: Rows that the linear scorer is fitted on, at most; vote counts cover all rows.
TRAIN_ROWS = 5_000
BUCKETS = 1 << 12
#: A text is rejected if its probability of being poor is above this.
REJECT_ABOVE = 0.5

#: Character classes: letters that are upper, lower or neither, digits, white space, marks that
#: end or join sentences, exclamation marks, other symbols.
UPPER, LOWER, DIGIT, SPACE, STOP, SHOUT, SYMBOL = range(7)

#: Per labeller: its measure, and the bounds below which it votes good and above which poor.
LABELLERS = {
    "upper_share": (0.2, 0.4),      # upper-case among all letters
    "symbol_share": (0.03, 0.08),   # symbols among all visible characters
    "marked_share": (0.1, 0.4),     # runs of symbols per word
    "shout_share": (0.01, 0.05),    # exclamation marks among all visible characters
    "digit_share": (0.1, 0.3),      # digits among all visible characters
    "repeat_share": (0.05, 0.2),    # words equal to the word before
    "again_share": (0.35, 0.6),     # word pairs that the text has had before
    "common_share": (0.12, 0.35),   # the share of words that are the most frequent word
}


#: Expected shares of votes (good, none, poor) on good and on poor texts, and how many rows' worth of
#: evidence they are for either class, as a share of all rows. Labellers look for one fault each, so they pass many
#: poor texts but seldom fault a good one.
EXPECTED = ((0.985, 0.013, 0.002), (0.65, 0.05, 0.3))
EVIDENCE = (0.5, 0.005)


def _class_table() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, SYMBOL, np.uint8)
    for code in range(0x30000):
        char = chr(code)
        if char.isalpha():
            table[code] = UPPER if char.isupper() else LOWER
        elif char.isdigit():
            table[code] = DIGIT
        elif char.isspace():
            table[code] = SPACE
    table[[ord(c) for c in ".,;:?'\"-()’“”–—¿"]] = STOP
    table[[ord("!"), ord("¡")]] = SHOUT
    return table


class Features:
    """Measures and hashed features of one text at a time."""

    def __init__(self):
        self.classes = _class_table()

    def read(self, text: str) -> tuple[list[float], np.ndarray]:
        """The labellers' measures, in order, and the hashed features, whose weights sum to 2.

        Half the weight is on the text's shape: runs of four characters, letters and digits reduced
        to their class. The other half is on the measures, each rounded to steps.
        """
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        kinds = self.classes[codes]
        count = np.bincount(kinds, minlength=7)
        letters = max(1, count[UPPER] + count[LOWER])
        visible = max(1, len(codes) - count[SPACE])
        words = text.split()
        total = max(1, len(words))
        same = sum(map(str.__eq__, words, words[1:]))
        again = 1 - len(set(zip(words, words[1:], strict=False))) / max(1, total - 1)
        uses: dict[str, int] = {}
        for word in words:
            uses[word] = uses.get(word, 0) + 1
        # One use of each word is no sign in a short text.
        common = (max(uses.values(), default=1) - 1) / total
        symbols = kinds == SYMBOL
        marked = np.count_nonzero(symbols[1:] & ~symbols[:-1]) / total
        measures = [float(x) for x in (count[UPPER] / letters, count[SYMBOL] / visible,
                                       marked, count[SHOUT] / visible, count[DIGIT] / visible,
                                       same / total, again if total > 1 else 0, common)]
        shape = np.where(kinds >= STOP, codes.astype(np.uint64) + 8, kinds.astype(np.uint64))
        hashed = np.zeros(BUCKETS)
        if len(shape) >= 4:
            grams = shape[:-3]
            for shift in (1, 2, 3):
                grams = grams * np.uint64(1_000_003) + shape[shift:len(shape) - 3 + shift]
            grams = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
            hashed = np.bincount(grams.astype(np.int64), minlength=BUCKETS) / len(grams)
        for i, value in enumerate(measures):
            step = min(20, round(value * 40))
            hashed[(i * 7919 + step * 104_729 + 12_345) % BUCKETS] += 1 / len(measures)
        return measures, hashed


def votes(measures: list[float]) -> str:
    """One character per labeller: g for good, p for poor, - for none."""
    return "".join("g" if x <= low else "p" if x > high else "-"
                   for x, (low, high) in zip(measures, LABELLERS.values(), strict=True))


def fit_labellers(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The probability that each vote pattern means a poor text.

    Expectation-maximisation of a two-class model in which labellers err independently. It starts
    from any poor vote meaning a poor text, which also settles which class is which.
    """
    names = sorted(patterns)
    if not names:
        return {}
    weight = np.array([patterns[n] for n in names], float)
    ballots = np.array([["g-p".index(c) for c in n] for n in names])
    chosen = np.eye(3)[ballots]  # pattern, labeller, vote
    expected = np.array(EXPECTED)[:, None, :] * (
        np.array(EVIDENCE)[:, None, None] * weight.sum() + 1)
    poor = np.array([0.9 if "p" in n else 0.05 for n in names])
    for _ in range(rounds):
        belief = np.stack([1 - poor, poor]) * weight
        prior = (belief.sum(axis=1) + 1) / (weight.sum() + 2)
        rates = np.einsum("cp,plv->clv", belief, chosen) + expected
        rates /= rates.sum(axis=2, keepdims=True)
        log = np.log(prior)[:, None] + np.einsum("plv,clv->cp", chosen, np.log(rates))
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
        if np.abs(new - poor).max() < 1e-9:
            break
        poor = new
    return dict(zip(names, poor.tolist(), strict=True))


def fit_scorer(hashed: np.ndarray, poor: np.ndarray, rounds: int = 200,
               rate: float = 30.0) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last is the constant."""
    weights, bias = np.zeros(hashed.shape[1], np.float32), 0.0
    speed, bias_speed = np.zeros_like(weights), 0.0
    # Both classes weigh the same, so rare poor texts are not outvoted.
    balance = np.where(poor > 0.5, 0.5 / max(1, (poor > 0.5).sum()),
                       0.5 / max(1, (poor <= 0.5).sum())).astype(np.float32)
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-(hashed @ weights + bias))) - poor) * balance
        speed = 0.9 * speed + error.astype(np.float32) @ hashed
        bias_speed = 0.9 * bias_speed + error.sum()
        weights, bias = weights - np.float32(rate) * speed, bias - 0.1 * rate * bias_speed
    return np.append(weights, np.float32(bias))


def _vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    features = Features()
    for batch in batches:
        yield pa.array([votes(features.read(x.as_py() or "")[0]) for x in batch], pa.string())


def _hash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    features = Features()
    for batch in batches:
        yield pa.array([features.read(x.as_py() or "")[1].astype(np.float32).tobytes()
                        for x in batch], pa.binary())


def train(df: DataFrame, text: str = "text", train_rows: int = TRAIN_ROWS) -> np.ndarray:
    """Weights of the scorer for the texts of ``df``.

    Vote patterns are counted over all rows; there are at most three to the number of labellers. The scorer is
    fitted by one task on at most ``train_rows`` distinct texts, and only its weights reach the driver. Copies
    of a text count once there, so that one text which fills the table does not outvote the others.
    """
    vote, hashed = F.arrow_udf(_vote, T.StringType()), F.arrow_udf(_hash, T.BinaryType())
    plain = df.select(text_of(text).alias("text"))
    counted = plain.groupBy(vote("text").alias("votes")).count().collect()
    poor = fit_labellers({row["votes"]: row["count"] for row in counted})
    if not poor:
        return np.zeros(BUCKETS + 1)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        beliefs, features = [], []
        for batch in batches:
            beliefs += [poor[votes] for votes in batch["votes"].to_pylist()]
            features += [np.frombuffer(row, np.float32) for row in batch["hashed"].to_pylist()]
        if features:
            weights = fit_scorer(np.stack(features), np.array(beliefs)).astype(np.float64)
            yield pa.RecordBatch.from_pydict({"weights": [weights.tolist()]})

    rows = distinct_sample(plain, train_rows).select(vote("text").alias("votes"), hashed("text").alias("hashed"))
    return np.array(rows.repartition(1).mapInArrow(fit, "weights array<double>").first()["weights"])


def poor_probability(weights: np.ndarray):
    """A column function from text to the probability that it is poor."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = Features()
        for batch in batches:
            sums = [float(features.read(x.as_py() or "")[1] @ weights[:-1] + weights[-1])
                    for x in batch]
            yield pa.array(1 / (1 + np.exp(-np.array(sums, np.float64))))

    return F.arrow_udf(score, T.DoubleType()).asNondeterministic()


def judge(df: DataFrame, text: str = "text", column: str = "poor",
          train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Add the probability that ``text`` is of poor quality, by a model trained on ``df``.

    Null and empty texts get the same probability as each other. Repeated rows are judged alike and
    stay. An empty table gives an empty result. A name that is taken gets a trailing underscore.
    """
    return df.withColumn(free_name(df, column),
                         poor_probability(train(df, text, train_rows))(text_of(text)))


def without_poor(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows that the classifier accepts, with their columns as they were."""
    column = free_name(df, "poor")
    return judge(df, text, column).where(F.col(f"`{column}`") <= REJECT_ABOVE).drop(column)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its probability of being poor and whether it is kept."""
    judged = judge(scan(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "poor", (F.col("poor") <= REJECT_ABOVE).alias("kept"))
