"""Quality filtering by weak supervision.

Simple rules look at counts of a text and vote that it is good or bad, or
abstain. Expectation-maximisation estimates how often each rule votes either way on
good and on bad documents, without labels, and every document gets the
posterior probability that it is good. So one rule that is often wrong no
longer rejects a document, as it would if all rules had to pass.

The votes of a document are one of at most 3 ** rules patterns. The estimation
needs only the number of documents per pattern, so it covers every document
while the driver sees a table whose size does not depend on the corpus.
"""

from __future__ import annotations

import functools
import itertools
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.functions.workers import ensure_on_workers
from opskpi.llm.storage import stored

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
CONTINUATION = bytes(range(0x80, 0xC0))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_marks",
          "n_shouts")

#: Each rule: a ratio of two counts, the highest value that counts as good, the lowest that counts as bad.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.10),
    "marks": ("n_marks", "word_chars", 0.06, 0.10),
    "capitals": ("n_upper", "n_letters", 0.20, 0.40),
    "shouting": ("n_shouts", "n_words", 0.03, 0.10),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.10, 0.30),
    "repeated_words": ("n_repeat_words", "n_words", 0.15, 0.35),
    "long_words": ("word_chars", "n_words", 9.0, 14.0),
}
ABSTAIN, GOOD, BAD = 0, 1, 2


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= found
    return int(covered.sum())


def count_text(data: bytes) -> tuple[int, ...]:
    """The values of COUNTS for one text in UTF-8."""
    size = len(data)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def number_of(chars: bytes) -> int:
        return size - len(data.translate(None, chars))

    return (len(words), size - number_of(WHITE_SPACE + CONTINUATION), number_of(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), number_of(UPPER), number_of(LOWER), number_of(MARKS),
            data.count(b"!"))


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """COUNTS of every text; a null text has no words."""
    rows = [count_text(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts.cast(pa.binary())]
    columns = np.array(rows, dtype="i8").reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(columns[:, i]) for i in range(len(COUNTS))], names=list(COUNTS))


def base_failed() -> Column:
    """Too short, or more than half of it repeats itself."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def vote(rule: str) -> Column:
    """GOOD, BAD or ABSTAIN for one rule; a ratio over nothing abstains."""
    part, whole, good, bad = RULES[rule]
    over = F.col("n_upper") + F.col("n_lower") if whole == "n_letters" else F.col(whole)
    ratio = F.col(part) / F.nullif(over, F.lit(0))
    return F.when(ratio <= good, GOOD).when(ratio >= bad, BAD).otherwise(ABSTAIN)


def pattern() -> Column:
    """The votes of all rules as one number in base 3."""
    digits = [vote(rule) * 3**i for i, rule in enumerate(RULES)]
    return functools.reduce(operator.add, digits).cast("int")


def estimate(counts: dict[int, int], rounds: int = 200) -> np.ndarray:
    """Posterior probability of being good for every vote pattern, by expectation-maximisation.

    `counts` holds the number of documents per pattern. For good and for bad
    documents each rule has its own rate of bad votes. Weak priors, worth 20
    documents a rate, keep rates finite on small tables. The only limit on the rates is
    that a rule's rate on good documents is not above its rate on bad ones: where
    it would be, both take their common rate and the rule says nothing. So a bad
    vote never raises the posterior, and a rule may misfire on any share of good documents.
    """
    patterns = np.array(list(itertools.product((ABSTAIN, GOOD, BAD), repeat=len(RULES))))[:, ::-1]
    number = np.array([counts.get(i, 0) for i in range(len(patterns))], float)
    bad, said = patterns == BAD, patterns != ABSTAIN
    share_good, rate = 0.8, np.array([[0.02], [0.35]]) * np.ones(len(RULES))

    def posterior() -> np.ndarray:
        logs = [np.log(p) + (bad * np.log(r) + (said & ~bad) * np.log(1 - r)).sum(1)
                for p, r in zip((share_good, 1 - share_good), rate)]
        return 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))

    for _ in range(rounds):
        good = posterior()
        weights = np.stack([good, 1 - good]) * number
        prior = np.array([[0.4, 19.6], [7.0, 13.0]])
        bads, others = weights @ bad + prior[:, :1], weights @ (said & ~bad) + prior[:, 1:]
        rate = bads / (bads + others)
        rate = np.where(rate[0] > rate[1], bads.sum(0) / (bads + others).sum(0), rate)
        share_good = (weights[0].sum() + 8) / (number.sum() + 10)
    return posterior()


def judge(counted: DataFrame) -> DataFrame:
    """`counted` with `base_failed`, `probability` (of being good) and `kept`.

    `counted` has the columns of COUNTS and is read twice, so it should be a stored table.
    """
    seen = counted.filter(~base_failed()).groupBy(pattern().alias("votes")).count().collect()
    posterior = estimate({r["votes"]: r["count"] for r in seen})
    table = F.lit([float(p) for p in posterior])
    probability = F.element_at(table, pattern() + 1)
    return counted.withColumns({
        "base_failed": base_failed(),
        "probability": probability,
        "kept": ~base_failed() & (probability >= 0.5),
    })


def rate_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, COUNTS, base_failed, probability and kept.

    A null, empty or blank text has zero counts and fails the base rules. Repeated
    rows are rated as often as they occur. Other columns are ignored. An empty
    table gives an empty result.
    """
    ensure_on_workers(docs.sparkSession)
    counted = docs.select(F.col(id_column), text_counts(F.col(text_column)).alias("counts")).select(id_column, "counts.*")
    return judge(stored(counted, "quality-rules"))
