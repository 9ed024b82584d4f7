"""Groups of spelling variants: rare words that are one edit away from a frequent one.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Near words are found through an index of grams of varying length:

1. Each word has three anchors: its start, and a third and two thirds into it. The gram at
   an anchor starts with one character and grows while it is frequent, up to the next anchor.
   The gram dictionary holds the frequent ones only. A gram is frequent above
   a share of all words, so there are at most `1 / share` of each length at an anchor, and
   the dictionary can be broadcast whatever the number of words.
2. The grams of a word do not overlap, so one edit affects at most one of them. Near words
   therefore stand together in the lists of at least two grams. Words are posted under each
   pair of their grams, which merges every two lists where they are written.
3. Words that meet in a merged list are verified by their edit distance.

Lengths differ by at most one. A word is looked up among words of its own length and of one
character less, with the grams after the edit shifted by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.functions.workers import ensure_on_workers
from opskpi.llm.storage import stored

MIN_CHARS = 7
MIN_COUNT = 2
TIMES_MORE = 10
FREQUENT_SHARE = 1 / 20_000
MIN_FREQUENT = 16
MAX_GRAM = 8
END = "\n"
_RUN = re.compile(rb"[A-Za-z\xc0-\xff]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_HELD_WORDS = 500_000


# ------------------------------------------------------------------ words of documents

def count_words(docs: DataFrame) -> DataFrame:
    """word and n over the whole texts of `docs` (text): runs of Latin letters, A-Z lower-cased. Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def found() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(_RUN.findall(text.as_py().encode("latin-1", "replace").translate(_LOWER)))
                if len(counts) > _HELD_WORDS:
                    yield found()
                    counts.clear()
        yield found()

    texts = docs.select("text").filter(F.col("text").isNotNull())
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# ------------------------------------------------------------------ grams

def anchors(chars: int) -> list[tuple[int, int]]:
    """Start and greatest length of the gram at each anchor of a word with so many characters (its end mark counts)."""
    cuts = [0, chars // 3, 2 * chars // 3, chars + 1]
    return [(a, min(b - a, MAX_GRAM)) for a, b in zip(cuts, cuts[1:])]


def gram(marked: str, start: int, longest: int, frequent: set[str]) -> str:
    """The gram at `start`: it grows while it is frequent."""
    size = 1
    while size < longest and marked[start:start + size] in frequent:
        size += 1
    return marked[start:start + size]


def merged_lists(word: str, frequent: set[str], chars: int) -> list[tuple[str, str]]:
    """Keys of the merged lists that hold words of `chars` characters near `word`, each with the gram left out.

    An edit in the last third leaves the first two grams, one in the middle the outer two, one in
    the first third the last two. Grams behind the edit are shifted if `word` is longer.
    """
    marked, shift = word + END, len(word) - chars
    ahead = [gram(marked, start, longest, frequent) for start, longest in anchors(chars)]
    behind = [gram(marked, start + shift, longest, frequent) for start, longest in anchors(chars)] if shift else ahead
    pairs = ((ahead[0], ahead[1], ""), (ahead[0], behind[2], ahead[1]), (behind[1], behind[2], ahead[0]))
    return [(f"{chars}:{third}:{len(a)}:{a}{b}", left_out) for third, (a, b, left_out) in enumerate(pairs)]


def frequent_grams(words: DataFrame, share: float = FREQUENT_SHARE) -> set[str]:
    """Grams that start at an anchor of more than `share` of all words."""
    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(
                (word + END)[start:start + size] for word in batch.column(0).to_pylist()
                for start, longest in anchors(len(word)) for size in range(1, longest))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["gram", "n"])

    least = max(MIN_FREQUENT, words.count() * share)
    counted = words.select("word").mapInArrow(starts, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r.gram for r in counted.filter(F.col("n") > least).select("gram").toLocalIterator()}


# ------------------------------------------------------------------ near words

def near_words(words: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Every pair of near words of `words` (word, n) once: a, n_a, b, n_b.

    Words must be distinct and have three characters at least.
    """
    ensure_on_workers(words.sparkSession)
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, share))

    def post(shorter: bool):
        def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(key, left_out, i) for i, word in enumerate(batch.column(0).to_pylist())
                        for chars in ((len(word), len(word) - 1) if shorter else (len(word),))
                        if chars >= 3 for key, left_out in merged_lists(word, frequent.value, chars)]
                keys, left_out, at = zip(*rows) if rows else ((), (), ())
                taken = batch.take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(left_out, pa.string()), *taken.columns],
                                                 ["key", "left_out", "word", "n"])
        return words.select("word", "n").mapInArrow(posted, "key string, left_out string, word string, n long")

    listed = post(shorter=False).select("key", F.col("left_out").alias("x"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    asked = post(shorter=True).select("key", F.col("left_out").alias("y"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    once = (F.length("a") > F.length("b")) | (F.col("a") > F.col("b"))
    found_before = (F.col("x") == F.col("y")) & (F.col("x") != "")
    near = F.levenshtein("a", "b", 1) == 1
    return asked.join(listed, "key").filter(once & ~found_before & near).select("a", "n_a", "b", "n_b")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: the last word that its forms lead to. Each round doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        "spelling-roots")
        steps = joined.select("word", "root")
        if joined.filter("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, times_more: int = TIMES_MORE) -> DataFrame:
    """One row per word of `words` (word, n): word, n, n_near, form, form_n and root.

    `form` is the most frequent near word (of equals the first in code-point order), if it occurs at least `times_more`
    times as often; `root` follows forms to the last. Words of fewer than `min_chars` characters or
    `min_count` occurrences are left out, as are nulls; repeated words are added up. Long words are compared in
    full, other columns are ignored, and an empty table gives no rows.
    """
    if min_chars < 3 or times_more <= 1:
        raise ValueError("words need three characters at least, and forms must be more frequent than their words")
    counted = words.groupBy("word").agg(F.sum("n").alias("n"))
    kept = stored(counted.filter((F.length("word") >= min_chars) & (F.col("n") >= min_count)), "spelling-words")
    pairs = near_words(kept)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("minus_n"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("minus_n"), F.col("a").alias("word")).alias("near")))).alias("p"))
    best = both.select("p.*").groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    is_form = -F.col("near.minus_n") >= times_more * F.col("n")
    judged = stored(kept.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near.word")).alias("form"), F.when(is_form, -F.col("near.minus_n")).alias("form_n")), "spelling-forms")
    roots = _roots(judged.filter(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
