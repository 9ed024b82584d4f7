"""Near-duplicate documents by an inverted join of MinHash coordinates.

Two documents are linked when their sets of five-word shingles are at least 75 %
alike. The steps:

1. Every text becomes its shingle set, a key of that set, and a signature of
   `COORDINATES` MinHash values. Texts with equal sets are one class from here on.
2. Each class is posted under each coordinate-value pair of its signature. Linked
   classes agree in about three quarters of the coordinates, so pairs that agree
   in fewer than `MIN_MATCHES` are out (linked ones fall short about once in a
   million). Values that only one class has are dropped at once.
3. Prefix: with its values ordered from rare to frequent, a class with m shared
   values needs only the first m - MIN_MATCHES + 1, as two classes that agree in
   MIN_MATCHES places must meet in one of them. Long lists of frequent values,
   such as those of a widespread passage, are skipped this way.
4. Every member of a posting list is compared with the list's first member, which
   is linear however long the list is. Classes that are thereby linked to it need
   no comparison with each other: they are in one component already.
5. Where a list still holds several components, many documents may share a passage and yet
   not be alike. Their shingles are ranked from rare to common. Two alike sets share one of the
   rarest quarter of each (the rest is too small for what they must share), so:
   - classes that share a shingle there which at most COMMON classes have are a pair;
   - any other alike pair shares common shingles only, which takes two classes that consist
     mostly of them. Those meet the smallest such class of their list, and only the ones that stay
     outside its component, though their common part is large enough, meet the rest of the list.
     Such a pair becomes a row only in the first list the two share, and only if parity sketches
     (one bit per bucket of shingles, so that the bits that differ tell how many
     shingles do) leave it possible that they are alike.
6. Candidates must agree in MIN_MATCHES coordinates, then pass the exact
   comparison of full shingle sets. Links join into components.
"""

from __future__ import annotations

import functools
import operator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.functions.workers import ensure_on_workers
from opskpi.llm.components import connected_components
from opskpi.llm.hot_groups import with_least
from opskpi.llm.storage import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 75
COORDINATES = 48
MIN_MATCHES = 22
COMMON = 50
PARITY_BITS = 1024
PARITY = [f"parity{i}" for i in range(PARITY_BITS // 64)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(7).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    words = data.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed + h[i:len(words) - width + 1 + i]) * _BASE
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray, block: int = 4096) -> np.ndarray:
    """For each coordinate, 32 bits of the shingle whose rehash is smallest."""
    best = np.full(COORDINATES, np.iinfo(np.uint64).max)
    value = np.zeros(COORDINATES, np.uint64)
    for start in range(0, len(found), block):
        part = found[start:start + block]
        rehashed = _FACTORS[:, None] * part
        at = rehashed.argmin(axis=1)
        lowest = rehashed[np.arange(COORDINATES), at]
        better = lowest < best
        best[better], value[better] = lowest[better], part[at[better]]
    return (value & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)


def parity(found: np.ndarray) -> np.ndarray:
    """Whether each of PARITY_BITS buckets holds an odd number of shingles, as 64-bit integers."""
    odd = np.bincount((found >> np.uint64(40)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8")


@F.arrow_udf(T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
                           T.StructField("signature", T.ArrayType(T.IntegerType())),
                           T.StructField("parity", T.ArrayType(T.LongType()))]))
def sketch(texts: pa.Array) -> pa.Array:
    """Size and key of each shingle set, its signature and its parity sketch (null for an empty set)."""
    sizes, keys, signatures, parities = [], [], [], []
    for t in texts.cast(pa.binary()):
        found = shingles(t.as_buffer().to_pybytes()) if t.is_valid else np.zeros(0, np.uint64)
        sizes.append(len(found))
        keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
        signatures.append(signature(found) if len(found) else None)
        parities.append(parity(found) if len(found) else None)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.list_(pa.int32())),
         pa.array(parities, pa.list_(pa.int64()))],
        names=["n_shingles", "set_key", "signature", "parity"])


@F.arrow_udf(T.BinaryType())
def packed_shingles(texts: pa.Array) -> pa.Array:
    """The full shingle set of each text, packed for the exact comparison."""
    return pa.array([shingles(t.as_buffer().to_pybytes()).tobytes() for t in texts.cast(pa.binary())], pa.binary())


@F.arrow_udf(T.ArrayType(T.LongType()))
def listed_shingles(texts: pa.Array) -> pa.Array:
    """The full shingle set of each text as an array."""
    return pa.array([shingles(t.as_buffer().to_pybytes()).view(np.int64) for t in texts.cast(pa.binary())], pa.list_(pa.int64()))


@F.arrow_udf(T.BooleanType())
def alike(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two packed sets share at least MIN_PERCENT of their union."""
    out = []
    for a, b in zip(left, right):
        x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * both >= MIN_PERCENT * (len(x) + len(y) - both))
    return pa.array(out, pa.bool_())


def _prefix_posts(classes: DataFrame) -> DataFrame:
    """(key, doc, keys): each class under all the rare coordinate-value pairs in which it must meet a partner."""
    coordinate = F.shiftleft(F.col("pos").cast("long"), 32)
    posts = classes.select("doc", F.posexplode("signature")).select(
        "doc", (coordinate + F.col("col").cast("long") + F.lit(2**31)).alias("key"))
    shared = posts.groupBy("key").count().filter("count > 1")
    ranked = posts.join(shared, "key").groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("count", "key"))).alias("keys"))
    prefix = F.slice("keys", F.lit(1), F.size("keys") - MIN_MATCHES + 1)
    return ranked.filter(F.size("keys") >= MIN_MATCHES).select("doc", prefix.key.alias("keys")).select(
        "doc", "keys", F.explode("keys").alias("key"))


def _may_be_alike() -> Column:
    """False only for pairs whose parity sketches differ more than those of alike sets ever do.

    Alike sets of a and b shingles differ in at most (a + b) * (1 - t) / (1 + t) of them
    for a similarity t. Each of those flips a random bit, so the flipped bits that remain
    have a known mean and variance; five standard deviations above the mean are let through.
    """
    least = MIN_PERCENT / 100
    differ = (F.col("n_shingles") + F.col("other_n_shingles")) * ((1 - least) / (1 + least))
    fade = F.exp(differ * (-2 / PARITY_BITS))
    variance = PARITY_BITS / 4 * (1 - fade * fade) - differ * fade * fade
    most = PARITY_BITS / 2 * (1 - fade) + 5 * F.sqrt(F.greatest(variance, F.lit(0.0)))
    return functools.reduce(operator.add, [F.bit_count(F.col(p).bitwiseXOR(F.col(f"other_{p}"))) for p in PARITY]) <= most + 1


def _links(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) that agree in enough coordinates and whose full sets are alike."""
    signatures = classes.select("doc", "signature")
    matches = F.size(F.filter(F.arrays_zip("x", "y"), lambda z: z.x == z.y))
    near = stored(
        pairs.join(signatures.toDF("a", "x"), "a").join(signatures.toDF("b", "y"), "b")
        .filter(matches >= MIN_MATCHES).select("a", "b"), "near-pairs")
    needed = near.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    sets = stored(docs.join(needed, "doc", "left_semi").select("doc", packed_shingles("text").alias("shingles")), "near-sets")
    with_sets = near.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return with_sets.filter(alike("x", "y")).select("a", "b")


def _ranked(apart: DataFrame, docs: DataFrame) -> DataFrame:
    """Per class of `apart`: its rare shingles that an alike class may have to share, and how many common ones it has.

    `n_rarest` shingles of a set are so many that no alike set can miss them all. Classes that share
    no shingle with another class are left out.
    """
    members = apart.select("doc", "component", "n_shingles").distinct()
    sets = stored(
        docs.join(members, "doc", "left_semi").select("doc", listed_shingles("text").alias("shingles")), "apart-sets")
    each = sets.select("doc", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").count().filter("count > 1")
    shared = each.join(counts, "shingle").groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("count", "shingle"))).alias("shared"))
    n_rarest = F.floor(F.col("n_shingles") * (100 - MIN_PERCENT) / 100) + 1
    n_own = F.col("n_shingles") - F.size("shared")
    rarest = F.slice("shared", F.lit(1), F.greatest(n_rarest - n_own, F.lit(0)).cast("int"))
    n_common = F.size(F.filter("shared", lambda s: s["count"] > COMMON))
    return stored(
        members.join(shared, "doc").select(
            "doc", "component", F.filter(rarest, lambda s: s["count"] <= COMMON)["shingle"].alias("rare"),
            n_common.alias("n_common"), (F.col("n_shingles") - n_common < n_rarest).alias("mostly_common")), "ranked")


def _sharing_rare(ranked: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components with a rare shingle in common; COMMON bounds each group."""
    groups = ranked.select(F.explode("rare").alias("shingle"), "doc", "component").groupBy("shingle").agg(
        F.collect_set(F.struct("doc", "component")).alias("members"))
    pairs = groups.select(F.explode("members").alias("one"), "members").select("one", F.explode("members").alias("other"))
    return pairs.filter("one.doc < other.doc AND one.component != other.component").select(
        F.col("one.doc").alias("a"), F.col("other.doc").alias("b")).distinct()


def _large_enough(n: Column, other_n: Column, n_common: Column) -> Column:
    """Whether sets of two sizes can be alike if they share at most `n_common` shingles."""
    return MIN_PERCENT * (n + other_n) <= (100 + MIN_PERCENT) * n_common


def _placed(posts: DataFrame, links: DataFrame) -> DataFrame:
    """`posts` with the component that `links` give each class, itself where it has none."""
    labels = connected_components(links).select(F.col("node").alias("doc"), "component")
    return posts.join(labels, "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    `component_id` is the smallest id that links can reach, the document's own
    included, and `kept` marks the document that has it. Null and empty texts have no
    shingles and link with nothing. Other columns are ignored. Ids must be unique
    integers; repeated rows of one id come back as often, in the same component.
    """
    ensure_on_workers(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    sketches = stored(docs.select("doc", sketch("text").alias("s")).select("doc", "s.*"), "sketches")
    classes = stored(
        sketches.filter("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("doc", "n_shingles", "signature", "parity")).alias("first"))
        .select("set_key", "first.*"), "classes")
    posts = stored(_prefix_posts(classes), "posts")
    with_head = with_least(posts.select("key", "doc"), "key", "doc", head=F.col("doc"))
    first_pairs = with_head.filter("doc != head").select(F.col("head").alias("a"), F.col("doc").alias("b")).distinct()
    links = stored(_links(first_pairs, classes, docs), "links")

    # Lists that hold several components.
    sizes = classes.select("doc", "n_shingles")
    placed = _placed(posts.join(sizes, "doc"), links)
    apart = stored(
        with_least(placed, "key", "doc", low=F.col("component"), high=-F.col("component")).filter("low != -high").drop("low", "high"),
        "apart-posts")
    ranked = _ranked(apart, docs)
    mostly_common = with_least(
        apart.join(ranked.filter("mostly_common").select("doc", "n_common"), "doc"), "key", "doc",
        smallest=F.struct("n_shingles", "doc", "component"))
    left = stored(
        mostly_common.filter(_large_enough(F.col("n_shingles"), F.col("smallest.n_shingles"), F.col("n_common"))), "common-posts")
    smallest_pairs = left.filter("component != smallest.component").select(
        F.least("doc", "smallest.doc").alias("a"), F.greatest("doc", "smallest.doc").alias("b"))
    links = links.unionByName(stored(
        _links(_sharing_rare(ranked).unionByName(smallest_pairs).distinct(), classes, docs), "links"))

    # Members that are still outside the component of their list's smallest member meet the rest of that list.
    bits = [F.col("parity")[i].alias(p) for i, p in enumerate(PARITY)]
    left = with_least(
        _placed(left.drop("component", "smallest"), links), "key", "doc", smallest=F.struct("n_shingles", "doc", "component"))
    left = stored(left.join(classes.select("doc", *bits), "doc"), "placed-posts")
    is_outside = F.col("component") != F.col("smallest.component")
    others = left.select("key", is_outside.alias("other_outside"), *[
        F.col(c).alias(f"other_{c}") for c in ["doc", "keys", "component", "n_shingles", "n_common", *PARITY]])
    # Two outsiders would meet twice.
    once = ~F.col("other_outside") | (F.col("other_doc") > F.col("doc"))
    first_shared = F.array_min(F.array_intersect("keys", "other_keys")) == F.col("key")
    enough = _large_enough(F.col("n_shingles"), F.col("other_n_shingles"), F.least("n_common", "other_n_common"))
    rest = left.filter(is_outside).join(others, "key").filter(
        (F.col("component") != F.col("other_component")) & once & enough & _may_be_alike() & first_shared).select(
        F.least("doc", "other_doc").alias("a"), F.greatest("doc", "other_doc").alias("b")).distinct()
    final = connected_components(links.unionByName(stored(_links(rest, classes, docs), "links")))

    of_class = classes.join(final, classes["doc"] == final["node"], "left").select(
        "set_key", F.coalesce("component", "doc").alias("component"))
    component = F.coalesce("component", "doc")
    return sketches.select("doc", "n_shingles", "set_key").join(of_class, "set_key", "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"), (component == F.col("doc")).alias("kept"))
