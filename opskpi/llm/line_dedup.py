"""Removes lines that repeat, exactly or with one edit, an earlier line of the corpus.

Deletion neighbourhood: two lines are within one edit (a character replaced,
inserted or deleted) only if deleting one character from either, or from the
longer, gives equal texts. So every line emits its one-deletion variants as
hashed keys, equal keys meet in a join, the edit distance is verified, and the
earliest line stays.

Two properties keep the join small without losing a pair. Equal lines are one
line from the start. And a single edit leaves either the first or the second
half of a line as it was, so a line emits variants only of the half that may
differ, and only if another line shares the other half.

Every variant is compared with the earliest line that has it, never with all, so
a variant shared by many lines costs one row for each. Only DataFrame functions are used.

The work grows with the length of a line, not with its square: a long half is cut into pieces
that are hashed once, and deleting a character makes only the piece that held it anew. The
edit is verified by deleting the characters that made two variants equal and comparing what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.llm.storage import stored

MIN_NEAR_CHARS = 20
MIN_PIECE = 256  # characters; shorter halves are one piece
HASH = ["h1", "h2"]


def _half_keys(line: Column, size: Column, min_chars: int) -> Column:
    """Structs (side, size, is_shorter, key): each half of a line, as it is when the shorter line of a pair has `size` or `size - 1` characters."""
    keys = []
    for shorter in (size, size - 1):
        head = F.floor(shorter / 2).cast("int")
        tail = (shorter - head).cast("int")
        keys += [F.struct(F.lit(side).alias("side"), shorter.alias("size"), (shorter == size).alias("is_shorter"), F.xxhash64(F.lit(side), shorter, half).alias("key"))
                 for side, half in (("head", F.left(line, head)), ("tail", F.right(line, tail)))]
    return F.when(size > min_chars, F.array(*keys))


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc", F.posexplode(F.split("text", "\n")).alias("pos", "line"))


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line that is not blank: doc, pos, two hashes of the line, and its half keys."""
    lines = _lines(docs).filter(F.btrim("line", F.lit(" \t\r\f\v")) != "")
    return lines.select("doc", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
                        _half_keys(F.col("line"), F.length("line"), min_chars).alias("halves"))


def _pieces(text: Column, chars: Column) -> Column:
    """A text cut into pieces of `chars` characters."""
    pattern = F.concat(F.lit("(?s).{1,"), chars.cast("string"), F.lit("}"))
    return F.when(F.length(text) <= chars, F.array(text)).otherwise(F.regexp_extract_all(text, pattern, F.lit(0)))


def _piece_hash(piece: Column, place: Column) -> Column:
    return F.when(piece == "", F.lit(0).cast("long")).otherwise(F.xxhash64(place, piece))


def _text_hash(pieces: Column) -> Column:
    """The hash of a text, from the hashes of its pieces."""
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _variants(candidates: DataFrame) -> DataFrame:
    """(variant, first, at, kind) from candidate lines and the half each shares with another line; `at` is the deleted character.

    Between lines of equal size ("same") the deleted place is part of the key, as the edit
    replaced a character there. Otherwise the variants of the "longer" line meet the shorter line as it is ("whole").
    """
    head = F.floor(F.col("size") / 2).cast("int")
    is_head = F.col("side") == "head"
    rest = F.when(is_head, F.substring("line", head + 1, F.length("line"))).otherwise(
        F.left("line", (F.length("line") - (F.col("size") - head)).cast("int")))
    chars = F.greatest(F.lit(MIN_PIECE), F.ceil(F.sqrt("size") / 4)).cast("int")
    rows = candidates.select("first", "key", "is_shorter", "shorter", "longer", F.when(is_head, head).otherwise(0).alias("skipped"),
                             chars.alias("chars"), rest.alias("rest"))
    hashes = F.transform(_pieces(F.col("rest"), F.col("chars")), _piece_hash)
    whole = rows.filter("is_shorter and longer > 0").select(
        F.xxhash64("key", F.lit(0), _text_hash(hashes)).alias("variant"), "first", F.lit(0).alias("at"), F.lit("whole").alias("kind"))

    # Behind a deleted character, the pieces are those of the text that starts one character later.
    pieces = _pieces(F.col("rest"), F.col("chars"))
    later = F.when(F.length("rest") > F.col("chars"), _pieces(F.substring("rest", F.lit(2), F.length("rest")), F.col("chars")))
    hashed = F.struct(pieces.alias("pieces"), F.transform(pieces, _piece_hash).alias("before"), F.transform(later, _piece_hash).alias("behind"))
    cut = rows.filter((F.length("rest") > 0) & (~F.col("is_shorter") | (F.col("shorter") > 1))).select(
        "first", "key", "is_shorter", "skipped", "chars", F.inline(F.array(hashed)))  # a generator computes the hashes once

    def step(piece: Column, place: Column) -> Column:
        around = _text_hash(F.slice("before", F.lit(1), place)).bitwiseXOR(_text_hash(F.slice("behind", place + 2, F.size("pieces"))))
        following = F.coalesce(F.left(F.get("pieces", place + 1), F.lit(1)), F.lit(""))
        return F.struct(piece.alias("piece"), place.alias("place"), F.coalesce(around, F.lit(0).cast("long")).alias("around"),
                        following.alias("following"))

    steps = cut.select("first", "key", "is_shorter", "skipped", "chars", F.explode(F.transform("pieces", step)).alias("step")).select(
        "first", "key", "is_shorter", (F.col("skipped") + F.col("step.place") * F.col("chars")).alias("skipped"), "step.*")

    def without(i: Column) -> Column:
        piece = F.concat(F.substring("piece", F.lit(1), i - 1), F.substring("piece", i + 1, F.length("piece")), "following")
        at = F.col("skipped") + i
        text = F.col("around").bitwiseXOR(_piece_hash(piece, F.col("place")))
        return F.struct(F.xxhash64("key", F.when(F.col("is_shorter"), at).otherwise(0), text).alias("variant"), at.alias("at"))

    deleted = steps.select("first", "is_shorter", F.explode(F.transform(F.sequence(F.lit(1), F.length("piece")), without)).alias("v"))
    kind = F.when(F.col("is_shorter"), "same").otherwise("longer")
    return deleted.select("v.variant", "first", "v.at", kind.alias("kind")).unionByName(whole)


def _without(line: str, at: str) -> Column:
    return F.when(F.col(at) == 0, F.col(line)).otherwise(
        F.concat(F.substring(line, F.lit(1), F.col(at) - 1), F.substring(line, F.col(at) + 1, F.length(line))))


def _near_repeats(distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """(first, earlier): distinct lines that are one edit away from an earlier line."""
    halves = distinct.select("first", F.explode("halves").alias("half")).select("first", "half.*")
    shared = halves.groupBy("key").agg(
        F.count_if("is_shorter").alias("shorter"), F.count_if(~F.col("is_shorter")).alias("longer")).filter(
        "shorter > 1 or (shorter = 1 and longer > 0)")
    wanted = stored(halves.join(shared, "key"), "shared-halves")
    texts = _lines(docs).join(wanted.select("first.doc", "first.pos").distinct(), ["doc", "pos"], "left_semi").select(
        F.struct("doc", "pos").alias("first"), "line")
    texts = stored(texts.dropDuplicates(["first"]), "near-lines")
    variants = stored(_variants(wanted.join(texts, "first")), "line-variants")
    is_whole, place = F.col("kind") == "whole", F.struct(F.col("first").alias("line"), "at")
    earliest = variants.groupBy("variant").agg(
        F.min(F.when(is_whole, place)).alias("whole"), F.min(F.when(~is_whole, place)).alias("cut"), F.count("*").alias("n"))
    partner = F.when(F.col("kind") == "longer", F.col("whole")).otherwise(F.col("cut"))
    pairs = variants.join(earliest.filter("n > 1"), "variant").select("first", "at", partner.alias("earlier")).filter("earlier.line < first")
    compared = pairs.groupBy("first", F.col("earlier.line").alias("earlier")).agg(F.min(F.struct("at", F.col("earlier.at").alias("earlier_at"))).alias("cut"))
    near = compared.select("first", "earlier", "cut.*").join(texts, "first").join(texts.toDF("earlier", "earlier_line"), "earlier").filter(
        _without("line", "at") == _without("earlier_line", "earlier_at"))
    return near.groupBy("first").agg(F.min("earlier").alias("earlier"))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_near_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """The lines to remove: doc_id, line (from 0), and the earlier line they repeat, as first_doc_id and first_line.

    "Earlier" goes by document id, then by place. Blank lines are never repeats.
    Lines of at most `min_near_chars` characters must be equal to count. Null and empty
    texts have no lines. Lines of any length are compared in full. Ids must be unique integers; rows that repeat an id count as one.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    lines = stored(_occurrences(docs, min_near_chars), "lines")
    distinct = stored(lines.groupBy(*HASH).agg(
        F.min(F.struct("doc", "pos")).alias("first"), F.any_value("halves").alias("halves")), "distinct-lines")
    near = _near_repeats(distinct, docs)
    known = distinct.select(*HASH, "first").join(near, "first", "left")
    original = F.coalesce("earlier", "first")
    return lines.join(known, HASH).filter(F.struct("doc", "pos") != original).select(
        F.col("doc").alias("doc_id"), F.col("pos").alias("line"),
        original["doc"].alias("first_doc_id"), original["pos"].alias("first_line")).distinct()


def removed_per_document(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_lines and removed_lines, the sorted numbers of its repeated lines."""
    removed = repeats.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
    sizes = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return sizes.join(removed, "doc_id", "left").withColumn(
        "removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))


def without_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """`docs` with the repeated lines cut out of `text`; documents that lose all their words that way are dropped.

    A column `n_chars`, where there is one, follows the new text.
    """
    removed = repeats.groupBy("doc_id").agg(F.collect_set("line").alias("_removed"))
    joined = docs.join(removed, "doc_id", "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_removed", i)), "\n")
    cut = joined.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_removed").isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType)))
    return cut.filter(F.col("_removed").isNull() | (F.btrim("text", F.lit(" \t\r\f\v\n")) != "")).select(*docs.columns)
