"""Deleting passages of whole lines that an earlier document, or place, has already.

Lines are hashed. From each line on, and back from each line, the shortest
window of lines with ``fewest_words`` words is taken; the smallest line hash in
it is its fingerprint (winnowing). A passage that occurs twice has the same
fingerprints in both places, so windows whose fingerprint stands in one place
only, nearly all in most corpora, need no comparison. The others are compared as
wholes, because a common line may first stand in other company: every window
that has an earlier equal is cut. Windows that overlap extend a match both ways,
and together they cover any repeated run of that many words, and nothing else.
The first place of a run has nothing earlier to match, so one copy stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagemart.llm.text import text_of, word_count
from usagemart.session import shared_dir


#: Lines with a word in one block. Work on a block grows with the square of it, work on a text with its number of blocks.
_BLOCK_LINES = 200


def _line_blocks(text: Column, lines_each: int) -> Column:
    """The text in pieces of so many lines that have a word, with the blank lines before them."""
    return F.regexp_extract_all(text, F.lit(rf"(?:[\x20\x09-\x0D]*+[^\n]++(?:\n|\z)){{1,{lines_each}}}+"), F.lit(0))


def _hashed_lines(text: Column, first: Column) -> Column:
    """hash, n_words and line number, counted from ``first``, of every line that has a word."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        F.xxhash64(line).alias("hash"), word_count(line).cast("int").alias("n_words"), (first + i).alias("line")))
    return F.filter(lines, lambda x: x["n_words"] > 0)


def _places(docs: DataFrame, reach: int, block_lines: int) -> DataFrame:
    """doc_id, places, skip and own, one row per block of lines.

    ``places`` has the ``own`` lines of the block after ``skip`` lines of the block before, and then lines of the one
    after it: up to ``reach`` on either side, so that every window that begins or ends in the block lies in one row.
    """
    pieces = docs.select("doc_id", _line_blocks(text_of(), max(block_lines, reach)).alias("pieces"))
    breaks = F.aggregate("pieces", F.array(F.lit(0)), lambda sums, piece: F.concat(
        sums, F.array(F.element_at(sums, -1) + F.length(piece) - F.length(F.replace(piece, F.lit("\n"), F.lit(""))))))
    # Zipped, not looked up by position: the optimizer would compute all breaks again for each piece.
    hashed = pieces.select("doc_id", F.zip_with("pieces", F.slice(breaks, 1, F.size("pieces")), _hashed_lines).alias("blocks"))
    none = F.slice(F.get("blocks", F.lit(0)), 1, 0)

    def with_neighbours(block: Column, k: Column) -> Column:
        before, after = F.when(k > 0, F.get("blocks", k - 1)), F.get("blocks", k + 1)
        before = F.coalesce(F.slice(before, F.greatest(F.size(before) - reach + 1, F.lit(1)), reach), none)
        return F.struct(F.concat(before, block, F.coalesce(F.slice(after, 1, reach), none)).alias("lines"),
                        F.size(before).alias("skip"), F.size(block).alias("own"))

    rows = hashed.select("doc_id", F.explode(F.transform("blocks", with_neighbours)).alias("b")).select("doc_id", "b.*")
    counted = F.aggregate("lines", F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x["n_words"])))
    return (rows.withColumn("before", counted)
                .select("doc_id", "skip", "own", F.transform("lines", lambda x, i: F.struct(
                    x["hash"].alias("hash"), x["line"].alias("line"), F.get("before", i).alias("before"),
                    F.get("before", i + 1).alias("upto"))).alias("places")))


def _windows(fewest_words: int) -> Column:
    """The distinct windows of a block's own lines: fingerprint and its place, hash of all lines, first and last line number."""
    def describe(window: Column) -> Column:
        least = F.array_min(F.transform(window, lambda x: F.struct(x["hash"].alias("hash"), x["line"].alias("line"))))
        first, last = F.element_at(window, 1), F.element_at(window, -1)
        return F.when(last["upto"] - first["before"] >= fewest_words, F.struct(
            least["hash"].alias("fingerprint"), least["line"].alias("at"),
            F.xxhash64(F.transform(window, lambda x: x["hash"])).alias("window"), first["line"].alias("first"), last["line"].alias("last")))

    # Each line has a word, so no window has more than ``fewest_words`` lines.
    def onward(x: Column, k: Column) -> Column:
        return F.filter(F.slice("places", F.col("skip") + k + 1, fewest_words), lambda y: y["before"] < x["before"] + fewest_words)

    def back(x: Column, k: Column) -> Column:
        i = F.col("skip") + k
        first = F.greatest(i + 2 - fewest_words, F.lit(1))
        return F.filter(F.slice("places", first, i + 2 - first), lambda y: y["upto"] > x["upto"] - fewest_words)

    own = F.slice("places", F.col("skip") + 1, F.col("own"))
    windows = F.concat(F.transform(own, onward), F.transform(own, back))
    return F.array_compact(F.array_distinct(F.transform(windows, describe)))


def repeated_lines(docs: DataFrame, fewest_words: int = 50, block_lines: int = _BLOCK_LINES) -> DataFrame:
    """doc_id and cut: the numbers of lines in passages that occur earlier; only documents with some.

    Long texts are handled in blocks of ``block_lines`` lines that overlap by a window; the result doesn't depend on it.
    """
    shared_dir(docs.sparkSession)
    placed = _places(docs, fewest_words - 1, block_lines)
    # A filter here would be moved below the arrays and compute them again for each of their elements.
    windows = (placed.select("doc_id", _windows(fewest_words).alias("windows")).checkpoint()
                     .select("doc_id", F.explode("windows").alias("w")).select("doc_id", "w.*"))

    def in_two_places(rows: DataFrame, key: str, place: str) -> DataFrame:
        """Keys that more than one place has, with the earliest of them."""
        where = F.struct("doc_id", place)
        return (rows.groupBy(key).agg(F.min(where).alias("earliest"), F.max(where).alias("latest"))
                    .where("earliest < latest").select(key, "earliest"))

    shared = windows.join(in_two_places(windows, "fingerprint", "at"), "fingerprint", "left_semi")
    later = (shared.join(in_two_places(shared, "window", "first"), "window")
                   .where(F.struct("doc_id", "first") != F.col("earliest")))
    return (later.select("doc_id", "first", "last").distinct().groupBy("doc_id")
                 .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("cut")))


def cut_repeated_lines(docs: DataFrame, fewest_words: int = 50, block_lines: int = _BLOCK_LINES) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with clean_text, the text without repeated passages, and n_cut_lines.

    Earlier means a smaller ``doc_id``, or a place nearer the start of the same
    text. A text whose lines are all repeated becomes empty; null stays null.
    Rows that repeat a ``doc_id`` are treated alike, so none counts as earlier.
    """
    cut = repeated_lines(docs, fewest_words, block_lines).withColumnRenamed("doc_id", "of")
    lines = docs.select(F.struct("*").alias("doc")).join(cut, F.col("doc.doc_id") == F.col("of"), "left")
    lines = lines.select("doc", "cut", F.when(F.col("cut").isNotNull(), F.split("doc.text", "\n")).alias("lines"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut"), lambda i: F.get("lines", i))
    return lines.select("doc", F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("clean_text"),
                        F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).alias("n_cut_lines"))
