"""Removing passages of several lines that occur in more than one place of a corpus.

Two kinds of runs of lines are compared:

* From every line the shortest run that reaches ``ENOUGH_WORDS`` words, and the shortest
  one that ends there.  Together they cover every line of every repeated passage of that
  many words, however few lines it has.
* Chunks of at least two lines, cut at places that depend only on the lines around them,
  so that the same passage is cut alike wherever it stands.  They find shorter passages.
  A rolling hash runs over the hashes of two neighbouring lines; a chunk ends where it is
  smaller than at the lines before and after.  A second set ends where it is larger.

Of all places with the same run the first one (by document id, missing ids last, then line)
keeps it.  Hashes only name the runs that may be repeated.  Overlapping ones with the same
first place are put together, and the text of that place is compared with each copy before
anything is removed, but for white space at the ends of lines.  A line leaves a document only if an earlier
place has the same line, so the first place of every line stays.  A run that overlaps its
own first place is no second copy and stays.

Blank lines belong to the line before them and leave with it.  A null text stays null.
Rows with the same id and text count as one document.  The time grows with the lines of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.words import SPACES, let, words
from farebox.session import materialize

ENOUGH_WORDS = 50
# Line feeds before a line that is not blank.
LINE_END = r"\n(?=[ \t\x0B\f\r]*+[^ \t-\r])"


def lines_of(text: Column) -> Column:
    """The lines of a text, each with the blank lines after it."""
    return F.split(text, LINE_END)


def bare(lines: Column) -> Column:
    return F.rtrim(lines, F.lit(SPACES))


def passage(lines: Column, first: Column, last: Column) -> Column:
    """The text of some lines, as copies of it are compared."""
    return F.array_join(F.transform(F.slice(lines, first + 1, last - first + 1), bare), "\n")


def runs_of(text: Column) -> Column:
    """Runs of lines to compare: ``first_line`` and ``last_line`` (from 0), and a ``hash`` of their text."""

    def runs(lines: Column) -> Column:
        # More words than enough make no difference to where a run ends.
        sizes = F.transform(lines, lambda line: F.least(F.size(words(line)), F.lit(ENOUGH_WORDS)))
        hashes = F.transform(lines, lambda line: F.xxhash64(bare(line)))
        return let(F.struct(sizes.alias("sizes"), hashes.alias("hashes")), lambda x: let(
            F.struct(
                F.transform(x["hashes"], lambda h, i: F.xxhash64(F.get(x["hashes"], i - 1), h)).alias("rolled"),
                F.flatten(F.transform(x["sizes"], lambda size, i: F.array_repeat(i, size))).alias("line_of_word"),
            ),
            lambda y: F.transform(
                F.array_union(
                    F.array_union(
                        chunks(x["sizes"], y["rolled"]), let(F.transform(y["rolled"], F.bitwise_not), lambda other: chunks(x["sizes"], other))
                    ),
                    F.array_union(*shortest(y["line_of_word"])),
                ),
                lambda run: described(x["hashes"], run),
            ),
        ))

    def span(first: Column, last: Column) -> Column:
        """The first line and how many follow it in one number, which makes sets of them fast.

        With both line numbers, runs of equal length would share few hash codes.
        """
        return first.cast("long") * (1 << 32) + (last - first)

    def shortest(line: Column) -> tuple[Column, Column]:
        """The shortest runs with enough words from each line, and up to each line."""
        reach = ENOUGH_WORDS - 1
        onward = F.transform(line, lambda at, k: F.when(~F.get(line, k - 1).eqNullSafe(at), span(at, F.get(line, k + reach))))
        back = F.transform(line, lambda at, k: F.when(~F.get(line, k + 1).eqNullSafe(at), span(F.get(line, k - reach), at)))
        return F.array_compact(onward), F.array_compact(back)

    def chunks(sizes: Column, rolled: Column) -> Column:
        def is_end(i: Column) -> Column:
            here = F.get(rolled, i)
            least = (here < F.get(rolled, i - 1)) & (here < F.get(rolled, i + 1))
            long = F.get(sizes, i) >= ENOUGH_WORDS
            return F.coalesce(least, F.lit(False)) | long | F.coalesce(F.get(sizes, i + 1) >= ENOUGH_WORDS, F.lit(True))

        found = F.filter(F.sequence(F.lit(0), F.size(sizes) - 1), is_end)
        return let(found, lambda ends: F.array_compact(F.transform(ends, lambda end, k: let(
            F.coalesce(F.get(ends, k - 1) + 1, F.lit(0)), lambda first: F.when(end > first, span(first, end))
        ))))

    def described(hashes: Column, run: Column) -> Column:
        first = F.shiftright(run, 32).cast("int")
        last = first + (run % (1 << 32)).cast("int")
        hashed = F.xxhash64(F.slice(hashes, first + 1, last - first + 1))
        return F.struct(first.alias("first_line"), last.alias("last_line"), hashed.alias("hash"))

    return let(lines_of(text), runs)


def repeated_runs(runs: DataFrame) -> DataFrame:
    """Stretches of lines that may be copies: ``row``, ``first_line``, ``last_line``, and ``kept``, the first place.

    ``runs`` has ``doc_id``, ``row``, ``first_line``, ``last_line`` and ``hash``.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "first_line", "last_line")
    firsts = runs.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("places")).filter("places > 1")
    overlaps = (F.col("row") == F.col("kept.row")) & (F.col("first_line") <= F.col("kept.last_line"))
    copies = runs.join(firsts, "hash").filter(~overlaps).select(
        "row", "first_line", "last_line", F.col("kept.doc_id").alias("kept_id"), F.col("kept.row").alias("kept_row"),
        (F.col("first_line") - F.col("kept.first_line")).alias("shift"),
    )
    # At most a few runs start at each line of a document.
    same = ["row", "kept_id", "kept_row", "shift"]
    in_order = Window.partitionBy(*same).orderBy("first_line", "last_line")
    apart = F.col("first_line") > F.max("last_line").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = copies.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
    stretches = stretches.withColumn("stretch", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return stretches.groupBy(*same, "stretch").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")).select(
        "row", "first_line", "last_line", "kept_id", "kept_row", (F.col("first_line") - F.col("shift")).alias("kept_line")
    )


def with_first_texts(copies: DataFrame, texts: DataFrame) -> DataFrame:
    """Per ``row`` its ``copies``: the first and last line of each, and the text of the place that keeps it."""
    length = (F.col("last_line") - F.col("first_line")).alias("more_lines")
    asked = copies.groupBy("kept_row", "kept_id").agg(F.collect_set(F.struct("kept_line", length)).alias("asked"))
    own = F.col("doc_id").eqNullSafe(F.col("kept_id"))
    cut = let(lines_of(F.col("text")), lambda lines: F.transform("asked", lambda a: F.struct(
        a["kept_line"].alias("from_line"), a["more_lines"].alias("more"),
        passage(lines, a["kept_line"], a["kept_line"] + a["more_lines"]).alias("passage"),
    )))
    # Joined by row alone, as in the removal, so that Spark shuffles the texts once for both.
    first_texts = texts.join(asked, F.col("row") == F.col("kept_row")).select(F.col("kept_row").alias("owner"), F.inline(F.when(own, cut)))
    same = (F.col("kept_row") == F.col("owner")) & (F.col("kept_line") == F.col("from_line")) & (length == F.col("more"))
    return copies.join(first_texts, same).groupBy(F.col("row").alias("copy_row")).agg(
        F.collect_list(F.struct("first_line", "last_line", "passage")).alias("copies")
    )


def without_copies(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """``texts`` without those of their ``copies`` that equal the text of the first place."""

    def marked(lines: Column) -> Column:
        """The lines, each with whether it is ``gone``."""
        equal = F.filter("copies", lambda c: passage(lines, c["first_line"], c["last_line"]) == c["passage"])
        numbers = F.array_sort(F.array_distinct(F.flatten(F.transform(equal, lambda c: F.sequence(c["first_line"], c["last_line"])))))
        flags = let(numbers, lambda gone: F.flatten(F.transform(gone, lambda line, k: F.concat(
            F.array_repeat(F.lit(False), line - F.coalesce(F.get(gone, k - 1), F.lit(-1)) - 1), F.array(F.lit(True))
        ))))
        return F.filter(F.zip_with(lines, flags, lambda line, gone: F.struct(line.alias("line"), F.coalesce(gone, F.lit(False)).alias("gone"))),
                        lambda x: x["line"].isNotNull())

    def text_of(lines: Column, gone: bool) -> Column:
        return F.array_join(F.transform(F.filter(lines, lambda x: x["gone"] == gone), lambda x: x["line"]), "\n")

    parts = let(let(lines_of(F.col("text")), marked), lambda lines: F.struct(
        text_of(lines, False).alias("left"), F.exists(lines, lambda x: x["gone"]).alias("changed"), text_of(lines, True).alias("removed")
    ))
    compared = with_first_texts(copies, texts)
    return texts.join(compared, F.col("row") == F.col("copy_row"), "left").select(
        "doc_id", "text", F.when(F.col("copies").isNotNull(), parts).alias("parts")
    ).select(
        "doc_id", F.when(F.col("parts.changed"), F.col("parts.left")).otherwise(F.col("text")).alias("text"),
        F.when(F.col("parts.changed"), F.size(F.split("parts.removed", "\n"))).otherwise(0).alias("n_removed_lines"),
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``text`` without repeated passages, and how many lines it lost."""
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    runs = texts.filter(F.col("text").isNotNull()).select("doc_id", "row", F.inline(runs_of(F.col("text"))))
    return without_copies(texts, repeated_runs(materialize(runs, "runs")))
