r"""Line deduplication: delete later copies of runs of lines that stand in other documents too.

A document is the sequence of its lines' ids (hashes), without blank lines. Prefix doubling names
the runs at each line: the name of 2m lines is made of the names of the m lines here and the m
lines after them. Two names then tell any run, so the suffixes that share their first lines, an
interval of the suffix array, are those with equal names. A run counts when it has ``MIN_WORDS``
words. At each line, the shortest such run that starts there and the shortest one that ends there
are looked up; together they cover exactly the lines of all maximal repeated runs. In each
interval the first copy stays, by document id and line; the lines of all later ones go, with the
blank lines among them. Where a later copy overlaps the first one (lines A B A B A B), the lines
they share go too, and each of the run's lines stays at least once.

Lines keep their case and spaces. A null text stays null, an empty one empty. Rows that repeat an
id and a text are one document. Documents are the same as before where nothing repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import join_groups, keep
from ledgerflow.llm.exact_dedup import mark_repeats, repeat_filter

MIN_WORDS = 50


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _line_table(text: Column) -> Column:
    """Non-blank lines as ``line`` (number from 0), ``name`` and ``words``."""
    lines = F.transform(
        F.split(text, "\n"),
        lambda t, i: F.struct(
            i.alias("line"), F.xxhash64(t).alias("name"), (F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) + 1).alias("words"), (F.trim(t) != "").alias("full")
        ),
    )
    return F.filter(lines, lambda r: r["full"])


def _names(first: Column, most: int) -> Column:
    """Names of the runs of 1, 2, 4, ... lines from each line, for runs of up to ``most``."""

    def double(done: Column, size: Column) -> Column:
        last = F.element_at(done, -1)
        later = F.slice(last, size + 1, F.greatest(F.size(last) - size, F.lit(0)))
        return F.concat(done, F.array(F.zip_with(last, later, lambda a, b: F.xxhash64(a, b))))

    sizes = F.array(*[F.lit(1 << k) for k in range(most.bit_length() - 1)])
    return F.aggregate(sizes, F.array(first), double)


def repeated_run_keys(text: Column, min_words: int) -> Column:
    """``first, last`` (line numbers) and ``digest`` of the shortest runs that count."""

    def windows(doc: Column) -> Column:
        upto, words, names, lines = doc["upto"], doc["words"], doc["names"], doc["lines"]
        sizes = F.array(*[F.lit(1 << k) for k in range(min_words.bit_length())])

        def window(start: Column, end: Column) -> Column:
            """The run of lines ``start`` to ``end``, from 1; null if it has too few words."""

            def named(run: Column) -> Column:
                start, end = run["start"], run["end"]
                level = F.floor(F.log2((end - start + 1).cast("double"))).cast("int") + 1
                row = F.struct(F.element_at(names, level).alias("names"), F.element_at(sizes, level).alias("reach"))
                digest = let(row, lambda r: F.xxhash64(end - start, F.element_at(r["names"], start), F.element_at(r["names"], end - r["reach"] + 1)))
                return F.struct(F.element_at(lines, start).alias("first"), F.element_at(lines, end).alias("last"), digest.alias("digest"))

            def checked(run: Column) -> Column:
                enough = F.element_at(upto, run["end"]) - F.element_at(upto, run["start"]) + F.element_at(words, run["start"]) >= min_words
                return F.when(enough, named(run))

            return let(F.struct(start.alias("start"), end.alias("end")), checked)

        def from_line(total: Column, i: Column) -> Column:
            before = total - F.element_at(words, i + 1)
            more = F.filter(F.slice(upto, i + 1, min_words), lambda t: t - before < min_words)
            return window(i + 1, F.least(i + 1 + F.size(more), F.size(upto)))

        def to_line(total: Column, i: Column) -> Column:
            low = F.greatest(i + 2 - min_words, F.lit(1))
            less = F.filter(F.slice(upto, low, i + 2 - low), lambda t: total - t < min_words)
            return window(i + 2 - F.size(less), i + 1)

        both = F.concat(F.transform(upto, from_line), F.transform(upto, to_line))
        return F.array_distinct(F.filter(both, lambda w: w.isNotNull()))

    def with_sums(table: Column) -> Column:
        words = F.transform(table, lambda r: r["words"])

        def add(done: Column, w: Column) -> Column:
            return F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + w))

        upto = F.aggregate(words, F.array().cast("array<int>"), add)
        names = _names(F.transform(table, lambda r: r["name"]), min_words)
        doc = F.struct(upto.alias("upto"), words.alias("words"), names.alias("names"), F.transform(table, lambda r: r["line"]).alias("lines"))
        return let(doc, windows)

    return let(_line_table(text), with_sums)


def find_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` (hash of id and text) and ``runs`` to delete (``first, last`` line, from 0)."""
    text = F.col(text_col)
    runs = docs.where(text.isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("doc"), F.inline(repeated_run_keys(text, min_words)))
    runs = keep(runs, "line-runs")
    likely = keep(mark_repeats(runs, repeat_filter(runs)).where("may_repeat").drop("may_repeat"), "repeated-runs")
    place = F.struct("id", "doc", "first")
    intervals = likely.groupBy("digest").agg(F.min(place).alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = join_groups(likely, keep(intervals, "run-intervals"), "digest", "n", likely.count()).where(~place.eqNullSafe(F.col("original")))
    return later.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs``, all columns, with texts that lack the later copies of repeated runs of lines."""
    # The caller's row stays in a struct of its own, so its columns may have any names.
    found = find_repeated_lines(docs, id_col, text_col, min_words)
    old = F.col("row").getField(text_col)
    lines = F.transform(F.split(old, "\n"), lambda t, i: F.struct(i.alias("i"), t.alias("t")))
    left = F.filter(lines, lambda r: ~F.exists("runs", lambda run: r["i"].between(run["first"], run["last"])))
    text = F.when(F.col("runs").isNull(), old).otherwise(F.array_join(F.transform(left, lambda r: r["t"]), "\n"))
    rows = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    columns = [text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    return rows.join(found, "doc", "left").select(*columns)
