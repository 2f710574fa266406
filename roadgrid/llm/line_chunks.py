"""Removal of multi-line passages that occur more than once in a corpus.

A chunk is a line and the next one, so chunks overlap and a repeated passage
consists of repeated chunks from its first line to its last, whatever stands
around it. Everything here is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.storage import stored


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def _lines(text: Column) -> Column:
    """A text's lines; blank lines belong to the line before them."""
    return F.split(text, "\n(?![ \t\r]*+\n)")


def _bare(line: Column) -> Column:
    """``line`` without white space and blank lines at its end, which don't count when lines are compared."""
    return F.rtrim(line, F.lit(" \t\r\n"))


def chunks_of(text: Column) -> Column:
    """Array of (first, digest) for a text's chunks, with lines counted from 1.

    Every line makes a chunk with the next one, unless one of them is blank."""
    def pairs(hashes: Column) -> Column:
        def pair(line: Column, i: Column) -> Column:
            after = F.get(hashes, i + 1)
            return F.when(line.isNotNull() & after.isNotNull(), F.struct((i + 1).alias("first"), F.xxhash64(line, after).alias("digest")))

        return F.filter(F.transform(hashes, pair), lambda c: c.isNotNull())

    bare = F.transform(_lines(text), _bare)
    return _let(F.transform(bare, lambda line: F.when(line != "", F.xxhash64(line))), pairs)


def without_chunks(text: Column, gone: Column) -> Column:
    """``text`` without the lines of the chunks in ``gone``, which are in the order of their lines and may overlap."""
    def between(lines: Column, chunks: Column, size: Column, i: Column) -> Column:
        start = F.coalesce(F.get(chunks, i - 1)["first"] + 2, F.lit(1))
        return F.slice(lines, start, F.greatest(F.lit(0), F.coalesce(F.get(chunks, i)["first"], size + 1) - start))

    return _let(_lines(text), lambda lines: _let(gone, lambda chunks: F.array_join(F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(chunks)), lambda i: between(lines, chunks, F.size(lines), i))), "\n")))


def repeated_chunks(texts: DataFrame) -> DataFrame:
    """(row, marks): for each text, its chunks whose digest is found again, and whether they go.

    The first of equal digests, by row and line, stays, and so does one that
    shares a line with it. Only digests and line numbers are shuffled. The
    repeated digests are stored before they are joined, as Spark splits a very
    frequent key only where the join itself shuffles."""
    chunks = stored(texts.select("row", F.explode(chunks_of(F.col("text"))).alias("chunk"))
                    .select("row", "chunk.*"), "chunks")
    again = chunks.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("kept")).where("n > 1")
    stays = F.col("row").eqNullSafe(F.col("kept.row")) & F.col("first").between(F.col("kept.first"), F.col("kept.first") + 1)
    mark = F.struct("first", "digest", (~stays).alias("goes"))
    return chunks.join(stored(again, "again"), "digest").groupBy("row").agg(F.sort_array(F.collect_set(mark)).alias("marks"))


def unlike_chunks(marked: DataFrame) -> DataFrame:
    """(row, stays): first lines of marked chunks that no earlier chunk equals byte by byte, though a digest does."""
    def passages(lines: Column) -> Column:
        return F.transform("marks", lambda m: F.struct(m["first"].alias("first"), m["digest"].alias("digest"), m["goes"].alias("goes"),
                                                       F.array_join(F.transform(F.slice(lines, m["first"], 2), _bare), "\n").alias("passage")))

    return marked.where(F.col("marks").isNotNull()).select("row", F.explode(_let(_lines(F.col("text")), passages)).alias("m")) \
        .groupBy("m.digest", "m.passage").agg(F.min(F.struct("row", "m.first", "m.goes")).alias("kept")) \
        .where("kept.goes").groupBy("kept.row").agg(F.collect_set("kept.first").alias("stays"))


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the same columns and rows, and with repeated passages of two or more lines taken out.

    A line goes if it and a line next to it also stand together earlier, in a
    text of a smaller id or further up. A repeated line between other lines
    stays. A text loses whole lines with their line ends and the blank lines
    after them; texts without repeated passages stay as they are.
    Missing and empty texts are left alone. Rows that are equal in id and text
    are one document: they keep and lose the same lines.

    Digests find the candidates and the chunks' own bytes decide. Texts are
    shuffled once, to meet their marks, by a merge join at any size. A passage
    that a third of all documents share is combined before the shuffle."""
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest")).alias("row")
    marks = repeated_chunks(docs.where(F.instr(F.col(text_col), "\n") > 0).select(row, F.col(text_col).alias("text")))
    marked = stored(docs.select(F.struct("*").alias("doc"), row).join(marks.hint("merge"), "row", "left"), "marked")
    text = F.col("doc")[text_col]
    unlike = stored(unlike_chunks(marked.select("row", "marks", text.alias("text"))), "unlike")

    gone = F.filter("marks", lambda m: m["goes"] & ~F.coalesce(F.array_contains("stays", m["first"]), F.lit(False)))
    left = F.when(F.exists("marks", lambda m: m["goes"]), without_chunks(text, gone)).otherwise(text)
    return marked.join(unlike, "row", "left") \
        .select(*[left.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
