"""Deduplicate repeated runs of lines with content-defined chunking, using only built-in Spark functions.

A rolling hash over the last few line hashes determines which lines are boundaries. A chunk ends at the first
boundary once it reaches the minimum size, or otherwise at the maximum size. Once two copies of a run are split at
the same position, their subsequent chunks are identical. The copies therefore differ only at the edges of the run,
and identical texts produce identical chunks. Chunks with the same hash are then compared byte for byte.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmarts.llm.documents import join_by_doc_id, deduplicate_by_id
from tillmarts.llm.tasks import task_count
from tillmarts.primitives.lookups import join_lookup
from tillmarts.sources.scratch import stage


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    mean_lines: int = 3,
    min_lines: int = 2,
    max_lines: int | None = None,
) -> DataFrame:
    """Remove duplicate chunks, keeping the first occurrence by document id and then by position in the text.

    Replaces ``text`` and adds or replaces ``n_lines`` and ``n_removed_lines``; other columns are preserved. Texts are
    split on line feeds and chunked as in ``split_into_chunks``. Every chunk of a text with at least ``min_lines``
    non-blank lines is compared; shorter texts are left unchanged. A single repeated line is kept, as are lines at the
    edge of a repeated run that fall outside a duplicate chunk. A null text stays null and has no lines; an empty text
    has one. Null and duplicate ids are handled as in ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    chunks_df = split_into_chunks(
        docs, window, mean_lines, min_lines, max_lines
    ).filter(F.col("filled") >= min_lines)
    duplicate_spans_df = (
        _find_duplicate_chunks(chunks_df)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    joined_df = join_by_doc_id(docs, stage(duplicate_spans_df)).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    joined_df = _with_columns_evaluated_once(joined_df, lines=F.split("doc.text", "\n"))

    gap_starts = F.concat(F.array(F.lit(0)), "spans.end")
    gap_ends = F.concat("spans.start", F.array(F.array_size("lines")))
    retained_lines = F.flatten(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice("lines", start + 1, end - start),
        )
    )
    removed_count = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    cleaned_doc = (
        F.col("doc")
        .withField("text", F.array_join(retained_lines, "\n"))
        .withField("n_lines", F.zeroifnull(F.array_size("lines")))
        .withField("n_removed_lines", removed_count)
    )
    return joined_df.select(cleaned_doc.alias("doc")).select("doc.*")


def split_into_chunks(
    docs: DataFrame,
    window: int = 2,
    mean_lines: int = 3,
    min_lines: int = 2,
    max_lines: int | None = None,
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, line range [``start``, ``end``), non-blank count ``filled`` and ``text``.

    Boundaries are ``mean_lines`` apart on average, and each is determined by ``window`` lines. A chunk has between
    ``min_lines`` and ``max_lines`` (default ``min_lines + 3 * mean_lines``) non-blank lines. A shorter tail is merged
    into the previous chunk, even if that exceeds ``max_lines``, so only a whole text can be below the minimum size.
    """
    max_lines = min_lines + 3 * mean_lines if max_lines is None else max_lines
    if max_lines < max(min_lines, 1):
        raise ValueError(
            f"max_lines must be at least 1 and at least min_lines, not {max_lines}"
        )
    df = _with_columns_evaluated_once(
        docs.select(F.col("doc_id").cast("long"), "text"), lines=F.split("text", "\n")
    )
    df = _with_columns_evaluated_once(
        df, hashes=F.transform("lines", lambda line: F.xxhash64(line))
    )
    boundaries = F.transform(
        _rolling_hashes(F.col("hashes"), window),
        lambda h: F.pmod(h, F.lit(mean_lines)) == 0,
    )
    df = _with_columns_evaluated_once(
        df,
        boundaries=boundaries,
        filled=F.transform("lines", lambda line: line.rlike(r"\S")),
    )
    df = _with_columns_evaluated_once(
        df, ends=_chunk_ends(F.col("filled"), F.col("boundaries"), min_lines, max_lines)
    )

    def build_chunk(end: Column, chunk_idx: Column) -> Column:
        start = F.zeroifnull(F.get("ends", chunk_idx - 1))
        lines = F.slice("lines", start + 1, end - start)
        non_blank_count = F.size(
            F.array_remove(F.slice("filled", start + 1, end - start), False)
        ).alias("filled")
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            non_blank_count,
            F.array_join(lines, "\n").alias("text"),
        )

    return df.select("doc_id", F.inline(F.transform("ends", build_chunk)))


def _chunk_ends(
    non_blank_mask: Column, boundaries: Column, min_lines: int, max_lines: int
) -> Column:
    """Return the 1-based number of each chunk's last line.

    Each split point depends on the previous one, and ``aggregate`` would copy all earlier ones on every append.
    Instead, a regex finds them in one pass over an encoding like ``x1,2!x3,``: ``x`` if the line is non-blank, then
    the line number, then ``!`` at a boundary or ``,`` otherwise.
    """

    def encode_line(is_non_blank: Column, line_idx: Column) -> Column:
        delimiter = F.when(F.get(boundaries, line_idx), "!").otherwise(",")
        return F.concat(
            F.when(is_non_blank, "x").otherwise(""),
            (line_idx + 1).cast("string"),
            delimiter,
        )

    required_lines = f"(?:[^x]*+x){{{min_lines}}}"
    optional_lines = f"(?:[^x!]*+x){{0,{max_lines - min_lines}}}+"
    last_line = r"[^x!]*?(\d++)(?:!|,(?=x))"
    min_tail_lookahead = f"(?={required_lines}.)"
    pattern = rf"\G{required_lines}{optional_lines}{last_line}{min_tail_lookahead}"
    split_points = F.regexp_extract_all(
        F.array_join(F.transform(non_blank_mask, encode_line), ""), F.lit(pattern)
    )
    return F.array_append(split_points.cast("array<int>"), F.array_size(non_blank_mask))


def _find_duplicate_chunks(chunks_df: DataFrame) -> DataFrame:
    """Return chunks that are byte-identical to an earlier one. Text is shuffled only for chunks whose hash repeats."""
    hashed_df = chunks_df.withColumn("hash", F.xxhash64("text"))
    duplicate_hashes_df = stage(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates_df = join_lookup(
        hashed_df,
        duplicate_hashes_df,
        ["hash"],
        "left_semi",
        spread_by=["doc_id", "start"],
    )

    def is_duplicate(*keys: Column | str) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", "start"))
            > 1
        )

    # Salt to limit skew, with one value per task: compare copies within each salt, then the first copy from each.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(task_count(chunks_df.sparkSession)))
    first_pass_df = stage(
        candidates_df.withColumn("later", is_duplicate("hash", "text", salt))
    )
    second_pass_df = first_pass_df.filter(~F.col("later")).withColumn(
        "later", is_duplicate("hash", "text")
    )
    return first_pass_df.union(second_pass_df).filter("later")


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (buzhash) of the ``window`` lines ending at each line."""

    def lag_and_rotate(lag: int) -> Column:
        lagged = F.slice(
            F.concat(F.array_repeat(F.lit(0).cast("long"), lag), hashes),
            1,
            F.size(hashes),
        )
        return F.transform(
            lagged,
            lambda h: F.shiftleft(h, lag).bitwiseOR(F.shiftrightunsigned(h, 64 - lag)),
        )

    def xor_hashes(acc: Column, lagged: Column) -> Column:
        return F.zip_with(acc, lagged, lambda left, right: left.bitwiseXOR(right))

    return reduce(xor_hashes, map(lag_and_rotate, range(1, window)), hashes)


def _with_columns_evaluated_once(df: DataFrame, **arrays: Column) -> DataFrame:
    """Add columns via a generator, since Spark may inline a plain column in a lambda and recompute it per element."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(array.alias(name) for name, array in arrays.items())))
        ),
    )
