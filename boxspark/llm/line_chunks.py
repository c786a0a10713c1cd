"""Corpus-wide deduplication of repeated line sequences using content-defined chunking.

A rolling hash over the hashes of the last few lines determines chunk boundaries, so a passage is
split at the same points wherever it appears and an edit affects only nearby chunks. A chunk that is
too short is extended backwards to overlap the previous one, so that removing a duplicate passage
leaves no orphan lines.

Chunks are first compared by fingerprint. Only those with a duplicate fingerprint are shuffled with
their text, and a chunk is removed only if it is byte-identical to an earlier one.

Only Spark built-in functions are used. Partial aggregation reduces a hot chunk to one row per task,
and the joins back to the occurrences are eligible for Spark's skew join optimization.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.functions.selecting import with_pushdown_barrier
from boxspark.llm.corpus import ensure_unique_doc_ids
from boxspark.operators.distribution import prepare_for_skew_join
from boxspark.storage import materialize, scratch_tables


def remove_repeated_chunks(
    docs: DataFrame, mean_lines: int = 3, rolling_lines: int = 2, min_lines: int = 2
) -> DataFrame:
    """Remove duplicate chunks of at least ``min_lines`` non-blank lines from ``docs``.

    Lines are split on ``\\n``, and a chunk ends every ``mean_lines`` non-blank lines on average.
    Blank lines belong to the preceding line. The first copy by ``doc_id`` and position is kept, so
    duplicates within a document are also removed, but the first occurrence of a line never is.

    All columns are kept and ``text`` is replaced; null text stays null. Adds ``n_lines`` (the
    original count) and ``n_lines_removed``, overwriting any existing columns with those names.
    """
    if min(mean_lines, rolling_lines, min_lines) < 1:
        raise ValueError("mean_lines, rolling_lines and min_lines must be at least 1")
    docs = ensure_unique_doc_ids(docs)
    texts = docs.select("doc_id", "text")
    with scratch_tables(docs.sparkSession) as store:
        chunks = split_into_chunks(texts, mean_lines, rolling_lines, min_lines)
        fingerprints = store(
            chunks.select("doc_id", "first", "size", F.xxhash64("chunk").alias("print"))
        )
        candidates = store(_with_chunk_text(_repeated(fingerprints), texts))
        duplicate_lines = materialize(_find_duplicate_lines(candidates))
    return _drop_duplicate_lines(docs, duplicate_lines)


def split_into_chunks(
    texts: DataFrame, mean_lines: int, rolling_lines: int, min_lines: int
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, 0-based ``first`` line, ``size`` and ``chunk`` text."""
    # Cyclic polynomial hash: each line's hash is rotated by its distance from the current line.
    rolling_hash = " ^ ".join(
        f"coalesce({_rotate_left(f'get(hashes, line - {lag + 1})', lag)}, 0)"
        for lag in range(rolling_lines)
    )
    is_boundary = (
        f"line >= {min_lines} AND pmod(xxhash64({rolling_hash}), {mean_lines}) = 0"
    )
    non_blank_indices = (
        r"filter(sequence(0, size(lines) - 1), no -> lines[no] RLIKE '\\S')"
    )
    # The indices below count only non-blank lines; ``starts`` maps them to original line numbers.
    line_exprs = {
        "hashes": "transform(filled, no -> xxhash64(lines[no]))",
        "starts": "concat(array(0), slice(filled, 2, size(filled)), array(size(lines)))",
    }
    bounds = f"filter(sequence(0, size(hashes)), line -> line IN (0, size(hashes)) OR {is_boundary})"
    ranges = f"""transform(slice(bounds, 2, size(bounds)), (end, no) ->
        struct(starts[least(bounds[no], end - {min_lines})] AS first, starts[end] AS end))"""
    chunks = r"""transform(ranges, own -> struct(own.first AS first, own.end - own.first AS size,
        array_join(slice(lines, own.first + 1, own.end - own.first), '\n') AS chunk))"""
    return (
        texts.filter(F.col("text").isNotNull())
        .selectExpr("doc_id", with_pushdown_barrier({"lines": r"split(text, '\n')"}))
        .selectExpr("*", with_pushdown_barrier({"filled": non_blank_indices}))
        .filter(F.size("filled") >= min_lines)
        .selectExpr("*", with_pushdown_barrier(line_exprs))
        .selectExpr("*", with_pushdown_barrier({"bounds": bounds}))
        .selectExpr("*", with_pushdown_barrier({"ranges": ranges}))
        .selectExpr("doc_id", f"inline({chunks})")
    )


def _rotate_left(value: str, bits: int) -> str:
    return f"(shiftleft({value}, {bits}) | shiftrightunsigned({value}, {64 - bits}))"


def _join_lines(lines: Column | str) -> Column:
    return F.array_join(lines, "\n")


def _repeated(prints: DataFrame) -> DataFrame:
    """Collect the locations (``places``) of chunks with duplicate fingerprints per document."""
    duplicate_keys = prints.groupBy("print").count().filter("count > 1").select("print")
    matches = prints.join(
        prepare_for_skew_join(duplicate_keys, ["print"]), "print", "left_semi"
    )
    return matches.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "size")).alias("places")
    )


def _with_chunk_text(locations: DataFrame, texts: DataFrame) -> DataFrame:
    def add_text(location: Column) -> Column:
        return location.withField(
            "chunk", _join_lines(F.slice("lines", location.first + 1, location.size))
        )

    return (
        texts.join(locations, "doc_id")
        .selectExpr(
            "doc_id", "places", with_pushdown_barrier({"lines": r"split(text, '\n')"})
        )
        .select("doc_id", F.inline(F.transform("places", add_text)))
    )


def _find_duplicate_lines(candidates: DataFrame) -> DataFrame:
    """Return the ``removed`` line numbers per document. Grouping by text ensures exact matches."""
    location = F.struct("doc_id", "first")
    first_occurrences = candidates.groupBy("chunk").agg(
        F.min(location).alias("original")
    )
    line_indices = F.sequence("first", F.col("first") + F.col("size") - 1)
    return (
        candidates.join(prepare_for_skew_join(first_occurrences, ["chunk"]), "chunk")
        .filter(location != F.col("original"))
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list(line_indices))).alias("removed"))
    )


def _drop_duplicate_lines(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = _join_lines(
        F.transform(retained_indices, lambda i: F.col("lines")[i])
    )
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.isnull("removed"), F.col("row.text")).otherwise(deduplicated_text),
        )
        .withField("n_lines", F.zeroifnull(F.array_size("lines")).cast("long"))
        .withField(
            "n_lines_removed", F.zeroifnull(F.array_size("removed")).cast("long")
        )
    )
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(duplicate_lines, "doc_id", "left")
        .selectExpr(
            "row", "removed", with_pushdown_barrier({"lines": r"split(row.text, '\n')"})
        )
        .select(F.inline(F.array(row)))
    )
