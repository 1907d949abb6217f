"""Remove duplicate runs of lines across the corpus, using only built-in Spark functions.

Texts are split by content-defined chunking: a rolling hash over the last few line hashes determines
where each chunk ends. Boundaries inside a passage depend only on its content, so its duplicates are
chunked the same way wherever they appear. However, a passage may contain no complete chunk, and its
edges share chunks with the surrounding text. The shortest runs above a word threshold that start or
end at each line are therefore compared too. Together they cover every longer run of lines, regardless
of chunk boundaries.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.llm.documents import join_doc_metadata, deduplicate_by_doc_id
from playtide.llm.expressions import let
from playtide.llm.groups import filter_duplicate_groups
from playtide.runtime import materialize, shuffle_cleanup, repartition_if_small

# Runs overlap, so their combined text can be many times the document's size. Extract this many at a time.
SPANS_PER_BATCH = 1000


def chunk_spans(lines: Column, window: int, mean_lines: int) -> Column:
    """Return the `first` line (1-based) and line `count` of each chunk in a non-empty array of lines."""

    def rolling_hash(hashes: Column, index: Column) -> Column:
        rotated = (
            _rotate_left(F.coalesce(F.get(hashes, index - lag), F.lit(0)), lag)
            for lag in range(window)
        )
        return reduce(Column.bitwiseXOR, rotated)

    def find_chunk_ends(hashes: Column) -> Column:
        def is_chunk_end(line_num: Column) -> Column:
            return (line_num == F.size(hashes)) | (
                F.pmod(rolling_hash(hashes, line_num - 1), F.lit(mean_lines)) == 0
            )

        return F.filter(F.sequence(F.lit(1), F.size(hashes)), is_chunk_end)

    def build_spans(ends: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return _make_span(prev_end + 1, end - prev_end)

        return F.transform(ends, build_span)

    return let(
        let(F.transform(lines, lambda line: F.xxhash64(line)), find_chunk_ends),
        build_spans,
    )


def _line_run_spans(lines: Column, word_threshold: int) -> Column:
    """Return the shortest runs of more than `word_threshold` words that start or end at each line.

    The result may contain duplicates. Consecutive blank lines are treated as one line, since starting
    a run at each of them would take quadratic time.
    """

    def repeat_line_number(line: Column, index: Column) -> Column:
        # A line of more than `word_threshold` words completes any run, so capping the count doesn't change the result.
        return F.array_repeat(
            index + 1,
            F.least(F.regexp_count(line, F.lit(r"\S+")), F.lit(word_threshold + 1)),
        )

    def build_runs(word_line_numbers: Column) -> Column:
        def line_of(pos: Column) -> Column:
            return F.get(word_line_numbers, pos)

        def build_boundary_spans(pos: Column) -> Column:
            prev_line = F.coalesce(line_of(pos - 1), F.lit(0))
            next_line = F.coalesce(line_of(pos), F.size(lines) + 1)
            start = line_of(pos - 1 - word_threshold)
            end = line_of(pos + word_threshold)
            bounds = [
                (start, prev_line),
                (start, next_line - 1),
                (prev_line + 1, end),
                (next_line, end),
            ]
            return F.array(
                *(_make_span(first, last - first + 1) for first, last in bounds)
            )

        word_positions = F.sequence(F.lit(0), F.size(word_line_numbers))
        boundaries = F.filter(
            word_positions, lambda pos: ~line_of(pos - 1).eqNullSafe(line_of(pos))
        )
        return F.filter(
            F.flatten(F.transform(boundaries, build_boundary_spans)),
            lambda span: span["count"].isNotNull(),
        )

    return let(F.flatten(F.transform(lines, repeat_line_number)), build_runs)


def _make_span(first: Column, count: Column) -> Column:
    return F.struct(first.alias("first"), count.alias("count"))


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    mean_lines: int = 3,
    min_lines: int = 2,
    paragraph_words: int = 50,
    hash_bits: int = 64,
) -> DataFrame:
    """Return each `doc_id` with its deduplicated `text`, the `removed` spans and `n_removed_lines`.

    A passage is either a chunk with at least `min_lines` non-blank lines or a run of one or more lines
    with more than `paragraph_words` words. Among byte-identical passages, the earliest in the document
    with the lowest id is kept. The others are removed even if they overlap it, but the first occurrence
    of a line is always kept. The spans are sorted and disjoint. Hashes of `hash_bits` bits only select
    candidates for comparison, so they don't affect the result.

    Lines are split on line feeds. Null and empty texts are returned unchanged, and a text containing only
    duplicates becomes empty. Input rows are deduplicated with `deduplicate_by_doc_id`.
    """
    texts = repartition_if_small(
        deduplicate_by_doc_id(docs).select("doc_id", F.col("text").cast("string"))
    )
    lines = F.split("text", "\n")

    def hash_passages(lines: Column) -> Column:
        def hash_span(span: Column) -> Column:
            digest = F.shiftrightunsigned(
                F.xxhash64(_slice_lines(lines, span)), 64 - hash_bits
            )
            return F.struct(span.alias("span"), digest.alias("digest"))

        chunks = F.filter(
            chunk_spans(lines, window, mean_lines),
            lambda span: _count_nonblank_lines(lines, span) >= min_lines,
        )
        return F.transform(
            _deduplicate_spans(
                F.concat(chunks, _line_run_spans(lines, paragraph_words))
            ),
            hash_span,
        )

    passages = materialize(texts.select("doc_id", F.inline(let(lines, hash_passages))))
    candidates = materialize(
        filter_duplicate_groups(passages, "digest").select("doc_id", "span")
    )

    # Grouping by the passage text compares exact bytes. With partial aggregation, each task shuffles a passage once.
    occurrences = _extract_passages(
        join_doc_metadata(texts, _collect_spans_per_doc(candidates, "spans")), lines
    )
    first_occurrences = occurrences.groupBy("passage").agg(
        F.min(F.struct("doc_id", "span")).alias("first")
    )
    duplicates = candidates.join(
        first_occurrences.select("first.*"), ["doc_id", "span"], "left_anti"
    )
    with shuffle_cleanup(docs.sparkSession):
        removals = materialize(
            _collect_spans_per_doc(_trim_overlapping_spans(duplicates), "removed")
        )

    annotated = join_doc_metadata(texts, removals, "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    cleaned_text = F.when(
        F.size("removed") > 0,
        let(lines, lambda lines: _remove_spans(lines, F.col("removed"))),
    )
    return annotated.select(
        "doc_id",
        cleaned_text.otherwise(F.col("text")).alias("text"),
        "removed",
        F.aggregate(
            "removed", F.lit(0), lambda total, span: total + span["count"]
        ).alias("n_removed_lines"),
    )


def _count_nonblank_lines(lines: Column, span: Column) -> Column:
    return F.size(
        F.filter(
            _slice_lines(lines, span), lambda line: F.btrim(line, F.lit(" \t\r")) != ""
        )
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Return the distinct spans. They are packed into bigints first, since Spark would compare structs pairwise."""
    packed = F.array_distinct(
        F.transform(
            spans, lambda span: span["first"].cast("bigint") * 2**32 + span["count"]
        )
    )
    return F.transform(
        packed,
        lambda x: _make_span(F.shiftright(x, 32).cast("int"), (x % 2**32).cast("int")),
    )


def _extract_passages(docs: DataFrame, lines: Column) -> DataFrame:
    """Explode each document's sorted `spans` into rows of `doc_id`, `span` and `passage` text."""

    def batch_spans(lines: Column) -> Column:
        def with_lines(spans: Column) -> Column:
            first = spans[0]["first"]
            stop = F.array_max(
                F.transform(spans, lambda span: span["first"] + span["count"])
            )
            return F.struct(
                spans.alias("spans"), F.slice(lines, first, stop - first).alias("lines")
            )

        starts = F.sequence(F.lit(1), F.size("spans"), F.lit(SPANS_PER_BATCH))
        return F.transform(
            starts,
            lambda start: let(F.slice("spans", start, SPANS_PER_BATCH), with_lines),
        )

    def with_passage(span: Column) -> Column:
        span_lines = F.slice(
            "lines", span["first"] - F.col("spans")[0]["first"] + 1, span["count"]
        )
        return F.struct(
            span.alias("span"), F.array_join(span_lines, "\n").alias("passage")
        )

    batched = docs.select("doc_id", F.inline(let(lines, batch_spans)))
    return batched.select("doc_id", F.inline(F.transform("spans", with_passage)))


def _trim_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Trim each span to the lines not covered by earlier spans, dropping spans that are fully covered."""
    start = F.col("span.first")
    stop = F.col("span.first") + F.col("span.count")
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy(start, stop.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = spans.withColumn(
        "start", F.greatest(start, F.max(stop).over(preceding))
    ).filter(F.col("start") < stop)
    return trimmed.select(
        "doc_id", _make_span(F.col("start"), stop - F.col("start")).alias("span")
    )


def _collect_spans_per_doc(spans: DataFrame, output_col: str) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("span")).alias(output_col)
    )


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["first"], span["count"])


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines outside the given sorted spans."""

    def slice_gap(index: Column) -> Column:
        prev_span = F.get(spans, index - 1)
        next_span = F.get(spans, index)
        start = F.coalesce(prev_span["first"] + prev_span["count"], F.lit(1))
        return F.slice(
            lines, start, F.coalesce(next_span["first"], F.size(lines) + 1) - start
        )

    return F.array_join(
        F.flatten(F.transform(F.sequence(F.lit(0), F.size(spans)), slice_gap)), "\n"
    )
