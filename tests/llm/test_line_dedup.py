import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playtide.llm.line_dedup import chunk_spans, remove_repeated_chunks
from tests.llm.corpora import documents, random_prose, random_sentence
from tests.support import collect_tuples


def collect_chunks(spark, texts):
    spans_df = documents(spark, texts).select(
        "doc_id", chunk_spans(F.split("text", "\n"), 2, 3).alias("spans")
    )
    return [
        [
            tuple(text.split("\n")[span["first"] - 1 :][: span["count"]])
            for span in spans
        ]
        for text, (_, spans) in zip(texts, sorted(collect_tuples(spans_df)))
    ]


def lines_in_repeated_runs(lines, seen):
    """Return the indexes of lines in previously seen runs of over 50 words.

    Adds every run of over 50 words to `seen`. A run cannot start or end between two blank lines.
    """
    repeated = set()
    boundaries = [
        n
        for n in range(len(lines) + 1)
        if n in (0, len(lines)) or (lines[n - 1] + lines[n]).strip()
    ]
    for start, stop in combinations(boundaries, 2):
        if len((text := "\n".join(lines[start:stop])).split()) > 50:
            if text in seen:
                repeated.update(range(start, stop))
            seen.add(text)
    return repeated


def test_chunk_boundaries_are_independent_of_preceding_text(spark):
    rng = random.Random(1)
    passage = random_prose(rng, 60)
    baseline, *shifted = collect_chunks(
        spark,
        [passage]
        + [f"{random_prose(rng, num_lines)}\n{passage}" for num_lines in range(1, 6)],
    )
    assert "\n".join(sum(baseline, ())) == passage and len(baseline) > 10
    assert all(chunks[2 - len(baseline) :] == baseline[2:] for chunks in shifted)


@pytest.mark.parametrize("hash_bits", [64, 1], ids=["full hashes", "colliding hashes"])
def test_deduplication_matches_sequential_reference(without_broadcasts, hash_bits):
    rng = random.Random(2)
    parts = [
        random_prose(rng, 12),
        random_prose(rng, 25),
        random_sentence(rng),
        "\n \n\t\n\n\n",
        "Same line.\n" * 9,
    ]
    texts = [
        "\n".join(
            rng.choice([*parts, random_prose(rng), random_prose(rng)]) for _ in range(3)
        )
        for _ in range(80)
    ]
    texts += [texts[0], texts[0].upper(), ""]

    seen, expected = set(), []
    for doc_id, chunks in enumerate(collect_chunks(without_broadcasts, texts)):
        lines, start = sum(chunks, ()), 0
        removed_indexes = lines_in_repeated_runs(lines, seen)
        for chunk in chunks:
            if chunk in seen and sum(bool(line.strip()) for line in chunk) >= 2:
                removed_indexes.update(range(start, start + len(chunk)))
            seen.add(chunk)
            start += len(chunk)
        expected.append(
            (
                doc_id,
                "\n".join(
                    line for n, line in enumerate(lines) if n not in removed_indexes
                ),
                len(removed_indexes),
            )
        )
    result = remove_repeated_chunks(
        documents(without_broadcasts, texts), hash_bits=hash_bits
    )
    assert (
        sorted(collect_tuples(result, "doc_id", "text", "n_removed_lines")) == expected
    )
    assert sum(removed for *_, removed in expected) > 500


def test_deduplicates_repeats_within_a_very_long_document(spark):
    text = "\n".join(map(str, list(range(50)) * 10_000))
    [(remainder, removed)] = collect_tuples(
        remove_repeated_chunks(documents(spark, [text]), min_lines=1), "text", "removed"
    )
    assert (
        text.startswith(remainder[:100])
        and remainder.count("\n") < 100
        and len(removed) > 100_000
    )


@pytest.mark.parametrize("hash_bits", [64, 1], ids=["full hashes", "colliding hashes"])
def test_removes_duplicate_line_over_fifty_words_in_any_context(spark, hash_bits):
    rng = random.Random(3)
    paragraph = random_sentence(rng, 51)
    shorter = random_sentence(rng, 50)
    texts = [
        "\n".join(
            [random_prose(rng, 1 + n % 4), paragraph, random_prose(rng, 2), shorter]
        )
        for n in range(20)
    ]
    expected = [texts[0], *(text.replace(f"{paragraph}\n", "") for text in texts[1:])]
    result = remove_repeated_chunks(documents(spark, texts), hash_bits=hash_bits)
    assert sorted(collect_tuples(result, "doc_id", "text")) == list(enumerate(expected))


@pytest.mark.parametrize("min_lines", [1, 2])
def test_paragraph_in_repeated_chunk_is_counted_once(spark, min_lines):
    rng = random.Random(4)
    text = "\n".join(random_sentence(rng, 60) for _ in range(40))
    result = remove_repeated_chunks(documents(spark, [text, text]), min_lines=min_lines)
    assert sorted(collect_tuples(result, "doc_id", "text", "n_removed_lines")) == [
        (0, text, 0),
        (1, "", 40),
    ]


def random_short_lines(rng, num_lines, num_words):
    """Generate `num_words` words, split at random positions into `num_lines` lines."""
    bounds = [0, *sorted(rng.sample(range(1, num_words), num_lines - 1)), num_words]
    return "\n".join(
        random_sentence(rng, end - start) for start, end in zip(bounds, bounds[1:])
    )


@pytest.mark.parametrize("hash_bits", [64, 1], ids=["full hashes", "colliding hashes"])
def test_fully_removes_duplicate_multiline_passage_over_fifty_words_in_any_context(
    spark, hash_bits
):
    rng = random.Random(5)
    texts, expected = [], []
    for num_lines in range(2, 11):
        for num_words in (51, 52, 70):
            passage = random_short_lines(rng, num_lines, num_words)
            for copy_index, (num_before, num_after) in enumerate(
                [(2, 2), (0, 3), (3, 0), (1, 1), (4, 2)]
            ):
                before, after = (
                    [random_sentence(rng) for _ in range(count)]
                    for count in (num_before, num_after)
                )
                texts.append("\n".join([*before, passage, *after]))
                line_numbers = list(range(num_before + 1, num_before + num_lines + 1))
                expected.append(
                    ("\n".join(before + after), line_numbers)
                    if copy_index
                    else (texts[-1], [])
                )
    result = remove_repeated_chunks(documents(spark, texts), hash_bits=hash_bits)
    assert [
        (text, [span["first"] + n for span in removed for n in range(span["count"])])
        for _, text, removed in sorted(
            collect_tuples(result, "doc_id", "text", "removed")
        )
    ] == expected


def test_removes_single_line_chunks_of_duplicate_text_but_keeps_isolated_common_line(
    spark,
):
    rng = random.Random(6)
    common_line = random_sentence(rng)
    originals = [
        f"{random_prose(rng, 5)}\n{common_line}\n{random_prose(rng, 5)}"
        for _ in range(5)
    ]
    originals += [
        f"{random_sentence(rng, 60)}\n{common_line}",
        f"{common_line}\n{random_sentence(rng, 60)}",
    ]
    originals += [
        separator.join(["", random_sentence(rng, 60), random_sentence(rng, 60), ""])
        for separator in ("\n", "\n\n", "\n \n\t\n")
    ]
    assert (
        sum(
            len(chunk) == 1
            for chunks in collect_chunks(spark, originals)
            for chunk in chunks
        )
        > 5
    )
    texts = [*originals, common_line, common_line]
    expected = [(text, 0) for text in texts] + [
        ("", text.count("\n") + 1) for text in originals
    ]
    result = remove_repeated_chunks(documents(spark, texts + originals))
    assert [
        row[1:]
        for row in sorted(collect_tuples(result, "doc_id", "text", "n_removed_lines"))
    ] == expected
