import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from playtide.llm.byte_bpe import ByteBpe
from playtide.llm.plans import ENGLISH_TOKENIZER, token_shard_contents
from playtide.llm.token_shards import TokenShards
from playtide.llm.wavelet import WaveletMatrix
from tests.llm.corpora import DOCUMENT_SCHEMA, random_prose
from tests.support import assert_same_rows, make_df, collect_tuples


@pytest.fixture(scope="module")
def encode(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / ENGLISH_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids + [0]


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(0, 1), (1, 1), (512, 2), (1025, 7), (5000, 50_257), (700, 2**20)],
)
def test_wavelet_matrix_queries_match_plain_array(length, alphabet):
    rng = np.random.default_rng(length)
    ids = (alphabet * rng.random(length) ** 4).astype(np.int64)
    matrix = WaveletMatrix.of(ids)
    positions = np.arange(length + 1)
    assert (
        matrix.all_ids().tolist()
        == matrix.access(positions[:-1]).tolist()
        == ids.tolist()
    )
    for token in {*ids[:5].tolist(), 0, alphabet - 1, 4 * alphabet, -1}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.rank(np.full(length + 1, token), positions).tolist() == [
            0,
            *np.cumsum(ids == token),
        ]


def test_shard_contents_match_reference_tokenizer(spark, corpus_dir, corpus, encode):
    start, expected = 0, []
    for doc_id, text in corpus.items():
        ids = encode(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert_same_rows(token_shard_contents(spark, corpus_dir), expected)


def test_range_reads_counts_and_lookups_span_shards(
    spark, folder, tokenizer_dir, encode
):
    rng = random.Random(1)
    rows = [(doc_id, random_prose(rng)) for doc_id in rng.sample(range(-500, 500), 120)]
    vocabulary = ByteBpe.from_tokenizer_file(tokenizer_dir / ENGLISH_TOKENIZER)
    shards = TokenShards(folder).write(
        make_df(spark, rows, DOCUMENT_SCHEMA), vocabulary, 0, shard_tokens=900
    )
    stream = [
        (doc_id, offset, token)
        for doc_id, text in sorted(rows)
        for offset, token in enumerate(encode(text))
    ]
    counts = Counter(token for *_, token in stream)
    [(top_token, _)] = counts.most_common(1)

    assert (
        len(list(Path(folder.path, "shards").glob("*.zstd.parquet")))
        == shards.files().count()
        > 10
    )
    assert sorted(collect_tuples(shards.tokens_between(850, 4000))) == [
        (n, stream[n][2]) for n in range(850, 4000)
    ]
    assert_same_rows(
        shards.count([0, top_token, 50_000]),
        [(token, counts[token]) for token in (0, top_token, 50_000)],
    )
    assert_same_rows(
        shards.find(top_token),
        [
            (*location, n)
            for n, (*location, token) in enumerate(stream)
            if token == top_token
        ],
    )
