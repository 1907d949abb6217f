import base64
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playtide.llm import byte_bpe
from playtide.llm.arrays import to_list_array
from playtide.llm.byte_bpe import ByteBpe, decode_ids
from playtide.llm.plans import MULTILINGUAL_RANKS, bpe_round_trip
from tests.support import assert_same_rows, collect_tuples

# The standard byte-level BPE pre-tokenization pattern.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"  \n\n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000'sltaé1.漢🙂", "'ll", "the"]
)
TEXTS = st.lists(
    st.text() | st.lists(EDGE_CASE_FRAGMENTS, max_size=40).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def ranked(tokenizer_dir):
    lines = map(
        bytes.split, (tokenizer_dir / MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(TEXTS)
@settings(deadline=None, max_examples=400)
def test_ids_match_tiktoken_and_offsets_match_full_text_encoding(
    vocabulary, ranked, texts
):
    ids, bounds = vocabulary.encode(pa.array(texts, pa.string()))
    assert to_list_array(ids, bounds).to_pylist() == [
        ranked.encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(ids, bounds).to_pylist() == [
        text.encode() for text in texts
    ]
    expected_offsets = [
        span for text in texts for span in vocabulary.tokenizer.encode(text).offsets
    ]
    assert list(zip(*vocabulary.offsets(ids, bounds))) == expected_offsets


def test_cache_eviction_does_not_change_token_ids(
    vocabulary, ranked, corpus, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PIECES", 500)
    for text in list(corpus.values())[:50]:
        assert vocabulary.encode(pa.array([text]))[
            0
        ].tolist() == ranked.encode_ordinary(text)


def test_round_trip_digests_match_tiktoken(spark, corpus_dir, corpus, ranked):
    expected = []
    for doc_id, text in corpus.items():
        ids = ranked.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert_same_rows(bpe_round_trip(spark, corpus_dir), expected)


def test_decode_joins_multi_token_characters_and_replaces_invalid_sequences(
    spark, vocabulary, ranked
):
    ids = ranked.encode_ordinary("a𓀀")
    assert len(ids) > 2
    sequences = [ids, ids[:-1], [None, 10**6], [], None]
    df = spark.createDataFrame(list(enumerate(sequences)), "doc_id int, ids array<int>")
    texts = [
        text
        for _, text in sorted(
            collect_tuples(decode_ids(df, vocabulary), "doc_id", "text")
        )
    ]
    assert texts == ["a𓀀", "a\ufffd", "\ufffd\ufffd", "", ""]


def test_rejects_tokenizer_that_modifies_text(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.from_tokenizer_file(tokenizer_dir / "word_bpe_49k.json")
