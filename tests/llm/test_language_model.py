import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playtide.llm.automaton import Smoothing
from playtide.llm.language_model import score_with_language_model
from playtide.llm.plans import language_model_scores
from tests.llm.corpora import documents, spaced_words
from tests.support import collect_tuples

END = None


class ReferenceModel:
    """Recursive reference implementation of the interpolated n-gram language model."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.totals = Counter()
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.totals[history[start:]] += 1
        self.vocabulary = [token for history, token in self.counts if not history]

    def steps(self, text):
        tokens = [END, *spaced_words(text), END]
        return [
            (tuple(tokens[max(n - self.order + 1, 0) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, history, token):
        count = self.counts[history, token]
        total = self.totals[history]
        if not history:
            return (count + 1) / (total + len(self.vocabulary) + 1)
        pseudocount = Smoothing.strength * max(total, 1) ** Smoothing.growth
        return (count + pseudocount * self.probability(history[1:], token)) / (
            total + pseudocount
        )

    def scores(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(self.counts[(), token] > 0 for _, token in ngrams),
            self.totals[()],
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(
                math.log10(self.probability(history, token))
                for history, token in ngrams
            ),
        )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_per_block_automaton_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join(
            rng.choices("aAbcdefgh", range(9, 0, -1), k=rng.choice([0, 1, 2, 30, 150]))
        )
        for _ in range(60)
    ]
    texts[0] += " unseen a b"
    model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], order
    )
    for history in [(END,), ("a", "b", "a"), ("unseen",)]:
        assert sum(
            model.probability(history, token) for token in [*model.vocabulary, "?"]
        ) == pytest.approx(1)

    scored = score_with_language_model(
        documents(spark, texts), F.col("doc_id") % 3 > 0, order, block_bytes=500
    )
    for (doc_id, *scores), text in zip(
        sorted(collect_tuples(scored)), texts, strict=True
    ):
        assert scores == pytest.approx(model.scores(text), rel=1e-12)


def test_plan_holds_out_fold_and_outperforms_unigram_baseline(
    spark, corpus_dir, corpus
):
    held_out = {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceModel(
        [text for doc_id, text in corpus.items() if doc_id not in held_out], 3
    )
    rows = sorted(collect_tuples(language_model_scores(spark, corpus_dir)))
    for (doc_id, is_held_out, *scores), text in zip(rows, corpus.values(), strict=True):
        assert is_held_out == (doc_id in held_out) and scores == pytest.approx(
            model.scores(text), rel=1e-12
        )
    assert (
        sum(
            score - unigram_score
            for doc_id, *_, unigram_score, score in rows
            if doc_id in held_out
        )
        > 0
    )


def test_scores_are_zero_without_training_documents(spark):
    scored = score_with_language_model(
        documents(spark, ["a b"]), F.lit(None).cast("boolean")
    )
    assert collect_tuples(scored) == [(0, 3, 0, 0, 0.0, 0.0)]
