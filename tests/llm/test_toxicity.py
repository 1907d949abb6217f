"""Tests for toxicity filtering. All insults and their obfuscated forms are synthetic."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from playtide.llm.deobfuscation import WORD_START, build_lattice
from playtide.llm.plans import toxicity_scores
from playtide.llm.toxicity import drop_toxic, deobfuscate_texts, train_toxicity_model
from tests.llm.corpora import LONG_TEXT, documents, random_prose, run_sql
from tests.support import make_df, collect_tuples

INSULTS = ["nitwit", "dolt", "buffoon", "scoundrel"]
OBFUSCATED_INSULTS = {
    "n1tw1t": "nitwit",
    "(D0L7!)": "(dolt!)",
    "$c0undr3l": "scoundrel",
    "n i t w i t,": "nitwit,",
    "d.o.l.t": "dolt",
    "sc*undrel": "scoundrel",
    "niiiiitwittt": "nitwit",
    "buffffooooon": "buffoon",
    "d 0 l 7": "dolt",
    "do\u200blt": "dolt",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        random_prose(rng)
        + ("" if n % 5 else " " + " ".join(rng.choices(INSULTS, k=n % 3 + 1)))
        for n in range(500)
    ]
    # Add a heavily duplicated toxic text that contains a rare but harmless word.
    texts += [f"{random_prose(rng)} quixotic dolt nitwit"] * 60
    labels = [(n, int(n % 5 == 0 or n >= 500)) for n in range(len(texts))]
    return train_toxicity_model(
        documents(spark, texts), make_df(spark, labels, "doc_id bigint, label int")
    )


def test_deobfuscates_insults_and_only_lowercases_plain_text(spark, model):
    plain_texts = [
        random_prose(random.Random(2), 30),
        "In 2024, 3.14 and $5.  ",
        "Buffoon!",
        "Ärger\n\n",
        "",
    ]
    texts = [
        f"Kalo {obfuscated} renmi." for obfuscated in OBFUSCATED_INSULTS
    ] + plain_texts
    expected = [f"kalo {word} renmi." for word in OBFUSCATED_INSULTS.values()] + [
        text.lower() for text in plain_texts
    ]
    assert sorted(
        collect_tuples(deobfuscate_texts(documents(spark, texts), model.deobfuscator))
    ) == list(enumerate(expected))


@pytest.mark.parametrize(
    "core", ["k4l0-m1", "r e n 7 a s", "vooo.sh11", "1*1", "ka  lo", "doorr3n"]
)
def test_viterbi_finds_minimum_cost_path(model, core):
    def path_cost(path):
        candidates, edit_costs = zip(*path)
        return (
            sum(edit_costs)
            + model.deobfuscator.spell(WORD_START, "".join(candidates) + " ")[1]
        )

    best_path = min(itertools.product(*build_lattice(core)), key=path_cost)
    assert model.deobfuscator.decode(build_lattice(core)) == "".join(
        candidate for candidate, _ in best_path
    )


def test_drops_documents_with_obfuscated_insults_even_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    clean = [random_prose(rng) for _ in range(20)] + [
        f"{random_prose(rng)} quixotic",
        LONG_TEXT,
        None,
    ]
    toxic = [
        f"{random_prose(rng)} {obfuscated}" for obfuscated in OBFUSCATED_INSULTS
    ] + [f"{LONG_TEXT} d0lt, n i t w i t"]
    assert sorted(
        collect_tuples(drop_toxic(documents(spark, clean + toxic), model), "doc_id")
    ) == list(zip(range(len(clean))))


def test_distinguishes_repeated_insult_from_single_mention(spark):
    rng = random.Random(4)
    texts = [
        f"{random_prose(rng)} {f'{rng.choice(INSULTS)} ' * {0: 5, 1: 5, 2: 1}.get(n % 12, 0)}"
        for n in range(600)
    ]
    labels = make_df(
        spark, [(n, int(n % 12 < 2)) for n in range(600)], "doc_id bigint, label int"
    )
    model = train_toxicity_model(documents(spark, texts), labels)
    mention_score, repeated_score = model.score(
        pa.array(
            [f"{random_prose(rng)} dolt", f"{random_prose(rng)} dolt d0lt dolt dolt"]
        )
    )
    assert mention_score < 0.5 < repeated_score


def test_scores_are_independent_of_batching(model):
    texts = ["d o", "l t", "dolt", None, "nitwit nitwit d0lt"]
    assert model.score(pa.array(texts)).tolist() == [
        model.score(pa.array([text], pa.string()))[0] for text in texts
    ]


def test_held_out_precision_and_recall_meet_threshold(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    labels = dict(collect_tuples(run_sql(data_dir, "SELECT doc_id, toxic FROM labels")))
    rows = collect_tuples(
        toxicity_scores(spark, str(data_dir)), "doc_id", "held_out", "predicted"
    )
    confusion = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, predicted in rows
        if held_out
    )
    assert confusion[1, 1] >= 0.9 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    ), confusion
