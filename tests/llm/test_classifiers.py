"""Tests for the quality and toxicity models: exact inference, gradients, held-out accuracy and edge cases."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from pressmark.llm import jobs, recurrent
from pressmark.llm.quality import fit_quality, forward_backward
from pressmark.llm.toxicity import fit_toxicity
from tests.llm.support import make_dataframe, prose
from tests.support import evaluate, read_rows, collect_tuples

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic word stems used as placeholders for insults.
INSULTS = ("zzark", "grrum")


def fit_model(spark, fit, examples):
    """Fit a model on the examples plus null, blank, unmatched and duplicate rows that must not affect it."""
    docs = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    docs += [(None, "no id"), (-1, None), (-2, " "), (-3, "no label"), *docs[:1]]
    labels += [(None, 1), (-1, 1), (-2, 1), (-3, None), (-4, 0), *labels[:1]]
    return fit(
        make_dataframe(spark, docs), make_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    evidence = rng.normal(0, 2, 9)
    transitions = rng.normal(0, 1, (2, 2))
    is_start = np.isin(np.arange(9), [0, 1, 7])
    labels = np.array(list(product([0, 1], repeat=9)))
    steps = (2 * np.roll(labels, 1, axis=1) + labels)[:, ~is_start]
    weight = np.exp(labels @ evidence + transitions.ravel()[steps].sum(axis=1))
    marginals, counts, log_partition = forward_backward(evidence, is_start, transitions)
    assert marginals == pytest.approx(weight @ labels / weight.sum())
    assert counts.ravel() == pytest.approx(
        [weight @ (steps == step).sum(axis=1) / weight.sum() for step in range(4)]
    )
    assert log_partition == pytest.approx(np.log(weight.sum()))


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = recurrent.initial_weights(3, 2, 5, rng)
    weights = {
        name: rng.normal(0, 0.5, param.shape) for name, param in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0.0, 1, 1, 0])

    def compute_loss():
        logits = recurrent.logits(weights, inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = recurrent.gradients(weights, inputs, labels)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        perturbation = rng.normal(0, 1e-7, values.shape)
        loss_before = compute_loss()
        values += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_quality_score_is_fraction_of_bytes_in_good_lines(spark):
    rng = random.Random(7)

    def make_text(n_lines, is_good):
        lines = (prose(rng, rng.randint(5, 30)) for _ in range(n_lines))
        return "\n".join(
            line.capitalize() + "." if is_good else line.replace(" ", "### ")
            for line in lines
        )

    model = fit_model(
        spark,
        fit_quality,
        [(make_text(rng.randint(1, 5), n % 3 > 0), int(n % 3 > 0)) for n in range(300)],
    )
    good = make_text(6, True)
    bad = make_text(2, False)
    texts = [good, bad, f"{good}\n\n{bad}", make_text(20_000, True), None, "", " \n "]
    expected = [1, 0, len(good.encode()) / len(f"{good}{bad}".encode()), 1, 0, 0, 0]
    assert evaluate(spark, model.score, texts) == pytest.approx(expected, abs=0.06)
    (line_scores,) = evaluate(spark, model.line_scores, [texts[2]])
    assert [(line.line, line.good > 0.5) for line in line_scores] == [
        (n, n < 6) for n in range(9) if n != 6
    ]


def test_detects_single_insult_at_any_position_and_with_unseen_spelling(spark):
    rng = random.Random(8)

    def make_example(is_toxic):
        insult = (
            rng.choice(INSULTS) + rng.choice(["", "a", "os", "el", "un"])
            if is_toxic
            else ""
        )
        return (
            f"{prose(rng, rng.randint(1, 90))} {insult} {prose(rng, rng.randint(0, 90))}",
            int(is_toxic),
        )

    model = fit_model(
        spark, fit_toxicity, [make_example(i % 6 == 0) for i in range(400)]
    )
    toxic_texts = [
        f"{prose(rng, position)} zzarkos {prose(rng, 60 - position)}"
        for position in range(61)
    ]
    toxic_texts += ["GRRUMISH!", prose(rng, 60_000) + " grrum"]
    assert min(evaluate(spark, model.score, toxic_texts)) > 0.7
    benign_texts = ["ba", prose(rng, 60_000) + "bace" * 100_000, None, "", " \t"]
    short_score, long_score, *blank_scores = evaluate(spark, model.score, benign_texts)
    assert max(short_score, long_score) < 0.3 and blank_scores == [0, 0, 0]


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_empty_training_set_gives_neutral_score(spark, fit):
    model = fit(make_dataframe(spark, []), make_dataframe(spark, [], LABELS_SCHEMA))
    assert evaluate(spark, model.score, ["some words", None]) == pytest.approx([0.5, 0])
    assert not make_dataframe(spark, []).select(model.score("text")).collect()


@pytest.mark.parametrize(
    ("job", "label"), [(jobs.score_quality, "quality"), (jobs.score_toxicity, "toxic")]
)
def test_jobs_reach_high_recall_for_both_classes_on_held_out_documents(
    spark, medium, job, label
):
    rows = collect_tuples(job(spark, medium))
    assert [row[0] for row in rows] == sorted(
        row["doc_id"] for row in read_rows(medium, "documents")
    )
    n_folds, held_out_fold = (4, 2) if label == "quality" else (3, 1)
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    # Some low-quality sample documents are labelled toxic even though they no longer contain a toxic word.
    labels = [
        row
        for row in read_rows(medium, "labels")
        if label == "quality" or row["quality"] or not row["toxic"]
    ]
    true_labels = {row["doc_id"]: row[label] for row in labels}
    for target in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == target
                    for row in rows
                    if row[1] and true_labels.get(row[0]) == target
                ]
            )
            > 0.95
        )
