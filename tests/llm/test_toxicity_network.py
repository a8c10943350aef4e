import numpy as np
import pytest

from keelson.llm import toxicity
from keelson.llm.toxicity import N_INPUTS, STRIDE, WINDOW, Network, worst_scores


def windows_of(words):
    """Every window of a text by itself, as the network takes it."""
    starts = [0]
    while starts[-1] + WINDOW < len(words):
        starts.append(starts[-1] + STRIDE)
    for start in starts:
        window = words[start:start + WINDOW]
        yield window[:, None, :], np.ones((len(window), 1, 1), dtype=np.float32)


def test_a_text_has_the_score_of_its_worst_window():
    random = np.random.default_rng(1)
    network = Network()
    texts = [random.normal(0, 2, (n, N_INPUTS)).astype(np.float32) for n in (1, 5, 47, 48, 49, 84, 85, 500, 0, 3)]
    expected = [max((float(network.scores(*w)[0]) for w in windows_of(t)), default=0.0) if len(t) else 0.0 for t in texts]
    assert worst_scores(network, iter(texts), len(texts)) == pytest.approx(expected, abs=1e-5)


def test_windows_cover_every_word():
    for n in range(1, 400):
        covered = set()
        for first in toxicity._windows(n):
            covered |= set(range(first, min(n, first + WINDOW)))
        assert covered == set(range(n))


def test_gradients_equal_finite_differences():
    random = np.random.default_rng(2)
    network = Network()
    inputs = random.normal(0, 1, (7, 5, N_INPUTS))
    mask = (np.arange(7)[:, None] < np.array([7, 3, 1, 5, 7])).astype(float)[:, :, None]
    labels = np.array([1, 0, 1, 0, 0])
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}

    def loss():
        scores = network.scores(inputs * mask, mask)
        return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))

    found = network.gradients(inputs * mask, mask, labels)
    assert found.keys() == network.weights.keys()
    for name, weights in network.weights.items():
        for place in random.integers(0, weights.size, 12):
            kept, step = weights.flat[place], 1e-2
            losses = []
            for weights.flat[place] in (kept + step, kept - step):
                losses.append(loss())
            weights.flat[place] = kept
            slope = (losses[0] - losses[1]) / (2 * step)
            assert found[name].flat[place] == pytest.approx(slope, rel=0.02, abs=2e-4), name


def test_one_text_of_each_document_is_learned_from(spark):
    rows = [(i, f"text {i}") for i in range(200)] + [(1, "a text"), (1, None), (2, "text 2"), (None, "no id")]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(150)] + [(None, 1), (4, 2), (7, None)], "doc_id long, toxic int")
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    chosen = toxicity.labelled_texts(documents, labels, 1000)
    known = labels.where(~toxicity.held_out(labels["doc_id"]) & labels["toxic"].isin(0, 1)).collect()
    got = {r["doc_id"]: (r["part"], bytes(r["text"]).decode()) for r in chosen.collect()}
    assert chosen.count() == len(got) and got.keys() == {r["doc_id"] for r in known}
    assert all(text == ("a text" if i == 1 else f"text {i}") for i, (_, text) in got.items())
    sizes = [sum(part == p for part, _ in got.values()) for p in range(4)]
    assert abs(sizes[0] - sizes[2]) <= 1 and abs(sizes[1] - sizes[3]) <= 1 and min(sizes) > 0
    assert toxicity.labelled_texts(documents, labels, 20).count() == 20
