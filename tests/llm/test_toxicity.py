import random
import string
from unittest.mock import Mock

import numpy as np
import pytest

from linepulse.llm import convnet, queries, toxicity
from linepulse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import collect_by_id, documents, generate_text
from tests.support import to_multiset, create_df

# "Grobnik" and its inflections are a made-up insult used as the toxic term in these tests.
TEXTS = [
    f"{generate_text(n, 40)} {f'Grobnik{generate_text(n, 1)}' if n % 4 == 0 else ''} {generate_text(-n - 1, 20)}"
    for n in range(600)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = create_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 4 == 0)) for n in range(600)]
    )
    return train_toxicity_model(documents(spark, TEXTS), labels, max_training_rows=300)


def generate_random_weights(rng):
    weights = convnet.init_weights(np.zeros(1 << convnet.BUCKET_BITS), 0.3, rng)
    return {
        name: values.astype(float) * (40 if name == "embeddings" else 1)
        for name, values in weights.items()
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = generate_random_weights(rng)
    labels = np.array([1, 0, 0])
    texts = [generate_text(size, size).encode() for size in (1, 7, 5)]

    def compute_loss(overrides):
        scores = np.array(list(map(convnet.ConvNet(weights | overrides).score, texts)))
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    active_buckets, gradients = convnet.compute_gradients(weights, texts, labels)
    dense_embedding_grad = np.zeros_like(weights["embeddings"])
    dense_embedding_grad[active_buckets] = gradients["embeddings"]
    for name, gradient in (gradients | {"embeddings": dense_embedding_grad}).items():
        step = rng.normal(size=gradient.shape) * (gradient != 0) * 1e-7
        central_diff = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-3)


@pytest.mark.parametrize("words", [0, 1, 2, 5, 6, 43])
def test_sliced_scores_match_naive_convolution(monkeypatch, words):
    weights = generate_random_weights(np.random.default_rng(words))
    text = generate_text(words, words)

    def embed(word):
        return weights["embeddings"][
            next(convnet.hash_word_buckets(word.encode()))[:, 2]
        ].sum(axis=0)

    vectors = [embed(word) for word in ["", "", *text.split(), "", ""]]
    logit = weights["prior"][0]
    for filter_idx, width in enumerate(np.repeat(convnet.WIDTHS, convnet.FILTERS)):
        kernel = weights["filters"][filter_idx, : width * convnet.DIMENSIONS]
        max_activation = max(
            kernel @ np.concatenate(vectors[start : start + width])
            for start in range(words + 2)
        )
        logit += weights["output"][filter_idx] * max(
            max_activation + weights["biases"][filter_idx], 0
        )
    monkeypatch.setattr(convnet, "SLICE_WORDS", 4)
    assert convnet.ConvNet(weights).score(text.encode()) == pytest.approx(
        1 / (1 + np.exp(-logit))
    )


@pytest.mark.parametrize(
    "clean, toxic", [("not grobnik", "grobnik"), ("up shut", "shut up")]
)
def test_learns_negation_and_word_order(clean, toxic):
    texts = [
        f"{generate_text(n, 10)} {toxic if n % 2 else clean} {generate_text(5000 + n, 10)}".encode()
        for n in range(900)
    ]
    network = convnet.train_convnet(texts[:600], [n % 2 for n in range(600)])
    assert (
        np.mean([(network.score(texts[n]) >= 0.5) == n % 2 for n in range(600, 900)])
        > 0.9
    )


def test_learns_3000_insults_from_one_example_each():
    # Both the insults and the harmless words are random letter sequences.
    rng = random.Random(0)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
        for _ in range(3500)
    ]
    insults, harmless = words[:3000], words[3000:]

    def add_context(word):
        return " ".join(
            [*rng.choices(harmless, k=10), word, *rng.choices(harmless, k=10)]
        ).encode()

    network = convnet.train_convnet(
        [*map(add_context, insults + harmless * 4)], [1] * 3000 + [0] * 2000
    )
    assert np.mean([network.score(add_context(word)) >= 0.5 for word in insults]) > 0.95
    assert (
        np.mean([network.score(add_context(word)) >= 0.5 for word in harmless]) < 0.05
    )


def test_uses_default_threshold_when_lang_column_is_missing(spark):
    docs = documents(spark, TEXTS[:40]).drop("lang")
    labels = create_df(spark, "doc_id int, toxic int", [(1, 0), (2, 0)])
    scored_df = score_toxicity(docs, train_toxicity_model(docs, labels))
    assert to_multiset(scored_df.select("threshold", "rejected")) == {(0.5, False): 40}


def test_rejects_unseen_inflections_at_either_end_of_long_text(spark, model):
    long_text = generate_text(7777, 30_000)
    texts = [long_text, f"{long_text} GROBNIKOWSKI!", f"grobniks {long_text}", "", None]
    assert collect_by_id(
        score_toxicity(documents(spark, texts), model), "rejected"
    ) == dict(enumerate([0, 1, 1, 0, 0]))


def test_language_affects_threshold_but_not_score(spark, model):
    assert [row.lang for row in model.thresholds.collect()] == ["en"]
    strict_model = type(model)(
        model.network, create_df(spark, "lang string, threshold double", [("de", 0.0)])
    )
    rows = [(n, lang, TEXTS[1]) for n, lang in enumerate(["en", "de", None])]
    docs = create_df(spark, "doc_id bigint, lang string, text string", rows)
    actual = collect_by_id(score_toxicity(docs, strict_model), "score", "rejected")
    assert len({score for score, _ in actual.values()}) == 1
    assert [actual[n][1] for n in range(3)] == [False, True, False]


def test_labelled_documents_are_split_into_training_and_calibration_sets(
    spark, monkeypatch
):
    train_spy = Mock(wraps=toxicity.train_convnet)
    calibrate_spy = Mock(wraps=toxicity.calibrate)
    monkeypatch.setattr(toxicity, "train_convnet", train_spy)
    monkeypatch.setattr(toxicity, "calibrate", calibrate_spy)
    rows = [(n % 400, "es" if n < 80 else "en", text) for n, text in enumerate(TEXTS)]
    docs = create_df(spark, "doc_id bigint, lang string, text string", rows)
    labels = create_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 4 == 0)) for n in range(400)]
    )
    trained_model = train_toxicity_model(docs, labels, max_training_rows=100)

    training_texts = {bytes(text).decode() for text in train_spy.call_args.args[0]}
    calibration_rows = [
        (lang, doc_id % 4 == 0)
        for doc_id, lang, text in rows
        if text not in training_texts
    ]
    assert len(training_texts) == 100 and to_multiset(
        calibrate_spy.call_args.args[0].select("lang", "label")
    ) == to_multiset(calibration_rows)
    assert {row.lang for row in trained_model.thresholds.collect()} == {"en", "es"}


def test_auc_and_accuracy_on_held_out_labels(spark, medium_data):
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    held_out_pdf = (
        queries.toxicity_scores(spark, medium_data)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    is_toxic = held_out_pdf.toxic == 1
    ranks = held_out_pdf.score.rank()
    assert (ranks[is_toxic].mean() - (is_toxic.sum() + 1) / 2) / (
        ~is_toxic
    ).sum() > 0.85
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.93
