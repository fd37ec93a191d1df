"""Score documents for toxicity with a convolutional network and reject them using per-language thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm.batches import map_rows
from linepulse.llm.convnet import ConvNet, train_convnet
from linepulse.llm.documents import text_bytes, temp_column_name
from linepulse.llm.thresholds import DEFAULT_THRESHOLD, calibrate
from linepulse.operators.joins import broadcast_if_small, bloom_prefilter
from linepulse.scratch import checkpoint

MAX_TRAINING_ROWS = 5000
MAX_TRAINING_BYTES = 24 * 1024 * 1024
CALIBRATION_FOLDS = 5
IDENTITY = ["doc_id", "draw"]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a DataFrame of the ``threshold`` for each ``lang`` with enough labels of both classes."""

    network: ConvNet
    thresholds: DataFrame


def _language_column(docs: DataFrame) -> Column:
    return (
        F.col("lang")
        if "lang" in map(str.lower, docs.columns)
        else F.lit(None).cast("string")
    )


def _score_column(network: ConvNet) -> Column:
    return map_rows(lambda: network.score, "double", text_bytes())


def _select_training_sample(
    hashed_docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return the keys and labels of the first documents in ``draw`` order that fit the row and byte limits."""
    sizes = (
        hashed_docs.select(*IDENTITY, F.length("text").alias("size"))
        .filter(F.col("size") <= max_bytes)
        .distinct()
    )
    candidates = sizes.join(labels, "doc_id").orderBy("draw").limit(max_rows)
    sample = candidates.withColumn(
        "so_far", F.sum("size").over(Window.orderBy("draw"))
    ).filter(F.col("so_far") <= max_bytes)
    return checkpoint(sample.select(*IDENTITY, "label"))


def _fit_network(hashed_docs: DataFrame, sample: DataFrame) -> ConvNet:
    """Fit the network on the full texts of the sample. No other text is shuffled or collected."""
    rows = (
        hashed_docs.join(F.broadcast(sample), IDENTITY)
        .select("draw", "text", "label")
        .distinct()
        .collect()
    )
    rows.sort(key=lambda row: row.draw)
    return train_convnet([row.text for row in rows], [row.label for row in rows])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train a model from ``labels``, rows of ``doc_id`` and ``toxic`` (0 or 1), and the matching documents.

    The network is fitted on a sample of full texts capped by ``max_training_rows`` and ``max_training_bytes``. All other
    labelled documents are used to calibrate the thresholds. A fifth of the labelled ids is always held out, so small
    tables are calibrated too. Null labels and ids are ignored, and an id with conflicting labels is treated as toxic.
    Without labels, no document is rejected.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") != 0).alias("label"))
    )
    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0
    sample_hash = F.xxhash64("doc_id", text_bytes()).alias("draw")
    hashed_docs = docs.select(
        "doc_id",
        _language_column(docs).alias("lang"),
        sample_hash,
        text_bytes().alias("text"),
    )
    sample = _select_training_sample(
        hashed_docs,
        doc_labels.filter(~is_held_out),
        max_training_rows,
        max_training_bytes,
    )
    network = _fit_network(hashed_docs, sample)
    # Score before joining to the labels so that only scores are shuffled, not texts.
    calibration_docs = bloom_prefilter(hashed_docs, labels, ["doc_id"]).join(
        F.broadcast(sample), IDENTITY, "left_anti"
    )
    scored = calibration_docs.select(
        "doc_id", "lang", _score_column(network).alias("score")
    ).join(doc_labels, "doc_id")
    return ToxicityModel(network, checkpoint(calibrate(scored, "lang")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, the ``threshold`` for the row's ``lang`` and a ``rejected`` flag.

    The score depends only on the text, which is never truncated. Null is scored as empty, like any text without words.
    A missing, null or uncalibrated language uses a threshold of 0.5, and a score equal to the threshold is rejected.
    Rows are scored independently of their ids. Colliding columns are overwritten, and empty input gives empty output.
    """
    lang_key = temp_column_name("lang")
    thresholds = broadcast_if_small(
        model.thresholds.withColumnRenamed("lang", lang_key)
    )
    scored = docs.drop("threshold").withColumn("score", _score_column(model.network))
    joined = scored.join(
        thresholds, _language_column(docs) == F.col(lang_key), "left"
    ).drop(lang_key)
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return joined.withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    )
