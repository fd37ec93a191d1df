"""Align the output of two tokenizers over a corpus, for transferring a model from one vocabulary to the other.

A group ends wherever an A token and a B token end at the same byte offset. Within a group, every A token is linked to
every B token. Documents are shuffled by their full text so that each distinct text is tokenized and aligned only once.
Its links are weighted by its occurrence count, and its metrics are joined back to all documents with that text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.batches import map_rows
from linepulse.llm.documents import join_on_document_key, key_columns, text_bytes
from linepulse.llm.vocabularies import LAST, OF_B, PairEncoder, Vocabulary
from linepulse.operators.joins import lookup_join
from linepulse.scratch import checkpoint

# Maximum number of frequent pairs to broadcast to every task, at 17 bytes each. Rarer pairs use a shuffle join.
BROADCAST_PAIRS = 2**20

_ALIGNED = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: binary, links: binary>"
_MEASURED = "struct<n_best: bigint, count_sum: bigint, rare: array<struct<pair: bigint, links: bigint>>>"


@dataclass(frozen=True)
class Alignment:
    """Alignment result: ``documents`` with metrics, and linked ``pairs`` (``a``, ``b``, ``documents``, ``best``)."""

    documents: DataFrame
    pairs: DataFrame


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total weight of each."""
    order = keys.argsort()
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(weights[order], starts)


def _count_links(
    tokens: np.ndarray, b_vocab_size: int, pair_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the linked pairs in ``PairEncoder`` output, encoded as ``a * b_vocab_size + b``, and their link counts."""
    flags = (tokens & 3).astype(np.uint8)
    ids = (tokens >> 2).astype(pair_dtype)
    b_starts = (flags == LAST).nonzero()[0] + 1
    ends = (flags == OF_B + LAST).nonzero()[0] + 1
    starts = np.concatenate(([0], ends[:-1]))
    fanout = (ends - b_starts).repeat(b_starts - starts)
    link_offsets = fanout.cumsum()
    if link_offsets[-1] <= 8 * len(tokens):
        b_indices = np.arange(link_offsets[-1]) + (
            ends.repeat(b_starts - starts) - link_offsets
        ).repeat(fanout)
        return np.unique_counts(
            (ids.compress(flags < OF_B) * b_vocab_size).repeat(fanout)
            + ids.take(b_indices)
        )
    # A long run of one character can form a single group. Count identical tokens instead of enumerating every link.
    side_counts = [
        np.unique_counts(side)
        for side in np.split(tokens >> 2, np.union1d(b_starts, ends[:-1]))
    ]
    groups = list(zip(side_counts[::2], side_counts[1::2]))
    pairs = [
        np.add.outer(a.values.astype(int) * b_vocab_size, b.values) for a, b in groups
    ]
    link_counts = [np.outer(a.counts, b.counts) for a, b in groups]
    return _sum_by_key(
        np.concatenate(pairs, axis=None), np.concatenate(link_counts, axis=None)
    )


def _pack_links(pairs: np.ndarray, link_counts: np.ndarray) -> bytes:
    """Serialize sorted pairs and their link counts, using delta encoding and byte shuffling to improve compression."""
    values = np.concatenate(
        (pairs[:1], pairs[1:] - pairs[:-1], link_counts), dtype=np.int64
    )
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_links(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, link_counts = (
        np.frombuffer(packed, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .reshape(2, -1)
    )
    return deltas.cumsum(), link_counts


def _make_aligner(a: Vocabulary, b: Vocabulary) -> Callable[[bytes], tuple]:
    encoder = PairEncoder(a, b)
    compress = zstandard.ZstdCompressor(1).compress
    pair_dtype = np.min_scalar_type(len(a.tokens) * len(b.tokens))
    id_strings = np.array(
        [b"%d" % token_id for token_id in range(max(len(a.tokens), len(b.tokens)))]
    )
    delimited_ids = np.strings.add(id_strings[:, None], [b",", b"|", b",", b";"])

    def align(text: bytes) -> tuple:
        decoded = text.decode(errors="ignore")
        tokens = encoder.encode(decoded) if text and decoded.encode() == text else None
        if tokens is None:
            return 0, 0, 0, 0, b"", compress(b"")
        groups = delimited_ids.take(tokens).tobytes().translate(None, b"\0")[:-1]
        n_b = np.count_nonzero(tokens & OF_B)
        pairs, link_counts = _count_links(tokens, len(b.tokens), pair_dtype)
        n_groups = np.count_nonzero(tokens & LAST) // 2
        return (
            len(tokens) - n_b,
            n_b,
            n_groups,
            link_counts.sum(),
            groups,
            compress(_pack_links(pairs, link_counts)),
        )

    return align


def _count_batch_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts per pair for each batch of distinct texts."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for start in range(0, len(batch), 512):
            chunk = batch.slice(start, 512)
            pairs = [
                _unpack_links(decompress(links))[0]
                for links in chunk["links"].to_pylist()
            ]
            weights = chunk["copies"].to_numpy().repeat(list(map(len, pairs)))
            yield pa.record_batch(
                list(_sum_by_key(np.concatenate(pairs), weights)), ["pair", "documents"]
            )


def _count_pairs(aligned: DataFrame, b_vocab_size: int) -> DataFrame:
    partial_counts = aligned.select("links", "copies").mapInArrow(
        _count_batch_pairs, "pair bigint, documents bigint"
    )
    counts = checkpoint(
        partial_counts.groupBy("pair").agg(F.sum("documents").alias("documents"))
    )
    pairs = counts.withColumns(
        {
            "a": F.call_function("div", "pair", F.lit(b_vocab_size)),
            "b": F.col("pair") % b_vocab_size,
        }
    )
    # Safe to broadcast: at most one row per token id in vocabulary A.
    max_counts = F.broadcast(
        pairs.groupBy("a").agg(F.max("documents").alias("highest"))
    )
    return pairs.join(max_counts, "a").withColumn(
        "best", F.col("documents") == F.col("highest")
    )


def _collect_frequent_pairs(pairs: DataFrame) -> tuple[list[np.ndarray], bool]:
    """Collect the most frequent pairs, sorted by pair, and return whether they include all pairs.

    The minimum document count is the lowest power of two that leaves at most ``BROADCAST_PAIRS`` pairs.
    """
    histogram = pairs.groupBy(F.length(F.bin("documents"))).count().collect()
    min_count, running_total = 0, 0
    for bit_length, n_pairs in sorted(histogram, reverse=True):
        running_total += n_pairs
        if running_total > BROADCAST_PAIRS:
            min_count = 2**bit_length
            break
    frequent_pairs = (
        pairs.filter(F.col("documents") >= min_count)
        .select("pair", "documents", "best")
        .toArrow()
        .sort_by("pair")
    )
    return [column.to_numpy() for column in frequent_pairs.columns], not min_count


def _make_metrics_fn(
    known: np.ndarray, documents: np.ndarray, best: np.ndarray
) -> Callable[[bytes], tuple]:
    decompress = zstandard.ZstdDecompressor().decompress
    padded = np.append(known, -1)

    def compute_metrics(packed: bytes) -> tuple:
        pairs, link_counts = _unpack_links(decompress(packed))
        indices = known.searchsorted(pairs)
        is_known = padded[indices] == pairs
        rare_pairs = list(
            zip(pairs[~is_known].tolist(), link_counts[~is_known].tolist())
        )
        indices = indices[is_known]
        link_counts = link_counts[is_known]
        return link_counts @ best[indices], link_counts @ documents[indices], rare_pairs

    return compute_metrics


def _add_alignment_metrics(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replace each distinct text's ``links`` with the ``n_best`` and ``count_sum`` metrics."""
    frequent_pairs, is_complete = _collect_frequent_pairs(pairs)
    metrics = map_rows(
        partial(_make_metrics_fn, *frequent_pairs), _MEASURED, F.col("links")
    )
    metrics_df = checkpoint(
        aligned.withColumn("links", metrics).select("*", "links.*").drop("links")
    )
    if is_complete:
        return metrics_df.drop("rare")
    # No hot keys in this join: for each rare pair, a million others are about as frequent or more so.
    rare_links = metrics_df.select("digest", F.inline("rare")).join(pairs, "pair")
    weights = {"n_best": F.col("best").cast("int"), "count_sum": F.col("documents")}
    rare_sums = F.struct(
        *(
            F.sum(F.col("links") * weight).alias(name)
            for name, weight in weights.items()
        )
    )
    combined_df = metrics_df.drop("rare").join(
        rare_links.groupBy("digest").agg(rare_sums.alias("rare")), "digest", "left"
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("rare")[name], F.lit(0))
        for name in weights
    }
    return checkpoint(combined_df.withColumns(totals).drop("rare"))


def parse_groups(groups: Column) -> Column:
    """Parse groups serialized as ``a1,a2|b1;a3|b2,b3`` into an array of structs with ``a`` and ``b`` token ids."""

    def parse_group(group: Column) -> Column:
        return F.struct(
            *(
                F.split(F.split(group, r"\|")[i], ",").cast("array<int>").alias("ab"[i])
                for i in (0, 1)
            )
        )

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def align_documents(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    keep: Callable[[Column], Column] = parse_groups,
) -> Alignment:
    """Add ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups`` to each document.

    Both tokenizers encode the text with a leading space. A pair's count is the number of rows in which it is linked,
    including duplicate rows. ``n_best`` is the number of links whose pair has the highest count for its A id, ties
    included, and ``count_sum`` is the sum of the pair counts over all links. Groups are several times larger than their
    text, so the ``keep`` transform is applied to their serialized form before anything is checkpointed.

    Null or empty texts, and texts that either tokenizer fails to round-trip byte for byte, get no tokens and all-zero
    metrics. Texts are never truncated. See ``documents`` for null ids, column name collisions and empty tables.
    """
    digest = F.unhex(F.sha2(text_bytes(), 256)).alias("digest")
    distinct_texts = docs.groupBy(text_bytes().alias("text")).agg(
        F.count("*").alias("copies")
    )
    result = map_rows(partial(_make_aligner, a, b), _ALIGNED, F.col("text")).alias(
        "result"
    )
    aligned = distinct_texts.select(digest, "copies", result).select(
        "digest", "copies", "result.*"
    )
    aligned = checkpoint(
        aligned.withColumn("groups", keep(F.col("groups").cast("string")))
    )
    pairs = _count_pairs(aligned, len(b.tokens))
    doc_metrics = lookup_join(
        docs.select(*key_columns(), digest).distinct(),
        _add_alignment_metrics(aligned, pairs),
        "digest",
        "copies",
    )
    return Alignment(
        join_on_document_key(docs, doc_metrics.drop("digest")),
        pairs.select("a", "b", "documents", "best"),
    )
