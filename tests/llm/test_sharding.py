import math
import struct
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from linepulse.llm import queries
from linepulse.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpora import collect_by_id, documents, read_texts
from tests.support import column


@pytest.mark.parametrize("rows", [1, 2, 3, 17, 1000, 1025])
def test_permute_is_an_invertible_permutation(spark, rows):
    permuted_df = spark.range(rows).withColumn(
        "place", permute(F.col("id"), rows, seed=5)
    )
    assert sorted(column(permuted_df, "place")) == list(range(rows))
    assert permuted_df.filter(
        permute(F.col("place"), rows, seed=5, inverse=True) != F.col("id")
    ).isEmpty()


def compute_reference_permutation(index, num_rows, seed):
    width = math.ceil(math.sqrt(num_rows))
    moduli = width, math.ceil(num_rows / width)
    while True:
        halves = [index % width, index // width]
        for round_idx in range(8):
            digest = 42
            for chunk in (
                struct.pack("<i", seed),
                struct.pack("<i", round_idx),
                struct.pack("<q", halves[1 - round_idx % 2]),
            ):
                digest = xxhash.xxh64_intdigest(chunk, digest)
            halves[round_idx % 2] = (
                halves[round_idx % 2] + digest - (digest >> 63 << 64)
            ) % moduli[round_idx % 2]
        index = halves[0] + width * halves[1]
        if index < num_rows:
            return index


@pytest.mark.parametrize("rows", [5, 1025])
def test_shards_and_slots_match_reference_feistel_network(spark, rows):
    actual = collect_by_id(
        assign_shards(documents(spark, ["text"] * rows), 7, seed=3), "slot", "shard"
    )
    assert actual == {
        doc_id: divmod(compute_reference_permutation(doc_id, rows, 3), 7)
        for doc_id in range(rows)
    }


def test_permute_is_uniform_and_uncorrelated_for_a_trillion_rows(spark):
    num_rows = 10**12 + 39
    positions = np.array(
        column(
            spark.range(3000).select(permute(F.col("id"), num_rows).alias("place")),
            "place",
        )
    )
    assert len(set(positions)) == 3000 and positions.max() < num_rows
    assert (
        np.histogram(positions, 10, (0, num_rows))[0].min() > 230
        and abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.08
    )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark, fragmented):
    docs = documents(spark, ["same"] * 500)
    baseline = collect_by_id(assign_shards(docs, 7), "shard", "slot")
    assert (
        collect_by_id(assign_shards(docs.repartition(5), 7), "shard", "slot")
        == baseline
    )
    assert collect_by_id(assign_shards(docs, 7, seed=1), "shard", "slot") != baseline


def test_shuffled_shards_are_balanced_with_contiguous_slots(spark, small_data):
    texts = read_texts(spark, small_data)
    actual = collect_by_id(
        queries.shuffled_shards(spark, small_data),
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == expected
    assert sorted(slot * 16 + shard for _, _, shard, slot in actual.values()) == list(
        range(len(texts))
    )


def test_write_shards_sorts_rows_by_slot(spark, workspace):
    write_shards(
        documents(spark, [str(n) for n in range(100)]), workspace.path("shards"), 3
    )
    assert column(spark.read.parquet(workspace.path("shards/shard=0")), "slot") == list(
        range(34)
    )


def test_write_shards_output_is_readable_for_empty_input(spark, workspace):
    write_shards(documents(spark, []), workspace.path("shards"), 3)
    assert column(spark.read.parquet(workspace.path("shards")), "shard") == []
