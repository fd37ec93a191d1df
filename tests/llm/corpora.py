"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_text(seed, words):
    """Generate random words of two to seven letters, varied enough that texts with different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 7)))
        for _ in range(words)
    )


def documents(spark, texts):
    """Create a documents DataFrame from a list of texts or a dict mapping document ID to text."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "en", f"s{doc_id % 5}", len(text or ""))
            for doc_id, text in id_text_pairs
        ],
    )


def collect_by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def read_texts(spark, data_dir, table="documents"):
    return {
        row[0]: row[1]
        for row in spark.read.parquet(f"{data_dir}/{table}.parquet").collect()
    }


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
