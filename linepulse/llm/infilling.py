"""Build fill-in-the-middle (FIM) training examples (Bavarian et al., 2022) by reordering compressed frames.

The two split points and the FIM format are derived from the seed and document id, so output is deterministic across
runs and retries. Encode a corpus once with ``frame_documents``; each seed then decompresses at most two frames per
document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.documents import text_bytes, text_or_empty, temp_column_name
from linepulse.llm.frames import (
    FRAME_BYTES,
    split_frames,
    frame_literal,
    to_frames,
    unit_count,
)

SEED = 42
# Sentinel tokens for the prefix, middle and suffix, and the segment order of each FIM format.
SENTINELS = ("<P>", "<M>", "<S>")
FIM_SEGMENT_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


def frame_documents(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Replace ``text`` with its seekable frames (``framed``) and add a ``has_sentinel`` flag.

    Null text is treated as empty and has no frames. Texts are never truncated, and each row is encoded independently.
    Output columns overwrite input columns of the same name, and empty input produces empty output.
    """
    new_columns = {
        "framed": to_frames(text_bytes(), frame_bytes),
        "has_sentinel": text_or_empty().rlike("|".join(SENTINELS)),
    }
    return docs.withColumns(new_columns).drop("text")


def _hash_random_values(seed: int) -> list[Column]:
    """Derive four pseudorandom unsigned 32-bit integers from the SHA-256 of the seed and document id."""
    digest = F.sha2(
        F.concat(
            F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
        ),
        256,
    )
    return [
        F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    ]


def _select_by_format(
    fim_format: Column, choices: dict[str, Column], default: Column
) -> Column:
    return F.coalesce(
        *(F.when(fim_format == name, choice) for name, choice in choices.items()),
        default,
    )


def fill_in_middle(
    framed_df: DataFrame, seed: int = SEED, percent: int = 50, spm_percent: int = 80
) -> DataFrame:
    """Add the unit count ``n``, the FIM format ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` frames.

    ``framed_df`` is the output of ``frame_documents``. ``percent`` is the percentage of documents to transform, and
    ``spm_percent`` is the percentage of those that use suffix-prefix-middle order. Segments may be empty, e.g. the
    middle when both split points are equal. Texts that are empty, null or contain a sentinel stay ``plain`` and have
    null lengths. Rows with the same id, including all null ids, get the same random values. No shuffle is needed,
    regardless of text length. Output columns overwrite input columns of the same name, and empty input produces empty
    output.
    """
    num_units = unit_count(F.col("framed"))
    temp_name = temp_column_name("pieces")
    split_rand_a, split_rand_b, sample_rand, format_rand = _hash_random_values(seed)
    is_plain = (num_units == 0) | F.col("has_sentinel") | (sample_rand % 100 >= percent)
    fim_format = (
        F.when(is_plain, "plain")
        .when(format_rand % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    split_points = F.when(is_plain, F.array()).otherwise(
        F.sort_array(
            F.array(split_rand_a % (num_units + 1), split_rand_b % (num_units + 1))
        )
    )
    split_df = framed_df.withColumns(
        {
            "n": num_units,
            "form": fim_format,
            temp_name: split_frames(F.col("framed"), split_points),
        }
    )

    segments = F.col(temp_name)
    is_fim = F.col("form") != "plain"
    tagged_segments = [
        F.array_prepend(segments[i]["frames"], frame_literal(sentinel))
        for i, sentinel in enumerate(SENTINELS)
    ]
    outputs = {
        name: F.concat(*(tagged_segments[i] for i in order))
        for name, order in FIM_SEGMENT_ORDERS.items()
    }
    new_columns = {
        "prefix_chars": F.when(is_fim, segments[0]["chars"]),
        "middle_chars": F.when(is_fim, segments[1]["chars"]),
        "output": _select_by_format(F.col("form"), outputs, segments[0]["frames"]),
    }
    return split_df.withColumns(new_columns).drop(temp_name)


def restore_original_frames(output: Column, fim_format: Column) -> Column:
    """Reconstruct the frames of the original text using only the output frames and their FIM format."""
    sentinel_positions = [
        F.array_position(output, frame_literal(sentinel)).cast("int")
        for sentinel in SENTINELS
    ]

    def restore_order(order: tuple[int, ...]) -> Column:
        ends = dict(
            zip(
                order, [*(sentinel_positions[i] for i in order[1:]), F.size(output) + 1]
            )
        )
        return F.concat(
            *(
                F.slice(output, start + 1, ends[i] - start - 1)
                for i, start in enumerate(sentinel_positions)
            )
        )

    return _select_by_format(
        fim_format,
        {name: restore_order(order) for name, order in FIM_SEGMENT_ORDERS.items()},
        output,
    )
