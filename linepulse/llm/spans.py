"""Find, choose and mask spans of a text with built-in expressions.

A span is a struct with a ``kind``, a ``start`` and an exclusive ``end``, counted in code points from 0.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from linepulse.llm.arrays import nested_literal, let, prefix_scan

CONTEXT_CHARS = 32
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"
_RULES_SCHEMA = (
    "array<struct<kind: string, clue: string, pattern: string, base: boolean>>"
)


@dataclass(frozen=True)
class SpanRule:
    """A pattern that proposes spans of a kind. Valid matches of a ``base`` rule are reported whatever a model says.

    Every match holds the ``clue``, a cheap pattern that must not overlap a different clue of the same set of rules.
    """

    kind: str
    clue: str
    pattern: str
    base: bool = False


def find_matches(text: Column, pattern: Column) -> Column:
    """The leftmost non-overlapping matches: ``start``, ``end``, ``value`` and the text ``before`` and ``after``."""

    def locate(values: Column, gaps: Column) -> Column:
        def describe(end: Column, at: Column) -> Column:
            return F.struct(
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.right(gaps[at], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[at + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        steps = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(prefix_scan(steps, operator.add), describe)

    def with_gaps(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: locate(values, gaps),
        )

    return let(F.regexp_extract_all(text, pattern, 0), with_gaps)


def propose_spans(
    text: Column,
    rules: Sequence[SpanRule],
    describe: Callable[[Column, Column], Column],
) -> Column:
    """``describe(rule, match)`` for all matches of all rules. One scan for their clues tells which rules can match."""
    listed = nested_literal([asdict(rule) for rule in rules], _RULES_SCHEMA)
    clues = F.array_distinct(
        F.regexp_extract_all(
            text, F.lit("|".join(sorted({rule.clue for rule in rules}))), 0
        )
    )

    def applicable(seen: Column) -> Column:
        return F.filter(
            listed, lambda rule: (seen != "") & F.regexp_like(seen, rule["clue"])
        )

    def found(rule: Column) -> Column:
        return F.transform(
            find_matches(text, rule["pattern"]), lambda match: describe(rule, match)
        )

    return F.flatten(F.transform(let(F.array_join(clues, " "), applicable), found))


def _sort_spans_by(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    def keyed(span: Column) -> Column:
        return F.struct(
            *(part.alias(f"key{number}") for number, part in enumerate(key(span))),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, keyed))["span"]


def _running_max_end(spans: Column) -> Column:
    """Per span of a list ordered by start, and once more at its end: where the spans before it end."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def resolve_overlaps(spans: Column, kinds: Sequence[str]) -> Column:
    """Keep every span marked ``base`` and the others that no span contains, ordered by start, kind and end."""

    def uncovered(ordered: Column) -> Column:
        return let(
            _running_max_end(ordered),
            lambda reach: F.filter(
                ordered, lambda s, at: s["base"] | (s["end"] > reach[at])
            ),
        )

    kept = let(
        _sort_spans_by(spans, lambda s: (s["start"], -s["end"], ~s["base"])), uncovered
    )
    return _sort_spans_by(
        kept,
        lambda s: (
            s["start"],
            F.array_position(F.lit(list(kinds)), s["kind"]),
            s["end"],
        ),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace spans, ordered by start, by ``[KIND]``. Overlapping spans share the first one's mark."""

    def rewrite(wide: Column, reach: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            characters = F.substring(wide, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), characters), "UTF-32")

        def up_to_mark(span: Column, at: Column) -> Column:
            mark = F.concat(
                piece(reach[at], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= reach[at], mark)

        rest = piece(F.element_at(reach, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to_mark), ""), rest)

    # In UTF-32 a piece is found by its offset; in UTF-8 each would be counted from the start of the text.
    rewritten = let(
        F.encode(text, "UTF-32"),
        lambda wide: let(_running_max_end(spans), lambda reach: rewrite(wide, reach)),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
