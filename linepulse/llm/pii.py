"""Detect and redact PII: permissive regexes find candidate spans, boosted trees score them, thresholds filter them.

Valid matches of the four base rules are always kept. The model adds what those rules miss, such as mistyped card
numbers, national phone numbers, obfuscated email addresses and adjacent values. Detection runs per row, with no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.arrays import nested_literal, let
from linepulse.llm.boosting import BoostedTrees, fit_boosted_trees
from linepulse.llm.documents import text_or_empty
from linepulse.llm.spans import SpanRule, propose_spans, redact, resolve_overlaps
from linepulse.llm.thresholds import DEFAULT_THRESHOLD, calibrate
from linepulse.scratch import checkpoint

PII_KINDS = ("email", "ip", "card", "phone")
MAX_TRAINING_ROWS = 50_000

_SPAN_KEY = ("kind", "start", "end")
# Possessive quantifiers and lookbehinds don't change the matches. They keep very long runs linear in time and stack-safe.
_EMAIL_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DIGIT_PATTERN = "[0-9]"
RULES = (
    SpanRule(
        "email",
        "@",
        _EMAIL_LOCAL_PART_PATTERN + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    SpanRule(
        "ip", _DIGIT_PATTERN, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", base=True
    ),
    SpanRule("card", _DIGIT_PATTERN, r"[0-9](?:[\x20-]?[0-9])++", base=True),
    SpanRule("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", base=True),
    SpanRule(
        "email",
        r"[(\[]",
        _EMAIL_LOCAL_PART_PATTERN
        + r" ?[(\[](?i:at)[)\]] ?[\w-]++(?:(?:\.| ?[(\[](?i:dot)[)\]] ?)[\w-]++)++",
    ),
    SpanRule(
        "ip", ":", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])"
    ),
    SpanRule(
        "card",
        _DIGIT_PATTERN,
        r"(?<!\d)(?:\d{12,19}|\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}))(?!\d)",
    ),
    SpanRule(
        "phone",
        _DIGIT_PATTERN,
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    SpanRule("phone", _DIGIT_PATTERN, r"(?<![0-9])0[0-9](?:[ .][0-9]{2}){4}(?![0-9])"),
)
# Feature patterns for a span's left context, right context and value.
_LEFT_CONTEXT_PATTERNS = (
    r"(?i)(mail|contact|write to|\bip|host|from|client)\W*\z",
    r"(?i)(card|visa|amex|karte|carte|tarjeta)(\W+(number|no|nr))?\W*\z",
    r"(?i)(call|\btel|phone|fax|telefon|teléfono|mobile)(\W+(number|no|nr|me|us|at|on))*\W*\z",
    r"(?i)(order|invoice|version|isbn|serial|tracking|build|\bref|\bsku)(\W+(number|no|nr|id))?\W*\z",
    r"(\w|[0-9][.,])\z",
    r"[0-9][ -]\z",
)
_RIGHT_CONTEXT_PATTERNS = (r"\A(\w|[.,][0-9])", r"\A[ -][0-9]")
_VALUE_PATTERNS = (
    r"\A\+",
    r"\(",
    "-",
    r"\.",
    "::",
    r"\A0",
    r"\A(19|20)[0-9]{2}[ -]",
    r"(?i)(\.(png|jpe?g|gif|svg)|[0-9])\z",
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees that score candidate spans, and the redaction threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def _is_valid(kind: Column, value: Column, digits: Column) -> Column:
    return (
        F.when(
            kind == "ip",
            F.forall(
                F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
            ),
        )
        .when(
            kind == "card",
            F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    ).eqNullSafe(True)


def _build_candidate_span(rule: Column, match: Column) -> Column:
    kind, value = rule["kind"], match["value"]

    def build_span(digits: Column) -> Column:
        is_valid = _is_valid(kind, value, digits)
        features = [
            *(kind == name for name in PII_KINDS),
            rule["base"],
            is_valid,
            F.length(value),
            F.length(digits),
            F.regexp_count(value, F.lit("[^A-Za-z0-9]")),
            F.regexp_count(value, F.lit("[A-Za-z0-9]{3,}")),
            *(value.rlike(pattern) for pattern in _VALUE_PATTERNS),
            *(match["before"].rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
            *(match["after"].rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
        ]
        return F.struct(
            kind.alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            (rule["base"] & is_valid).alias("base"),
            F.array(*(feature.cast("double") for feature in features)).alias(
                "features"
            ),
        )

    return let(F.regexp_replace(value, "[^0-9]", ""), build_span)


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans, possibly overlapping, with ``features`` and a ``base`` flag for valid base matches."""
    return propose_spans(text, RULES, _build_candidate_span)


def train_pii_model(
    examples_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 15,
    max_depth: int = 5,
) -> PiiModel:
    """Train a model on rows with a ``text`` and its ground-truth ``spans`` (structs of kind, start and end).

    Texts are split 75/25 by hash. The trees are fitted on at most ``max_training_rows`` candidate spans from the
    training split, sampled by hash. All candidates in the held-out split are used to calibrate thresholds that favour
    recall. A null text has no candidates, and null ``spans`` means no positive labels. With no examples or no
    candidates, the model selects only base spans.
    """
    candidates_df = examples_df.select(
        "spans",
        F.xxhash64("text").alias("draw"),
        F.inline_outer(find_candidate_spans(text_or_empty())),
    )
    true_spans = F.transform(
        "spans", lambda span: F.struct(*(span[name].alias(name) for name in _SPAN_KEY))
    )
    label = (
        F.array_contains(true_spans, F.struct(*_SPAN_KEY))
        .eqNullSafe(True)
        .alias("label")
    )
    labelled_df = checkpoint(
        candidates_df.filter(F.col("kind").isNotNull()).select(
            "draw", "kind", "features", label
        )
    )
    is_held_out = F.pmod("draw", F.lit(4)) == 0
    train_df = (
        labelled_df.filter(~is_held_out)
        .orderBy("draw", "features", "label")
        .limit(max_training_rows)
    )
    classifier = fit_boosted_trees(train_df, num_trees, max_depth)
    scored_df = labelled_df.filter(is_held_out).withColumn(
        "score", classifier.probability(F.col("features"))
    )
    thresholds = dict(calibrate(scored_df, "kind", beta=2.0).collect())
    return PiiModel(
        classifier,
        {kind: thresholds.get(kind, DEFAULT_THRESHOLD) for kind in PII_KINDS},
    )


def find_pii(docs_df: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii``, the detected spans with their ``score`` and ``base`` flag, and the ``redacted`` text.

    Spans are sorted by start offset, then in ``PII_KINDS`` order. A non-base span contained in another span is dropped.
    Null and empty texts have no spans and are left unchanged; long texts are never truncated. Rows are processed
    independently, regardless of id. Existing columns with the output names are overwritten, and empty input produces
    empty output.
    """
    thresholds = nested_literal(model.thresholds, "map<string, double>")

    def score_span(span: Column) -> Column:
        return span.withField(
            "score", model.trees.probability(span["features"])
        ).dropFields("features")

    def should_redact(span: Column) -> Column:
        return span["base"] | (span["score"] >= thresholds[span["kind"]])

    spans = resolve_overlaps(
        F.filter(
            F.transform(find_candidate_spans(text_or_empty()), score_span),
            should_redact,
        ),
        PII_KINDS,
    )
    return docs_df.withColumn("pii", spans).withColumn(
        "redacted", redact(F.col("text"), F.col("pii"))
    )
