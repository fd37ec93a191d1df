"""Detect secrets and distinguish live ones from widely copied examples by their repository and owner counts.

An example key from documentation appears under many owners, while a leaked key stays under one owner however often it
is copied there. Secret values are shuffled and compared only as SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.arrays import let
from linepulse.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    key_columns,
    text_or_empty,
)
from linepulse.llm.spans import SpanRule, propose_spans, redact, resolve_overlaps
from linepulse.operators.joins import lookup_join
from linepulse.scratch import checkpoint

SECRET_KINDS = ("assign", "access", "hex")
MIN_SECRET_CHARS = 6

# Each rule's only capture group is the secret. Lookbehinds do not affect the matches; they keep the search linear.
_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
_LONG_WORD_PATTERN = r"[\w.-]{20}"
# Token prefixes used by code hosts, chat, payment and cloud services, and package registries.
_ISSUER_PREFIX_PATTERN = (
    "gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k_live_|sk-|AIza|ASIA|npm_|pypi-"
)
RULES = (
    SpanRule(
        "assign",
        "[:=]",
        "(?i:password|passwd|secret|token|api_?key)" + _ASSIGNMENT_PATTERN,
        base=True,
    ),
    SpanRule("access", _LONG_WORD_PATTERN, "(AKIA[A-Z0-9]{16,}+)", base=True),
    SpanRule("hex", _LONG_WORD_PATTERN, "(?<![0-9a-f])([0-9a-f]{24,}+)", base=True),
    SpanRule(
        "assign",
        "[:=]",
        "(?i:pwd|passphrase|credentials?|(?:access|secret|private|api)[_-]key)"
        + _ASSIGNMENT_PATTERN,
    ),
    SpanRule("assign", "[:=]", r"(?i:authorization: (?:bearer|basic) )([\w+/.=-]++)"),
    SpanRule("assign", "[:=]", r"://[\w.-]++:([^\s@/]++)@"),
    SpanRule(
        "access",
        _LONG_WORD_PATTERN,
        rf"(?<![\w-])((?:{_ISSUER_PREFIX_PATTERN})[\w-]{{17,}}+|eyJ[\w-]{{10,}}+\.eyJ[\w-]++\.[\w-]++)",
    ),
    SpanRule("hex", _LONG_WORD_PATTERN, "(?<![0-9A-Za-z])([0-9A-F]{32,}+)"),
)
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|changeme|your[_-]?|placeholder|redacted|xxxx|123456|password"


def _is_likely_secret(secret: Column) -> Column:
    """Check that a value is not a placeholder and looks randomly generated.

    It must have enough distinct characters, and either mix digits with letters or change case several times.
    """
    has_mixed_characters = (secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")) | (
        F.regexp_count(secret, F.lit("[a-z][A-Z]")) >= 3
    )
    distinct_characters = F.size(F.array_distinct(F.split(secret, "")))
    return (
        has_mixed_characters
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & (distinct_characters >= F.least(F.length(secret) / 2, F.lit(8)))
    )


def _build_secret_span(rule: Column, match: Column) -> Column:
    def build_span(secret: Column) -> Column:
        span = F.struct(
            rule["kind"].alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            rule["base"].alias("base"),
            F.sha2(secret, 256).alias("digest"),
            _is_likely_secret(secret).alias("looks_live"),
        )
        return F.when(F.length(secret) >= MIN_SECRET_CHARS, span)

    return let(
        F.call_function("regexp_extract", match["value"], rule["pattern"], F.lit(1)),
        build_span,
    )


def count_owners_and_repositories(occurrences: DataFrame) -> DataFrame:
    """Count distinct ``owners`` and ``repositories`` per ``digest``, with partial aggregation before each shuffle."""
    per_owner = (
        occurrences.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return per_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """Add a ``secrets`` column of detected spans and a ``redacted`` text column.

    Each span includes its ``digest``, ``owners``, ``repositories`` and ``verdict``. The verdict is ``example`` if the
    value appears under at least ``example_owners`` owners, or under multiple owners in at least
    ``example_repositories`` repositories. Otherwise it is ``live`` if the value looks randomly generated, and
    ``placeholder`` if not. Base rule matches are always reported; extended rule matches are reported only if they are
    live and not contained in another span.

    Null owners count as a single owner, and an owner's null repositories as a single repository. Null and empty texts
    have no spans, and long texts are never truncated. See ``documents`` for the handling of duplicate rows, null ids,
    column name conflicts and empty input.
    """
    candidate_span = F.explode_outer(
        propose_spans(text_or_empty(), RULES, _build_secret_span)
    ).alias("span")
    candidates = docs.select(
        *key_columns(),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        candidate_span,
    )
    occurrences = checkpoint(
        candidates.filter(F.col("span").isNotNull()).select(
            *DOCUMENT_KEY, "owner", "repository", "span.*"
        )
    )
    digest_counts = checkpoint(
        count_owners_and_repositories(occurrences).withColumn(
            "weight", F.col("repositories")
        )
    )

    owners = F.col("owners")
    repositories = F.col("repositories")
    is_example = (owners >= example_owners) | (
        (owners > 1) & (repositories >= example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified_df = lookup_join(
        occurrences, digest_counts, "digest", "weight"
    ).withColumn("verdict", verdict)
    span = F.struct(
        "kind", "start", "end", "base", "digest", "owners", "repositories", "verdict"
    )
    secrets_by_doc = (
        classified_df.filter(F.col("base") | (F.col("verdict") == "live"))
        .groupBy(*DOCUMENT_KEY)
        .agg(resolve_overlaps(F.collect_set(span), SECRET_KINDS).alias("secrets"))
    )
    joined_df = join_on_document_key(docs, secrets_by_doc).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )
    return joined_df.withColumn("redacted", redact(F.col("text"), F.col("secrets")))
