"""Detect secrets and classify them as live or example by ownership, using built-in Spark functions.

A key from documentation appears under many unrelated owners, while a leaked key appears only under
the owner who leaked it. Distinct repositories and owners are therefore counted per candidate hash
across the corpus. Only hashes and offsets leave the task that read a text, never a plaintext secret.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard.functions import bind_once
from launchboard.llm.columns import document_key, named, sanitize_text
from launchboard.operators.groups import join_skewed
from launchboard.storage.scratch import checkpointed


class SecretRule(NamedTuple):
    """A regex rule whose capture ``group`` is the secret, of at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


SECRET_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Any long token may be a credential of an unknown format. It is reported only if classified as live.
OPAQUE_TOKEN_RULE = SecretRule("opaque", r"[A-Za-z0-9+_-]{24,}", 0, 24)

EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 10

# Common placeholders used instead of a real credential.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 7


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    doc_id: str = "doc_id",
    text: str = "text",
    example_owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
    example_repository_threshold: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Return one row per document: ``doc_id`` and its ``findings``, sorted by start and then by rule.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the number of
    ``repositories`` and ``owners`` in which its secret occurs, and one ``verdict``:

    - ``example``: has at least ``example_owner_threshold`` owners, or has multiple owners and occurs
      in at least ``example_repository_threshold`` repositories;
    - ``placeholder``: not random enough to be a credential;
    - ``live``: random-looking with a single owner, in any number of repositories;
    - ``shared``: random-looking with multiple owners, but below the example thresholds.

    Matches of ``SECRET_RULES`` are reported regardless of verdict. Matches of ``OPAQUE_TOKEN_RULE``
    are added if they are live and overlap no other match. A null text has no findings. Null owners
    count as a single unknown owner, and an owner's null repositories as a single repository. Rows
    with the same id and text are one document, but each row's owner is still counted.
    """
    candidates = checkpointed(
        docs.select(
            document_key(doc_id, text).alias("document"),
            named(repository).alias("repository"),
            named(owner).alias("owner"),
            sanitize_text(text).alias("text"),
        ).select(
            "document",
            "repository",
            "owner",
            F.inline_outer(find_secret_candidates(F.col("text"))),
        )
    )
    matches = candidates.filter(F.isnotnull("secret"))
    owner_count = F.col("owners")
    repository_count = F.col("repositories")
    verdict = (
        F.when(owner_count >= example_owner_threshold, "example")
        .when(
            (owner_count > 1) & (repository_count >= example_repository_threshold),
            "example",
        )
        .when(~F.col("looks_random"), "placeholder")
        .when(owner_count == 1, "live")
        .otherwise("shared")
    )
    finding = F.struct("kind", "start", "end", "repositories", "owners", "verdict")
    classified = (
        join_skewed(matches, count_repositories_and_owners(matches), ["secret"])
        .withColumn("verdict", verdict)
        .filter(
            (F.col("kind") != OPAQUE_TOKEN_RULE.kind) | (F.col("verdict") == "live")
        )
        .select(
            "document",
            F.struct("start", "rule", finding.alias("finding")).alias("entry"),
        )
    )
    return (
        classified.unionByName(candidates.select("document"), allowMissingColumns=True)
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("entry"))["finding"].alias("findings"))
        .select("document.doc_id", "findings")
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count the distinct ``repositories`` and ``owners`` for each ``secret``.

    Aggregates in stages so that the rows of a very common secret do not skew a single task.
    """
    return (
        candidates.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
        .count()
        .groupBy("secret")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )


def find_secret_candidates(text: Column) -> Column:
    """Return a text's candidate secrets as an array of structs.

    The fields are ``start``, ``rule``, ``kind``, ``end``, ``secret`` and ``looks_random``.
    """
    rule_matches = F.concat(
        *(_find_matches(text, rule, index) for index, rule in enumerate(SECRET_RULES))
    )
    opaque_tokens = F.filter(
        _find_matches(text, OPAQUE_TOKEN_RULE, len(SECRET_RULES)),
        lambda token: token.looks_random,
    )
    return bind_once(
        F.sort_array(F.concat(rule_matches, opaque_tokens)),
        _drop_overlapping_opaque_tokens,
    )


def _find_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the leftmost non-overlapping matches whose secret meets the rule's minimum length.

    Spark only exposes the offset of the first match, so offsets are derived from the lengths of the
    matches and of the gaps between them.
    """

    def parse_match(match: Column, end: Column) -> Column:
        def build_candidate(secret: Column) -> Column:
            fields = F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rule_index).alias("rule"),
                F.lit(rule.kind).alias("kind"),
                end.alias("end"),
                F.unhex(F.sha2(secret, 256)).alias("secret"),
                _looks_random(secret).alias("looks_random"),
            )
            return F.when(F.length(secret) >= rule.min_length, fields)

        return bind_once(
            F.regexp_extract(match, rule.pattern, rule.group), build_candidate
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        end_offsets = _prefix_scan(offset_deltas, lambda acc, x: acc + x)
        candidates = F.array_compact(F.zip_with(matches, end_offsets, parse_match))
        return F.when(F.size(matches) > 0, candidates).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def _drop_overlapping_opaque_tokens(candidates: Column) -> Column:
    """Drop opaque tokens that overlap another candidate. ``candidates`` must be sorted by start."""

    def is_disjoint(token: Column, index: Column, max_ends: Column) -> Column:
        previous_end = F.coalesce(F.get(max_ends, index - 1), token.start)
        next_start = F.coalesce(F.get(candidates, index + 1).start, token.end)
        return (previous_end <= token.start) & (token.end <= next_start)

    return bind_once(
        _prefix_scan(candidates["end"], F.greatest),
        lambda max_ends: F.filter(
            candidates,
            lambda candidate, index: (candidate.kind != OPAQUE_TOKEN_RULE.kind)
            | is_disjoint(candidate, index, max_ends),
        ),
    )


def _prefix_scan(values: Column, combine) -> Column:
    """Compute running sums or maxima, starting from 0, with a stride-doubling (Hillis-Steele) scan.

    Appending to an accumulator array instead would copy it for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, index: combine(
                F.coalesce(F.get(acc, index - stride), F.lit(0)), value
            ),
        )

    return bind_once(
        values.cast("array<int>"),
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        ),
    )


def _looks_random(secret: Column) -> Column:
    return (
        secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & (F.size(F.array_distinct(F.split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS)
    )
