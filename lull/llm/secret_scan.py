"""Detect credentials and distinguish live secrets from examples by distinct owner count.

A value shared by many owners comes from a tutorial or a test fixture. A high-entropy value with a
single owner is probably in use, regardless of how many repositories contain it. Values are compared
by hash and never leave the task that reads them. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    lit,
    log2,
    regexp_extract_all,
    replace,
    sha2,
    split,
    struct,
    transform,
    when,
)

from lull.llm.corpus import ROW_KEY, texts, join_aggregate
from lull.session import materialize, scratch_scope


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that extracts capture ``group`` from each leftmost match of a Java regex.

    The group must end where the match ends. Values shorter than ``min_length`` are dropped, though
    their matches still consume the text. Matches of a ``certain`` rule are always reported; other
    matches are reported only if they are classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = False


RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        certain=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", certain=True),
    SecretRule("hex", r"[0-9a-f]{24,}", certain=True),
    # Documented token prefixes of common services, and the JSON Web Token (JWT) header prefix.
    SecretRule(
        "vendor",
        r"(?:gh[oprsu]_|github_pat_|glpat-|xox[abpr]-|[rs]k_live_|AIza)[\w-]{16,}",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6),
    SecretRule(
        "opaque",
        r"(?<![\w+/])(?=[\w+/]{32})(?=[\w+/]*\d)(?=[\w+/]*[A-Z])[\w+/]++={0,2}",
    ),
)

_PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your_|123456|(.)\1{5}"
)


def scan_secrets(
    docs: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    rules: Sequence[SecretRule] = RULES,
    example_owners: int = 3,
    min_entropy: float = 3.0,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row of ``doc_id, text``.

    ``owner`` and ``repository`` name the columns that identify a document's owner and repository.
    Findings are sorted by ``start``, then by ``rule`` (its index), and have ``kind``, ``end`` (code
    points, exclusive), ``certain``, ``secret_hash``, ``n_owners``, ``n_repositories`` and a
    ``verdict``, the first of these that applies:

    - ``example``: at least ``example_owners`` owners have the value;
    - ``placeholder``: its entropy is below ``min_entropy`` bits per character, or it matches a
      placeholder pattern;
    - ``shared``: more than one owner has it;
    - ``live``.

    ``start`` and ``end`` delimit the value. The full match, including any prefix such as
    ``token = "``, spans ``match_start`` to ``end``.

    Null and empty texts have no findings. All rows with a null owner count as one owner, and
    likewise for repositories. Duplicate rows count once and get the same findings; rows with a null
    id are skipped.
    """
    rows = texts(docs, col(owner).alias("owner"), col(repository).alias("repository"))
    with scratch_scope() as keep:
        candidates = materialize(_find_candidates(rows, rules, min_entropy))
        verdict = (
            when(col("n_owners") >= example_owners, "example")
            .when(~col("random"), "placeholder")
            .when(col("n_owners") > 1, "shared")
            .otherwise("live")
        )
        with_counts = join_aggregate(
            candidates, _count_owners_and_repositories(candidates), "secret_hash"
        )
        finding = struct(
            *("start", "rule", "kind", "end", "certain"),
            *("secret_hash", "n_owners", "n_repositories", "verdict", "match_start"),
        )
        reported = with_counts.withColumn("verdict", verdict).filter(
            "certain OR verdict = 'live'"
        )
        findings = array_sort(collect_set(finding)).alias("findings")
        findings_by_row = keep(reported.groupBy(*ROW_KEY).agg(findings))
    empty_findings = array().cast(findings_by_row.schema["findings"].dataType)
    all_rows = rows.select(*ROW_KEY).join(findings_by_row, ROW_KEY, "left")
    return all_rows.select(
        "doc_id", coalesce("findings", empty_findings).alias("findings")
    )


def _find_candidates(
    rows: DataFrame, rules: Sequence[SecretRule], min_entropy: float
) -> DataFrame:
    """Return one row per match, with its offsets and the hash of its value."""
    key_cols = [*ROW_KEY, "owner", "repository"]
    matches = concat(
        *(_match_rule(index, rule, min_entropy) for index, rule in enumerate(rules))
    )
    match_rows = rows.select(*key_cols, inline(matches)).distinct()
    end = F.sum("advance").over(Window.partitionBy(*key_cols, "rule").orderBy("number"))
    starts = {
        "start": col("end") - col("length"),
        "match_start": col("end") - col("width"),
    }
    with_offsets = match_rows.withColumn("end", end).withColumns(starts)
    return with_offsets.filter("long_enough").drop(
        "number", "advance", "width", "length", "long_enough"
    )


def _match_rule(rule_index: int, rule: SecretRule, min_entropy: float) -> Column:
    """Return a rule's matches in ``text``. Each ends ``advance`` characters after the previous."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def build_match_struct(segment: Column, match_index: Column) -> Column:
        is_random = (_entropy(segment.value) >= min_entropy) & ~segment.value.rlike(
            _PLACEHOLDER
        )
        return struct(
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            lit(rule.certain).alias("certain"),
            match_index.alias("number"),
            (F.length(segment.gap) + F.length(segment.match)).alias("advance"),
            F.length(segment.match).alias("width"),
            F.length(segment.value).alias("length"),
            (F.length(segment.value) >= rule.min_length).alias("long_enough"),
            sha2(segment.value, 256).alias("secret_hash"),
            is_random.alias("random"),
        )

    matches = transform(
        F.filter(segments, lambda segment: segment.match.isNotNull()),
        build_match_struct,
    )
    return when(col("text").rlike(rule.pattern), matches).otherwise(array())


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a value's characters, in bits."""
    length = F.length(value)
    probabilities = transform(
        array_distinct(split(value, "")),
        lambda char: (length - F.length(replace(value, char))) / length,
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, in stages to handle hot keys."""
    locations = candidates.select("secret_hash", "owner", "repository").distinct()
    by_owner = locations.groupBy("secret_hash", "owner").count()
    return by_owner.groupBy("secret_hash").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
