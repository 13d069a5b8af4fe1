"""Detect credentials and use owner counts to separate leaked secrets from copied examples. Uses SQL functions only.

A value shared by many owners is an example from a tutorial or library. A random-looking value with a single owner is
probably live. Texts are scanned once; after that, only offsets and SHA-256 digests are stored or shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.llm import spans
from nightrate.llm.arrays import let
from nightrate.llm.frames import prepare_lookup, text_or_empty
from nightrate.llm.spans import Pattern
from nightrate.session import checkpoint_dataframe

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""


def _extract_assigned_value(match: Column) -> Column:
    return F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)


# Always reported.
BASE_PATTERNS = (
    Pattern(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(_extract_assigned_value(match)) >= 6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}+"),
    Pattern("hex", r"[0-9a-f]{24,}+"),
)

# Reported only if classified as live: known token prefixes, JWTs, URL credentials, PEM keys and random strings.
EXTENDED_PATTERNS = (
    Pattern(
        "token",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{16,}+",
    ),
    Pattern("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    Pattern("login", r"://[^\s:/@]++:[^\s/@]{6,}+@"),
    Pattern(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}+"
    ),
    Pattern(
        "random",
        r"[A-Za-z0-9+/]{32,}+={0,2}",
        lambda match: (F.regexp_count(match, F.lit("[0-9][A-Za-z]")) >= 2)
        & match.rlike("[a-z][A-Z]"),
    ),
)

_KINDS = [pattern.kind for pattern in BASE_PATTERNS + EXTENDED_PATTERNS]
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|your_|placeholder|redacted|password|x{5}|0{6}|123456|abcdef"


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "owner",
    repository_col: str = "repository",
    min_example_owners: int = 3,
    min_example_repos: int = 20,
) -> DataFrame:
    """Return each row's `doc_id`, actionable `spans`, and all `findings` with their supporting counts.

    A finding contains its `span`, the corpus-wide `n_owners` and `n_repositories` for its value, and a `status`. The
    status is 'example' if the value has at least `min_example_owners` owners, or appears in at least
    `min_example_repos` repositories across two or more owners. Otherwise it is 'live' if the value looks random and
    'placeholder' if not. `spans` contains all base matches, plus live extended matches not nested in another span.

    Null or empty texts have no findings, and long texts are scanned in full. Null owners count as one owner, and null
    repositories as one repository per owner. Each input row produces one output row regardless of its id, and duplicate
    rows do not affect the counts. Empty input returns no rows. Other input columns are dropped.
    """
    scanned = docs.select(
        "doc_id",
        F.col(owner_col).alias("owner"),
        F.col(repository_col).alias("repository"),
        _find_candidates().alias("candidates"),
    )
    # Checkpoint so that the generated row ids are stable before they are used as join keys.
    scanned = checkpoint_dataframe(
        scanned.withColumn("row_no", F.monotonically_increasing_id())
    )
    candidates = scanned.select("row_no", "owner", "repository", F.inline("candidates"))

    repos_per_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    ownership = repos_per_owner.groupBy("digest").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    n_owners = F.col("n_owners")
    is_example = (n_owners >= min_example_owners) | (
        (n_owners > 1) & (F.col("n_repositories") >= min_example_repos)
    )
    status = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    finding = F.struct("span", status.alias("status"), "n_owners", "n_repositories")
    with_ownership = candidates.join(prepare_lookup(ownership), "digest")
    findings_by_row = with_ownership.groupBy("row_no").agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )

    findings = F.coalesce("findings", F.array())
    base_spans = F.filter(findings["span"], lambda span: span["base"])
    extended_spans = F.filter(
        findings, lambda x: ~x["span"]["base"] & (x["status"] == "live")
    )["span"]
    return scanned.join(prepare_lookup(findings_by_row), "row_no", "left").select(
        "doc_id",
        spans.merge_spans(base_spans, extended_spans).alias("spans"),
        findings.alias("findings"),
    )


def _find_candidates() -> Column:
    def find_pattern_candidates(pattern: Pattern) -> Column:
        def build_candidate(match: Column) -> Column:
            span = spans.make_span(
                match, pattern.kind, _KINDS, base=pattern in BASE_PATTERNS
            )
            return let(
                (
                    _extract_assigned_value(match["value"])
                    if pattern.kind == "assign"
                    else match["value"]
                ),
                lambda secret: F.struct(
                    span.alias("span"),
                    F.unhex(F.sha2(secret, 256)).alias("digest"),
                    _is_likely_secret(secret).alias("looks_live"),
                ),
            )

        return F.transform(
            spans.find_matches(text_or_empty(), pattern), build_candidate
        )

    return F.concat(*map(find_pattern_candidates, BASE_PATTERNS + EXTENDED_PATTERNS))


def _is_likely_secret(secret: Column) -> Column:
    """Check that a value has enough distinct characters, a digit or uppercase letter, and no placeholder text."""
    has_diverse_chars = F.size(F.array_distinct(F.split(secret, ""))) >= F.least(
        F.length(secret) / 2, F.lit(8)
    )
    return (
        has_diverse_chars
        & secret.rlike("[0-9A-Z]")
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
    )
