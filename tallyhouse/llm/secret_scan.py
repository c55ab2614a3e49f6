"""Detect credentials and use ownership counts to separate likely live secrets from examples.

Regex patterns find candidates. Distinct repositories and owners are then counted per value hash
across the whole corpus. A value shared by many owners is assumed to be copied from documentation,
whereas one used by a single owner, in any number of repositories, is probably real. The scan uses
only DataFrame operations. Raw values are never stored or shuffled, only their hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize

MAX_OWNERS = 2


@dataclass(frozen=True)
class SecretKind:
    """A detection rule. The span is the full `pattern` match and the value is its capture `group`."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 8


# Kinds that are reported regardless of verdict.
BASE_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{12,}"),
    SecretKind("hex", r"[0-9a-f]{32,}"),
)
# Kinds that are common in documentation and test suites, so are reported only if they look live.
OWNED_KINDS = (
    SecretKind(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]+)",
        1,
        40,
    ),
    SecretKind("url_password", r"://[^\s:/@]++:([^\s/@]++)@", group=1, min_length=6),
    SecretKind("bearer", r"Bearer ([\w.+/=-]+)", group=1, min_length=16),
    SecretKind(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*\d)(?=[\w-]*[a-z])(?=[\w-]*[A-Z])[\w-]+",
    ),
)

_KINDS = BASE_KINDS + OWNED_KINDS
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}|12345678"
)
_MIN_DISTINCT_CHARACTERS = 5


def find_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    max_owners: int = MAX_OWNERS,
) -> DataFrame:
    """Return one row per secret found in `text`. `repository` and `owner` are input column names.

    The output columns are `doc_id`, `kind`, `start` and `end` (zero-based code point offsets, end
    exclusive), `value_sha256`, `n_repositories`, `n_owners` and `verdict`. The verdict is `copied`
    if the value has more than `max_owners` owners, else `placeholder` if it looks like a dummy
    value, else `live`.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Null
    counts as a distinct owner or repository. Rows with the same id and text are deduplicated.
    """
    findings = _classify_matches(_scan_documents(docs, repository, owner), max_owners)
    return findings.select(
        "doc_key.doc_id", *findings.drop("doc_key", "kind_no").columns
    )


def summarize_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    max_owners: int = MAX_OWNERS,
) -> DataFrame:
    """Return each row's `doc_id` and a `secrets` array of its `find_secrets` results.

    Elements have `kind`, `start`, `end`, `n_repositories`, `n_owners` and `verdict`, and are
    sorted by start and then kind. The array is empty if the text is null or has no secrets.
    """
    scanned = _scan_documents(docs, repository, owner)
    secret = F.struct("kind", "start", "end", "n_repositories", "n_owners", "verdict")
    sorted_secrets = F.sort_array(
        F.collect_list(F.struct("start", "kind_no", secret.alias("secret")))
    )
    doc_secrets = (
        _classify_matches(scanned, max_owners)
        .groupBy("doc_key")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )
    joined = scanned.join(doc_secrets, "doc_key", "left")
    return joined.selectExpr("doc_key.doc_id", "coalesce(secrets, array()) AS secrets")


def _scan_documents(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Scan the texts in one pass, returning each row's repository, owner and `matches` of all kinds."""
    texts = docs.select(
        corpus.doc_key(),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        corpus.sanitize_text(),
    )
    value_cols = {
        kind.name: F.regexp_extract_all("text", F.lit(kind.pattern), kind.group)
        for kind in _KINDS
    }
    matches = F.concat(
        *(_build_match_structs(kind_no, kind) for kind_no, kind in enumerate(_KINDS))
    )
    scanned = texts.withColumns(value_cols).withColumn("matches", matches)
    return materialize(scanned.select("doc_key", "repository", "owner", "matches"))


def _build_match_structs(kind_no: int, kind: SecretKind) -> Column:
    """Build one struct per match of `kind`. The extracted values must be in column `kind.name`.

    Spark's regex extraction returns no offsets, so each match records in `advances` the distance
    from the end of the previous match to its own end.
    """
    raw_matches = F.arrays_zip(
        F.col(kind.name).alias("value"),
        F.regexp_extract_all("text", F.lit(kind.pattern), 0).alias("span"),
        F.slice(F.split("text", kind.pattern), 1, F.size(kind.name)).alias("gap"),
    )

    def to_match_struct(match: Column, ordinal: Column) -> Column:
        value = match["value"]
        has_few_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) < _MIN_DISTINCT_CHARACTERS
        )
        return F.struct(
            F.lit(kind_no).alias("kind_no"),
            ordinal.alias("ordinal"),
            (F.length(match["gap"]) + F.length(match["span"])).alias("advances"),
            F.length(match["span"]).alias("length"),
            F.when(F.length(value) >= kind.min_length, F.sha2(value, 256)).alias(
                "value_sha256"
            ),
            (value.rlike(_PLACEHOLDER_PATTERN) | has_few_distinct_chars).alias(
                "made_up"
            ),
        )

    return F.when(
        F.size(kind.name) > 0, F.transform(raw_matches, to_match_struct)
    ).otherwise(F.array())


def _classify_matches(scanned: DataFrame, max_owners: int) -> DataFrame:
    """Compute match offsets, ownership counts and verdicts, then filter to reportable matches."""
    matches = scanned.select("doc_key", "repository", "owner", F.inline("matches"))
    # Plain aggregates allow map-side partial aggregation, so widely copied values do not cause skew.
    ownership = (
        matches.filter("value_sha256 IS NOT NULL")
        .groupBy("value_sha256", "owner")
        .agg(F.count_distinct(F.struct("repository")).alias("n_repositories"))
        .groupBy("value_sha256")
        .agg(
            F.sum("n_repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )
    offset_window = Window.partitionBy("doc_key", "kind_no").orderBy("ordinal")
    candidates = (
        matches.drop("repository", "owner")
        .distinct()
        .withColumn("end", F.sum("advances").over(offset_window))
        .filter("value_sha256 IS NOT NULL")
    )
    verdict = (
        F.when(F.col("n_owners") > max_owners, "copied")
        .when(F.col("made_up"), "placeholder")
        .otherwise("live")
    )
    return (
        lookup_join(candidates, ownership, "value_sha256")
        .filter((F.col("kind_no") < len(BASE_KINDS)) | (verdict == "live"))
        .select(
            "doc_key",
            "kind_no",
            F.lit([kind.name for kind in _KINDS])[F.col("kind_no")].alias("kind"),
            (F.col("end") - F.col("length")).alias("start"),
            "end",
            "value_sha256",
            "n_repositories",
            "n_owners",
            verdict.alias("verdict"),
        )
    )
