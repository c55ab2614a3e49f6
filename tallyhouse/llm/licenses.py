"""Licence detection from each file's own notice, falling back to the nearest ancestor licence file.

Candidate passages are extracted from anywhere in a file: every comment, paragraph, sentence and
block of lines or sentences with legal wording, plus the title and full text of licence files. Each
distinct passage is matched against templates by cosine similarity of sparse TF-IDF vectors, using a
join on terms. A join on paths then resolves each directory's nearest ancestor with a licence file.
All steps are DataFrame operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.license_templates import ALL_RIGHTS_RESERVED, default_templates
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize, materialize_measured

MIN_COSINE = 0.7
# SPDX value for a licence that is present but not recognised.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"^(?i:(un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|[A-Z]+))?$"
)
_LEGAL_TEXT_PATTERN = (
    r"licen[cs]|copyright|rights\W++reserved|permi(ssion|tted)|distribut|warrant|liab(le|ility)"
    r"|damage|public\W++domain|(released|available)\W++under"
)
# Maximum number of consecutive lines or sentences without legal wording within a block.
_BLOCK_GAP = 3
_COMMENT_PREFIX_PATTERN = r"\h*+(?:/\*|<!--|//|--|[#*;%!])"
# Matches a block comment, consecutive line comments, or consecutive other lines containing words.
_TEXT_BLOCK_PATTERN = (
    r"(?m)^(?:\h*+/\*(?s:.*?)(?:\*/|\z)|\h*+<!--(?s:.*?)(?:-->|\z)"
    rf"|(?:{_COMMENT_PREFIX_PATTERN}.*+\R?+)++|(?:(?!{_COMMENT_PREFIX_PATTERN})(?=.*?[\p{{L}}\d]).++\R?+)++)"
)
_PARAGRAPH_BREAK_PATTERN = r"\n\h*+\r?\n"
# Matches a line break inside a licence name, whose second half alone would match another licence.
_WRAPPED_NAME_PATTERN = (
    r"\b(GNU|Lesser|Affero|General|Public|Mozilla|Apache)\h*+\R[^\p{L}\d\n]*+"
    r"(?=(?:Lesser|Affero|General|Public|Licen[cs]e)\b)"
)
_FIRST_TWO_LINES_PATTERN = r"\A\s*+.*+\s*+.*+"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+(?=\p{Lu})"
# URLs, copyright holders and years vary between files, so they are stripped before matching.
_URL_OR_COPYRIGHT_PATTERN = (
    r"https?://\S+|(copyright *+(\(c\)|©|\d{4})|©).*?(?=all rights|licen|released|\R|$)"
)
_TERM_PATTERN = r"\p{L}++|\d++(?:\.[1-9]\d*+)?"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Scan each file's `text` and return its `doc_id`, `repository`, `path` and licence columns.

    `own_license` comes from the template most similar to any of the file's passages, provided
    `cosine` is at least `min_cosine`. A licence grant takes precedence over "all rights reserved",
    and ties are broken by name. An unmatched licence file gets `NOASSERTION` and still overrides
    those in parent directories. `license` is the file's own licence, falling back to that of
    `inherited_from`: the best-ranked licence file in the same directory or the nearest ancestor
    that has one. It is null if neither exists.

    `templates` has the columns `license` and `text`. The path separator is `/`. Rows with a null
    repository or path are excluded from inheritance. Null text is treated as having no notice.
    """
    if templates is None:
        templates = default_templates(files.sparkSession)
    scanned = materialize(_with_passages(_with_path_info(files)))
    passages = scanned.select("row", F.explode("passages").alias("passage"))
    matches = match_templates(passages.select("passage").distinct(), templates)
    hashed_key = {"passage": F.xxhash64("passage")}
    close_matches = matches.filter(F.col("cosine") >= min_cosine)
    best_matches = (
        lookup_join(
            passages.withColumns(hashed_key),
            close_matches.withColumns(hashed_key),
            "passage",
        )
        .groupBy("row")
        .agg(F.min(_license_sort_key("license")).alias("best"))
    )
    own_license = F.coalesce(
        "best.license", F.when(F.col("is_license_file"), UNRECOGNISED)
    )
    classified = materialize(
        scanned.join(best_matches, "row", "left")
        .withColumns({"own_license": own_license, "cosine": F.col("best.cosine")})
        .drop("row", "passages", "best")
    )
    with_inherited = lookup_join(
        classified,
        _resolve_inherited_licenses(classified),
        ["repository", "directory"],
        "left",
    )
    return with_inherited.selectExpr(
        "doc_id",
        "repository",
        "path",
        "own_license",
        "cosine",
        "coalesce(own_license, nearest.own_license) AS license",
        "if(own_license IS NULL, nearest.path, NULL) AS inherited_from",
    )


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the closest template's `license` and `cosine` for each distinct `passage`, if any.

    Term weight is (1 + ln tf) * (1 + ln((1 + L) / (1 + df))), where df of the L licences use the
    term. IDF is computed from the templates only, so a file's result is independent of other files.
    """
    indexed_templates, metrics = materialize_measured(
        templates.select("license", "text")
        .dropna()
        .withColumn("template", _unique_row_id()),
        licenses=F.size(F.collect_set("license")),
    )

    def compute_tfidf() -> Column:
        idf = F.log((1 + metrics["licenses"]) / (1 + F.coalesce("df", F.lit(0))))
        return (1 + F.log("tf")) * (1 + idf)

    template_terms = _count_terms(indexed_templates, ["license", "template"], "text")
    doc_frequencies = template_terms.groupBy("term").agg(
        F.count_distinct("license").alias("df")
    )
    weighted = template_terms.join(doc_frequencies, "term").withColumn(
        "weight", compute_tfidf()
    )
    postings = materialize(
        weighted.join(_compute_l2_norms(weighted, "template"), "template").selectExpr(
            "term", "df", "license", "template", "weight / norm AS unit_weight"
        )
    )

    passages = materialize(passages.withColumn("passage_no", _unique_row_id()))
    terms = _count_terms(passages, ["passage_no"], "passage")
    terms = lookup_join(terms, postings.select("term", "df").distinct(), "term", "left")
    terms = terms.select("passage_no", "term", compute_tfidf().alias("weight"))
    return (
        lookup_join(terms, postings, "term")
        .groupBy("passage_no", "license", "template")
        .agg(F.sum(F.col("weight") * F.col("unit_weight")).alias("product"))
        .groupBy("passage_no")
        .agg(
            F.min(F.struct((-F.round("product", 9)).alias("negated"), "license")).alias(
                "top"
            )
        )
        .join(_compute_l2_norms(terms, "passage_no"), "passage_no")
        .join(passages, "passage_no")
        .selectExpr("passage", "top.license", "round(-top.negated / norm, 6) AS cosine")
    )


def _with_path_info(files: DataFrame) -> DataFrame:
    """Add `directory` (without leading, trailing or repeated slashes) and `is_license_file`."""
    segments = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    directory = F.array_join(
        F.filter(segments, lambda _, index: index < F.size(segments) - 1), "/"
    )
    file_name = F.coalesce(F.try_element_at(segments, F.lit(-1)), F.lit(""))
    return files.select(
        corpus.doc_id(),
        F.col("repository").cast("string"),
        F.col("path").cast("string"),
        corpus.sanitize_text(),
    ).withColumns(
        {
            "directory": directory,
            "is_license_file": file_name.rlike(_LICENSE_FILE_PATTERN),
        }
    )


def _with_passages(files: DataFrame) -> DataFrame:
    """Replace `text` with its distinct legal `passages` and add a unique `row` ID per file."""
    legal_text = F.when(_has_legal_text(F.col("text")), F.col("text")).otherwise("")
    text_blocks = F.transform(
        F.filter(
            F.regexp_extract_all("legal_text", F.lit(_TEXT_BLOCK_PATTERN), 0),
            _has_legal_text,
        ),
        lambda block: F.regexp_replace(
            block, rf"(?m)^(?:{_COMMENT_PREFIX_PATTERN}/*+)++|\R\z", ""
        ),
    )
    # A notice without a full stop ends at the line break, so individual lines are candidates too.
    candidates = [
        "stretches",
        F.filter("paragraphs", _has_legal_text),
        _select_by_indices("sentences", "legal_sentences"),
        _blocks("sentences", "legal_sentences"),
        F.filter(
            _pieces(
                _select_by_indices("lines", "legal_lines"), _SENTENCE_BREAK_PATTERN
            ),
            _has_legal_text,
        ),
        _blocks("lines", "legal_lines"),
    ]
    title = F.regexp_extract("text", _FIRST_TWO_LINES_PATTERN, 0)
    title_and_text = F.when(F.col("is_license_file"), F.array(title, "text")).otherwise(
        F.array()
    )
    return (
        files.withColumn(
            "legal_text", F.regexp_replace(legal_text, _WRAPPED_NAME_PATTERN, "$1 ")
        )
        .withColumn("lines", F.split("legal_text", "\n"))
        .withColumn("legal_lines", _find_legal_text_indices("lines"))
        .withColumn("stretches", text_blocks)
        .withColumn("paragraphs", _pieces("stretches", _PARAGRAPH_BREAK_PATTERN))
        .withColumn("sentences", _pieces("paragraphs", _SENTENCE_BREAK_PATTERN))
        .withColumn("legal_sentences", _find_legal_text_indices("sentences"))
        .select(
            *files.columns,
            F.array_distinct(F.concat(*candidates, title_and_text)).alias("passages"),
        )
        .drop("text")
        .withColumn("row", _unique_row_id())
    )


def _has_legal_text(text: Column) -> Column:
    return text.rlike(f"(?i){_LEGAL_TEXT_PATTERN}")


def _pieces(texts: Column | str, separator: str) -> Column:
    return F.flatten(F.transform(texts, lambda text: F.split(text, separator)))


def _find_legal_text_indices(texts: str) -> Column:
    return F.array_compact(
        F.transform(texts, lambda text, index: F.when(_has_legal_text(text), index))
    )


def _select_by_indices(texts: str, indices: str) -> Column:
    return F.transform(indices, lambda index: F.col(texts)[index])


def _blocks(texts: str, indices: str) -> Column:
    """Group nearby `indices` and concatenate the slice of `texts` that each group spans."""

    def find_boundaries(offset: int) -> Column:
        """Return indices with no close neighbour at `offset`: block starts (-1) or ends (1)."""
        return F.filter(
            indices,
            lambda text_index, i: F.coalesce(
                F.abs(F.get(indices, i + offset) - text_index) > _BLOCK_GAP + 1,
                F.lit(True),
            ),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.array_join(
            F.slice(texts, first + 1, last - first + 1), "\n"
        ),
    )


def _count_terms(docs: DataFrame, keys: list[str], text: str) -> DataFrame:
    """Compute the frequency `tf` of each `term` per text. Versions 2, 2.0 and v2 are equivalent."""
    normalized = F.regexp_replace(F.lower(text), _URL_OR_COPYRIGHT_PATTERN, " ")
    normalized = F.regexp_replace(normalized, r"(?<=\d)\.0\b", "")
    normalized = F.regexp_replace(normalized, r"(?<=\b|gpl)v\.? ?(?=\d)", " version ")
    normalized = F.regexp_replace(normalized, "licen[cs]ed?", "license")
    term = F.explode(F.regexp_extract_all(normalized, F.lit(_TERM_PATTERN), 0)).alias(
        "term"
    )
    return docs.select(*keys, term).groupBy(*keys, "term").agg(F.count("*").alias("tf"))


def _compute_l2_norms(terms: DataFrame, key: str) -> DataFrame:
    return terms.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))


def _unique_row_id() -> Column:
    """Return a unique row ID, which is stable once the DataFrame has been materialized."""
    return F.monotonically_increasing_id()


def _license_sort_key(license_column: str, *extra_columns: str) -> Column:
    """Build a struct that sorts the licence matches for a file or directory from best to worst."""
    license_id = F.col(license_column)
    rank = (
        F.when(license_id == UNRECOGNISED, 2)
        .when(license_id == ALL_RIGHTS_RESERVED, 1)
        .otherwise(0)
    )
    return F.struct(rank, -F.col("cosine"), license_column, "cosine", *extra_columns)


def _resolve_inherited_licenses(classified: DataFrame) -> DataFrame:
    """Find the `nearest` licence file's `own_license` and `path` for each directory with files."""
    declared_licenses = (
        classified.filter("is_license_file")
        .groupBy("repository", F.col("directory").alias("ancestor"))
        .agg(F.min(_license_sort_key("own_license", "path")).alias("declared"))
    )
    segments_sql = "split(directory, '/')"
    ancestors_sql = f"transform(sequence(0, size({segments_sql})), n -> array_join(slice({segments_sql}, 1, n), '/'))"
    directories = classified.select("repository", "directory").distinct()
    ancestors = directories.withColumn("ancestor", F.explode(F.expr(ancestors_sql)))
    return (
        lookup_join(ancestors, declared_licenses, ["repository", "ancestor"])
        .groupBy("repository", "directory")
        .agg(F.max_by("declared", F.length("ancestor")).alias("nearest"))
    )
