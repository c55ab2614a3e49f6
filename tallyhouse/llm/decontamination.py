"""Detect benchmark contamination in documents, even with altered numbers, names or units.

Texts are tokenised into words, ignoring punctuation and layout. A text's *template* replaces
numbers, units, personal pronouns and capitalised words with typed placeholders (slots). Sliding
windows over the template are hashed and joined against the benchmark's, as are windows over the
plain words, which detect copies case-insensitively. A third window type collapses each *run* of
name or number words into one slot, so "Boston" can match "New York" and "5" matches "twenty five".

Windows that match at the same offset form an alignment. Its slots must be consistent: item values
and document values must map one-to-one. Otherwise only its exactly matching windows count.
Everything is implemented with DataFrame operations, and only matching windows are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize, materialize_measured

# Number of benchmark window hashes per broadcast (about 200 MB). Benchmarks with more than two
# million words are processed in blocks, with one corpus scan per block.
BLOCK_WINDOWS = 4_000_000

# English words treated as slot values. "In" and "second" are omitted as they are rarely units.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart
    gallon minute hour day week month year cent dollar euro rupee degree watt volt joule""".split()
UNIT_WORDS = [
    *UNIT_NOUNS,
    *(f"{noun}s" for noun in UNIT_NOUNS),
    *"inch inches foot feet seconds percent yen celsius fahrenheit kelvin".split(),
    *"mm cm m km ft yd mg g kg oz lb lbs ml l sec min h hr hrs mph kph usd eur gbp".split(),
]
PRONOUNS = "he she him her his hers himself herself".split()
# Words that are often capitalised at the start of a sentence but are not names.
SENTENCE_STARTERS = """
    a after an and are as at before but by can did do does each every find for from how if in is it
    of on so that the then there these they this to we what when where which who why with""".split()

_NUMBER = "<number>"
_UNIT = "<unit>"
_PRONOUN = "<pronoun>"
_NAME = "<name>"
# Matches a run of letters, a number with its separators, or one Chinese or Japanese character.
_WORD_PATTERN = r"[a-zA-Z[\p{L}\p{M}&&[^\u3040-\u9fff]]]++|[0-9]++(?:[.,/][0-9]++)*+|[\u3040-\u9fff]"
# Minimum non-slot words per template window; otherwise any table of numbers would match.
_MIN_FIXED_WORDS = 3
# SQL for a window's boundaries (each word or run start, then the exclusive end) and its words.
_WINDOW_BOUNDS_SQL = (
    "if(of_runs, slice(bounds, place, width + 1), sequence(place, place + width))"
)
_WINDOW_WORDS_SQL = "slice(words, edges[0], get(edges, width) - edges[0])"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of `window` words must cover at least `min_words` words or a `min_coverage`
    fraction of the item. Items shorter than a window must match in full, and items with fewer than
    `min_item_words` words are skipped as too generic. Within an alignment, each extra mapping of a
    slot value, in either direction, is a conflict; up to `max_conflicts` per slot are allowed.
    """

    window: int = 8
    min_words: int = 13
    min_coverage: float = 0.5
    min_item_words: int = 5
    max_conflicts: float = 0.2


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) found in it.

    Output columns are `doc_key` (with a `doc_id` field), `item_id`, `matched_words`, `coverage`
    (the fraction of the item matched) and `changed_slots` (0 for a verbatim copy). Duplicate rows
    in either table and repeats within a text count once. Null and empty texts never match.
    """
    benchmark_index, metrics = materialize_measured(
        _build_benchmark_index(benchmark, rule),
        windows=F.count("*"),
        widths=F.collect_set("width"),
    )
    widths = F.array(*map(F.lit, sorted(metrics["widths"] or [rule.window])))
    tokenized_docs = _with_template(
        docs.select(corpus.doc_key(), corpus.sanitize_text())
    )
    doc_windows = _hash_windows(tokenized_docs, widths).selectExpr(
        "doc_key",
        "window_hash",
        "place AS doc_place",
        "edges AS doc_edges",
        f"{_WINDOW_WORDS_SQL} AS doc_words",
    )
    num_blocks = max(1, math.ceil(metrics["windows"] / block_windows))
    hash_blocks = (
        benchmark_index.filter(f"pmod(window_hash, {num_blocks}) = {block}")
        .select("window_hash")
        .distinct()
        for block in range(num_blocks)
    )
    matches = union_all(
        materialize(doc_windows.join(F.broadcast(hashes), "window_hash"))
        for hashes in hash_blocks
    )
    return _apply_leak_rule(
        _align_matches(lookup_join(matches, benchmark_index, "window_hash")), rule
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and a summary of `find_leaks` for each input row.

    The summary has the sorted `item_ids`, the maximum `coverage`, and whether any item was
    `reparameterised`. Clean documents have empty `item_ids` and a coverage of 0.
    """
    leaks_by_doc = find_leaks(docs, benchmark, rule).groupBy("doc_key")
    leak_summary = leaks_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.max("changed_slots").alias("changed_slots"),
    )
    return (
        docs.select(corpus.doc_key())
        .join(materialize(leak_summary), "doc_key", "left")
        .selectExpr(
            "doc_key.doc_id",
            "coverage IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(coverage, 0) AS coverage",
            "(changed_slots > 0) IS TRUE AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents matched by `find_leaks` and return the remaining rows unchanged."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, rule).select("doc_key").distinct()
    )
    return (
        corpus.to_keyed_rows(docs)
        .join(contaminated_keys, "doc_key", "left_anti")
        .select("row.*")
    )


def _to_template_token(written: Column, word: Column) -> Column:
    """Return a word's template token from its original (`written`) and lowercase (`word`) forms."""
    placeholder = F.when(word.isin(NUMBER_WORDS), _NUMBER).when(
        word.isin(PRONOUNS), _PRONOUN
    )
    # Digits sort before the colon, and all letters after it.
    return (
        F.when(word < ":", _NUMBER)
        .when(
            word.isin(*NUMBER_WORDS, *UNIT_WORDS, *PRONOUNS),
            placeholder.otherwise(_UNIT),
        )
        .when(
            (written != word)
            & (written != F.upper(written))
            & ~word.isin(SENTENCE_STARTERS),
            _NAME,
        )
        .otherwise(word)
    )


def _with_template(df: DataFrame) -> DataFrame:
    """Replace `text` with two equal-length arrays: lowercase `words` and their `template`."""
    return (
        df.withColumn("written", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))
        .withColumn("words", F.transform("written", lambda word: F.lower(word)))
        .withColumn("template", F.zip_with("written", "words", _to_template_token))
        .drop("text", "written")
    )


def _hash_windows(df: DataFrame, widths: Column) -> DataFrame:
    """Compute `window_hash` over the words, template and runs for each `width` and `place`.

    When `of_runs` is true, `place` and `width` count runs; any word that is not a name or number
    is its own run. `bounds` holds each run's start position, followed by the exclusive end.
    """
    run_bounds_sql = f"""
        filter(sequence(1, size(template_hashes) + 1), n -> (
            get(template_hashes, n - 1) = get(template_hashes, n - 2)
            AND get(template_hashes, n - 1) IN (xxhash64('{_NAME}'), xxhash64('{_NUMBER}'))
        ) IS NOT TRUE)"""
    positions_sql = (
        "if(size(words) >= width, sequence(1, size(words) - width + 1), array())"
    )
    window_hashes_sql = """
        stack(3, false, false, xxhash64(slice(word_hashes, place, width)),
                 true, false, xxhash64(slice(template_hashes, place, width)),
                 true, true, xxhash64(true, slice(run_hashes, place, width)))"""
    return (
        df.withColumn("word_hashes", F.expr("transform(words, word -> xxhash64(word))"))
        .withColumn(
            "template_hashes", F.expr("transform(template, word -> xxhash64(word))")
        )
        .withColumn("bounds", F.expr(run_bounds_sql))
        .withColumn(
            "run_hashes", F.expr("transform(bounds, n -> get(template_hashes, n - 1))")
        )
        .withColumn("width", F.explode(widths))
        .withColumn("place", F.explode(F.expr(positions_sql)))
        .selectExpr("*", f"{window_hashes_sql} AS (of_template, of_runs, window_hash)")
        .filter("NOT of_runs OR place + width <= size(bounds)")
        .withColumn("edges", F.expr(_WINDOW_BOUNDS_SQL))
    )


def _build_benchmark_index(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Build an index of all benchmark item windows, with the columns needed to align matches."""
    text = corpus.sanitize_text()
    item_key = F.struct("item_id", F.xxhash64(text).alias("text_hash")).alias(
        "item_key"
    )
    items = _with_template(benchmark.select(item_key, text).distinct())
    min_length = max(rule.min_item_words, 1)
    num_words = F.size("words")
    num_runs = F.size("bounds") - 1
    widths = F.array_distinct(
        F.array(*(F.least(n, F.lit(rule.window)) for n in (num_words, num_runs)))
    )
    length = F.when(F.col("of_runs"), num_runs).otherwise(num_words)
    is_slot_sql = (
        "transform(slice(edges, 1, width), n -> get(template, n - 1) LIKE '<%')"
    )
    return (
        _hash_windows(items.filter(num_words >= min_length), widths)
        .filter(
            (length >= min_length)
            & (F.col("width") == F.least(length, F.lit(rule.window)))
        )
        .withColumn("is_slot", F.expr(is_slot_sql))
        .filter(
            f"NOT of_template OR size(array_remove(is_slot, true)) >= {_MIN_FIXED_WORDS}"
        )
        .selectExpr(
            "window_hash",
            "width",
            "of_runs",
            "item_key",
            "size(words) AS item_length",
            "place AS item_place",
            "edges AS item_edges",
            f"{_WINDOW_WORDS_SQL} AS item_words",
            "is_slot",
        )
        .distinct()
    )


def _align_matches(matches: DataFrame) -> DataFrame:
    """Collect the aligned word or run `pairs` for each document, item and offset."""

    def build_value_sql(side: str) -> str:
        start_sql = f"get({side}_edges, i)"
        end_sql = f"get({side}_edges, i + 1)"
        words_sql = f"slice({side}_words, {start_sql} - {side}_edges[0] + 1, {end_sql} - {start_sql})"
        return f"array_join({words_sql}, ' ')"

    word_pairs = matches.selectExpr(
        "doc_key",
        "item_key",
        "item_length",
        "of_runs",
        "doc_place - item_place AS shift",
        "item_words = doc_words AS unchanged",
        f"""inline(transform(is_slot, (slot, i) -> struct(
            item_edges[i] AS place, slot AS is_slot, {build_value_sql("item")} AS old, {build_value_sql("doc")} AS new
        )))""",
    )
    alignment_keys = ["doc_key", "item_key", "item_length", "of_runs", "shift"]
    pair_columns = ["place", "is_slot", "old", "new"]
    # Non-slot words can differ only on a hash collision.
    return (
        word_pairs.filter("is_slot OR old = new")
        .groupBy(*alignment_keys, *pair_columns)
        .agg(F.bool_or("unchanged").alias("unchanged"))
        .groupBy(*alignment_keys)
        .agg(F.collect_list(F.struct(*pair_columns, "unchanged")).alias("pairs"))
    )


def _apply_leak_rule(alignments: DataFrame, rule: LeakRule) -> DataFrame:
    """Aggregate alignment coverage per document and item, then filter by the rule's thresholds."""
    num_conflicts = F.expr("""
        2 * size(array_distinct(transform(slots, slot -> slot.old || ' ' || slot.new)))
        - size(array_distinct(slots.old)) - size(array_distinct(slots.new))""")
    match_keys = ["doc_key", "item_key", "item_length"]
    meets_threshold = (F.col("matched_words") >= rule.min_words) | (
        F.col("coverage") >= rule.min_coverage
    )
    return (
        alignments.withColumn("slots", F.expr("filter(pairs, pair -> pair.is_slot)"))
        .withColumn("consistent", num_conflicts <= rule.max_conflicts * F.size("slots"))
        .select(*match_keys, "consistent", F.inline("pairs"))
        .filter("consistent OR unchanged")
        .withColumn(
            "word", F.explode(F.expr("sequence(place, place + regexp_count(old, ' '))"))
        )
        .groupBy(*match_keys, "word")
        .agg(F.expr("if(bool_and(old != new), min(place), NULL)").alias("changed_slot"))
        .groupBy(*match_keys)
        .agg(
            F.count("*").alias("matched_words"),
            F.count_distinct("changed_slot").alias("changed_slots"),
        )
        .withColumn("coverage", F.col("matched_words") / F.col("item_length"))
        .filter(meets_threshold)
        .select(
            "doc_key", "item_key.item_id", "matched_words", "coverage", "changed_slots"
        )
    )
