"""Mix sources to target weights by Poisson resampling, using only DataFrame operations.

A source with n documents and target share w of an M-row mix gets the repetition rate w * M / n.
Each document's copy count is drawn from a Poisson distribution with that mean by inverse transform
sampling, using its hash as the uniform variate. Nothing depends on partitioning or a random number
generator, so task retries and reruns produce the same rows in the same order.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize_measured

# Broadcast the CDF tables if they have at most this many entries in total, about 16 MB.
_MAX_BROADCAST_ENTRIES = 2_000_000
# Counts further than this from the mean have a probability below the resolution of a 53-bit draw.
_POISSON_HALF_WIDTH_SQL = "(10 * sqrt(rate) + 10)"
_DRAW_BITS = 53
# Up to this rate, rows are replicated in the task that reads them. A source with a higher rate may
# be a single file yet fill much of the mix, so to avoid skew its copies are first split into runs
# and repartitioned.
_MAX_LOCAL_RATE = 16
_MAX_COPIES_PER_RUN = 1024


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the `size`, target `weight` and required repetition `rate` for each `source`.

    A source's size is its row count, or the sum of `size` if given (e.g. a token count column).
    The mix is `epochs` times the size of the corpus. Without `weights`, each source is weighted by
    its size raised to `exponent`: 1 preserves the corpus proportions and 0 makes them uniform.
    With `weights`, unlisted sources get weight 0. Weights are normalized to sum to 1 over sources
    of non-zero size. Null is treated as a separate source.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative")
    row_size = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    sizes = docs.groupBy(_source_column()).agg(F.sum(row_size).alias("size"))
    raw_weight = F.pow("size", F.lit(exponent))
    if weights is not None:
        map_args = [
            F.lit(part)
            for pair in weights.items()
            if pair[0] is not None
            for part in pair
        ]
        explicit_weight = F.create_map(*map_args).cast("map<string, double>")[
            F.col("source")
        ]
        raw_weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
            explicit_weight
        )
    raw_weight = F.coalesce(F.when(F.col("size") > 0, raw_weight), F.lit(0.0))
    sources, totals = materialize_measured(
        sizes.withColumn("weight", raw_weight),
        size=F.sum("size"),
        weight=F.sum("weight"),
    )
    weight = F.col("weight") / (totals["weight"] or 1.0)
    rate = F.try_divide(weight * (epochs * float(totals["size"] or 0)), F.col("size"))
    return sources.withColumns({"weight": weight, "rate": F.coalesce(rate, F.lit(0.0))})


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row Poisson(`rate`) times, using the rate of its `source`, and shuffle the result.

    The result has the columns of `docs`. Its partitions, and the files written from them, follow a
    global pseudo-random order that scatters the copies of each document. Sources without a rate
    produce no rows. At rate 1, about 37% of documents get zero copies. Sampling depends on `seed`,
    id and text, so duplicate rows get the same count and rows with a null id are sampled by text.
    """
    cdf_tables, metrics = materialize_measured(
        _build_poisson_cdf_tables(rates),
        entries=F.sum(F.size("cumulative")),
        rate=F.max("rate"),
    )
    if (metrics["entries"] or 0) <= _MAX_BROADCAST_ENTRIES:
        cdf_tables = F.broadcast(cdf_tables)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_low_rate = F.col("rate") <= _MAX_LOCAL_RATE
    runs = _sample_copy_counts(docs, cdf_tables.filter(is_low_rate), seed).withColumn(
        "first_copy", F.lit(0)
    )
    if (metrics["rate"] or 0) > _MAX_LOCAL_RATE:
        high_rate_runs = _split_into_runs(
            _sample_copy_counts(docs, cdf_tables.filter(~is_low_rate), seed)
        )
        runs = runs.unionByName(
            high_rate_runs.repartition(num_partitions, "draw", "first_copy")
        )
    replicated = runs.selectExpr(
        "*", "posexplode(array_repeat(true, copies))"
    ).selectExpr(
        "row", f"{_hash_to_fraction_sql('xxhash64(draw, first_copy + pos)')} AS place"
    )
    # The sort key `place` is uniform, so equal-width ranges are balanced without a sampling pass.
    partitioned = replicated.repartitionById(
        num_partitions, (F.col("place") * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("place").select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample sources to their target row shares with `compute_repetition_rates` and `replicate`."""
    return replicate(
        docs, compute_repetition_rates(docs, weights, exponent, epochs), seed
    )


def _sample_copy_counts(docs: DataFrame, cdf_tables: DataFrame, seed: int) -> DataFrame:
    """Return each `row` whose source has a CDF table, with its hash `draw` and number of `copies`."""
    rows = docs.select(
        _source_join_key(),
        F.xxhash64(F.lit(seed), corpus.doc_key()).alias("draw"),
        F.struct("*").alias("row"),
    )
    copies_sql = f"fewest + size(filter(cumulative, p -> p <= {_hash_to_fraction_sql('draw')})) AS copies"
    return lookup_join(rows, cdf_tables, "source_key").selectExpr(
        "row", "draw", copies_sql
    )


def _split_into_runs(sampled: DataFrame) -> DataFrame:
    """Split each row's `copies` into runs of bounded length, each starting at offset `first_copy`."""
    max_length = F.lit(_MAX_COPIES_PER_RUN)
    runs = sampled.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(0), "copies", max_length))
    )
    return runs.withColumn(
        "copies", F.least(F.col("copies") - F.col("first_copy"), max_length)
    )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Build a null-safe join key from `source`."""
    return F.coalesce(F.concat(F.lit("="), _source_column()), F.lit("")).alias(
        "source_key"
    )


def _hash_to_fraction_sql(hash_sql: str) -> str:
    """Return a SQL expression that maps a 64-bit hash to a double in [0, 1)."""
    return f"double({hash_sql} >>> {64 - _DRAW_BITS}) / {1 << _DRAW_BITS}D"


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as the array `cumulative`, starting at `fewest` copies.

    Uses the recurrence P(k) = P(k - 1) * rate / k. Starting from 1 and normalizing at the end
    avoids exp(-rate), which underflows in double precision at the high rates of tiny sources.
    """
    running_sums_sql = f"""
        aggregate(
            sequence(fewest + 1, int(rate + {_POISSON_HALF_WIDTH_SQL})),
            named_struct('term', 1D, 'sums', array(1D)),
            (so_far, k) -> named_struct(
                'term', so_far.term * rate / k,
                'sums', so_far.sums || array(element_at(so_far.sums, -1) + so_far.term * rate / k)),
            done -> done.sums)"""
    min_copies = F.expr(f"int(greatest(rate - {_POISSON_HALF_WIDTH_SQL}, 0))").alias(
        "fewest"
    )
    return (
        rates.filter("rate > 0")
        .select(
            _source_join_key(), F.col("rate").cast("double").alias("rate"), min_copies
        )
        .withColumn("sums", F.expr(running_sums_sql))
        .withColumn(
            "cumulative", F.expr("transform(sums, s -> s / element_at(sums, -1))")
        )
        .select("source_key", "rate", "fewest", "cumulative")
    )
