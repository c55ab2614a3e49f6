"""Pipeline that transforms raw documents into token shards.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns document rows with the schema unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language_id import filter_by_language_score
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.token_shards import stored_order
from tallyhouse.workspace import IterationCheckpointer


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores low for every language."""
    return filter_by_language_score(
        docs, queries.train_language_model_with_holdout(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shard_folder: str | None = None
) -> DataFrame:
    """Write all rows as token ids in mix order and return a listing of the shard contents."""
    return queries.encode_and_verify(docs, stored_order(docs), shard_folder)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, shard_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Intermediate results are checkpointed as Parquet in the shared workspace for the next stage.
    Shards are written to `shard_folder`, which must be new, or to the workspace by default.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in transform_stages:
        docs, _ = checkpointer.advance(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, shard_folder)
