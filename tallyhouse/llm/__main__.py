"""`python -m tallyhouse.llm NAME --data FOLDER --output FOLDER` runs one corpus query."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import get_session
from tallyhouse.workspace import clear_workspace

QUERIES = {
    "contamination": queries.benchmark_contamination,
    "secrets": queries.secret_spans,
    "licenses": queries.file_licenses,
    "tokens": queries.token_shard_digests,
    "scores": queries.language_model_scores,
    "mix": queries.source_mix,
    "text-copies": queries.simhash_groups,
    "vector-copies": queries.embedding_groups,
    "languages": queries.predicted_languages,
    "page-texts": queries.page_texts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write one query's result as Parquet, then remove the intermediate tables."""
    summaries = (
        f"{name:<15}{query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )
    parser = ArgumentParser(
        prog="python -m tallyhouse.llm",
        epilog="\n".join(summaries),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the names below"
    )
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--shards", help="new folder for the shards that `tokens` writes"
    )
    args = parser.parse_args(argv)
    if (args.name == "tokens") != bool(args.shards):
        parser.error("--shards is needed for tokens, and for nothing else")

    with get_session(f"tallyhouse.llm {args.name}") as spark:
        paths = [args.data, args.shards] if args.shards else [args.data]
        QUERIES[args.name](spark, *paths).write.parquet(args.output)
        clear_workspace(spark)


if __name__ == "__main__":
    main()
