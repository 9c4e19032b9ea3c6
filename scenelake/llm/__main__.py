"""Apply one operator to the tables of a data folder, and write its report as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scenelake.llm import queries
from scenelake.session import build_session


def _chat_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.chat_round_trip(queries.read_table(spark, data_dir, "conversations"))


_REPORTS = {
    "contamination": queries.benchmark_contamination,
    "repeats": queries.repeated_substrings,
    "repetition": queries.repetition_rules,
    "near-duplicates": queries.near_duplicate_classes,
    "secrets": queries.secret_findings,
    "urls": queries.url_verdicts,
    "chat": _chat_round_trip,
    "languages": queries.document_languages,
    "quality": queries.quality_scores,
    "packing": queries.packed_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m scenelake.llm", description=__doc__
    )
    parser.add_argument("report", choices=_REPORTS)
    parser.add_argument("--data", required=True, help="folder of NAME.parquet tables")
    parser.add_argument("--out", required=True, help="new folder for the report")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    _REPORTS[args.report](spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
