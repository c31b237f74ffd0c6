"""Turn a directory of raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER [--work WORK_FOLDER]

The corpus directory contains ``documents.parquet`` and ``benchmark.parquet``. Restarting an
interrupted run with the same work directory resumes it after the last completed stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tickdock.llm import stages
from tickdock.llm.runs import CorpusRun
from tickdock.session import build_session

STAGES = [
    ("language_id", stages.keep_clear_languages),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("secret_scan", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate and redact the documents, and return them packed."""
    return CorpusRun(spark, sf_dir).through(STAGES)


def main() -> None:
    parser = ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the packed pieces")
    parser.add_argument(
        "--work", help="shared folder for the stages' results, to resume from"
    )
    args = parser.parse_args()
    corpus_run = CorpusRun(build_session(), args.corpus, args.work)
    corpus_run.through(STAGES).write.parquet(args.out)
    for stage in corpus_run.finished():
        print(f"{stage.name:<16}{stage.rows:>16,} rows{stage.seconds:>10.1f} s")


if __name__ == "__main__":
    main()
