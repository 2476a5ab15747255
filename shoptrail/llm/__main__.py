"""Run a corpus job on a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.llm import queries
from shoptrail.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_articles,
        queries.license_scan,
        queries.rule_cutoffs,
        queries.rule_verdicts,
        queries.quality_scores,
        queries.language_scores,
        queries.duplicate_classes,
        queries.nearest_vectors,
        queries.formatted_chats,
        queries.source_mix,
        queries.packed_pieces,
        queries.training_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write or print its result."""
    job_help = (
        f"  {name:20}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m shoptrail.llm",
        description="\n".join([__doc__, "", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output", help="a new folder for the result; else print its first rows"
    )
    options = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(options.job)
    result = JOBS[options.job](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
