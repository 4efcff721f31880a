"""Run a corpus job on a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from voltape.llm import jobs
from voltape.session import build_session
from voltape.workspace.files import write_parquet

JOBS = {
    job.__name__: job
    for job in (
        jobs.tokenized_documents,
        jobs.quality_scores,
        jobs.simhash_groups,
        jobs.embedding_neighbours,
        jobs.document_languages,
        jobs.license_findings,
        jobs.formatted_conversations,
        jobs.document_fingerprints,
        jobs.url_verdicts,
        jobs.source_mixture,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m voltape.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    write_parquet(JOBS[args.job](build_session(args.master), args.data), args.output)


if __name__ == "__main__":
    main()
