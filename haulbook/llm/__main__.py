"""Run one corpus job and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from haulbook.llm import jobs
from haulbook.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.personal_data,
        jobs.packed_sequences,
        jobs.benchmark_contamination,
        jobs.quality_scores,
        jobs.rule_verdicts,
        jobs.toxicity_scores,
        jobs.languages,
        jobs.archived_pages,
        jobs.near_duplicates,
        jobs.deduplicated_passages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m haulbook.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data", help="folder that holds NAME.parquet for each input table"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
