"""Run one corpus report on an export and write its result as Parquet."""

import argparse

from listinglake.llm import queries
from listinglake.session import build_session

REPORTS = (
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.source_mix,
    queries.piece_round_trip,
    queries.token_counts,
    queries.license_notices,
    queries.language_model_scores,
    queries.nearest_vectors,
    queries.archived_pages,
)


def main(argv: list[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m listinglake.llm", description=__doc__
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "export", help="a folder with one <table name>.parquet per table"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    reports[args.report](build_session(), args.export).write.parquet(args.output)


if __name__ == "__main__":
    main()
