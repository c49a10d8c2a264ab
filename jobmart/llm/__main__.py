"""Run a corpus job: ``python -m jobmart.llm <job> <data_dir> <output>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from jobmart.llm.jobs import JOBS
from jobmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="jobmart.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
