"""Command line: run one job over a data folder and show or write its result."""

from __future__ import annotations

import argparse

from riverbed.jobs import JOBS
from riverbed.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m riverbed")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("data_dir", help="folder holding one <table>.parquet per feed")
    p.add_argument("--show", type=int, default=20, help="rows to print")
    p.add_argument("--out", help="write the result as Parquet to this folder")
    p.add_argument("--master", default=None)
    a = p.parse_args(argv)
    spark = build_session(a.master)
    df = JOBS[a.job](spark, a.data_dir)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
