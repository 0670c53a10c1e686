"""Run one named job over a folder of landed tables.

    python -m tidemark JOB DATA_DIR [--out PATH] [--show N] [--param NAME=VALUE ...]

Without ``--out`` the first ``--show`` rows (default 20) are printed; with it the result is
written as Parquet. Parameters are passed to the job as keyword arguments (numbers are
converted when they look like integers).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidemark import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)

    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = int(value) if value.lstrip("-").isdigit() else value

    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
