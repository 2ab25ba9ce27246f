"""Run one job from the command line.

    python -m feedpulse <job> <data_dir> [--out PATH] [--param key=value ...]

``<job>`` is a job name from ``feedpulse.plans`` or ``feedpulse.streaming.jobs`` (for example
``daily_kpi_report``); numeric parameters are converted, others are passed as text. With ``--out`` the result is written as
Parquet to a path that must not exist yet, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from feedpulse.session import build_session

JOB_MODULES = (
    "feedpulse.plans.reports",
    "feedpulse.plans.loads",
    "feedpulse.plans.retention",
    "feedpulse.plans.experiments",
    "feedpulse.plans.alerts",
    "feedpulse.plans.forecasting",
    "feedpulse.plans.impact",
    "feedpulse.streaming.jobs",
)


def find_job(name: str):
    for module_name in JOB_MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module_name:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def parse_value(text: str):
    """Numbers become int or float; everything else (dates included) stays text."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedpulse")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    args = parser.parse_args(argv)
    params = {k: parse_value(v) for k, v in (p.split("=", 1) for p in args.param)}
    spark = build_session()
    result = find_job(args.job)(spark, args.data_dir, **params)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
