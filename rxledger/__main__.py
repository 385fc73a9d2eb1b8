"""Run one job from the command line.

    python -m rxledger gst_breakdown /data/purchases group_by=supplier start_date=2024-04-01
    python -m rxledger validate_purchase_lines /data/purchases --out /data/quarantine/run-42

Without ``--out`` the first rows are printed; with it the full result is written
as Parquet (or JSON with ``--format json``) to a folder that must not exist yet.
Parameters are ``name=value``; numbers, ``true``/``false`` and ``none`` are converted.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rxledger.plans import accounts, analytics, checks, pipelines, reports
from rxledger.session import build_session
from rxledger.streaming import plans as streams

MODULES = [reports, accounts, checks, pipelines, analytics, streams]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}; see `python -m rxledger --list`")


def list_jobs() -> list[str]:
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                out.append(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
    return sorted(out)


def parse_value(text: str):
    low = text.lower()
    if low in ("true", "false"):
        return low == "true"
    if low == "none":
        return None
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="python -m rxledger", description=__doc__.split("\n\n")[0])
    ap.add_argument("job", nargs="?")
    ap.add_argument("base_dir", nargs="?")
    ap.add_argument("params", nargs="*", help="name=value")
    ap.add_argument("--out")
    ap.add_argument("--format", choices=["parquet", "json"], default="parquet")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(list_jobs()))
        return 0
    if not args.base_dir:
        ap.error("base_dir is required")
    params = dict(p.split("=", 1) for p in args.params)
    fn = find_job(args.job)
    spark = build_session(f"rxledger-{args.job}")
    df = fn(spark, args.base_dir, **{k: parse_value(v) for k, v in params.items()})
    if args.out:
        writer = df.write.mode("errorifexists")
        (writer.option("ignoreNullFields", "false").json(args.out) if args.format == "json"
         else writer.parquet(args.out))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
