"""Command line: ``python -m cardlake NAME SOURCE_DIR [--out PATH] [--show N]``.

Runs one report or job from ``cardlake.plans.entrypoints`` over a folder of landed tables
and shows the result, or writes it as Parquet with ``--out``. ``--list`` prints the names.
"""

from __future__ import annotations

import argparse
import sys

from cardlake.plans import entrypoints


def available() -> list[str]:
    return sorted(n[len("run_"):] for n in dir(entrypoints) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cardlake")
    parser.add_argument("name", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=50, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the reports and jobs")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(available()))
        return 0
    if args.name not in available() or not args.source_dir:
        parser.error(f"unknown name or missing source folder; choose from: {', '.join(available())}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cardlake-{args.name}").getOrCreate()
    result = getattr(entrypoints, f"run_{args.name}")(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
