"""Command line: run one job over a data folder.

    python -m kirana <job> <data_dir> [--master local[8]] [--show 20] [--out PATH]

``--out`` writes the result as Parquet instead of printing it.
``python -m kirana --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from kirana.plans import batch_jobs, listing_loads, listing_reports, order_feeds, sales_reports, store_jobs
from kirana.session import build_session

MODULES = [sales_reports, listing_reports, store_jobs, batch_jobs, order_feeds]


def jobs() -> dict:
    """Every job of the plan modules that takes (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_argcount == 2
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
                    and name != "store_tables"):
                found[name] = fn
    found["normalize_names"] = listing_loads.normalize_names
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kirana")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(catalog)))
        return 0
    if args.job not in catalog or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(master=args.master)
    result = catalog[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
