"""Run one job from the command line.

    python -m medlake <job> <data_dir> [--out PATH] [--show N] [--param key=value ...]

``job`` is a function name from ``medlake.plans`` or ``medlake.streaming``
(for example ``cost_by_age_and_treatment`` or ``full_load_warehouse``).  The
result is written as Parquet to ``--out`` or its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import medlake.plans
import medlake.streaming
from medlake.session import build_session


def jobs() -> dict:
    """Every ``job(spark, data_dir, ...)`` function of the plans and streams."""
    found = {}
    for pkg in (medlake.plans, medlake.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            for name, fn in vars(mod).items():
                if (inspect.isfunction(fn) and fn.__module__ == mod.__name__ and not name.startswith("_")
                        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]):
                    found[name] = fn
    return found


def main(argv=None) -> None:
    """Parse the arguments, run the job and write or print its result."""
    parser = argparse.ArgumentParser(prog="medlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[], help="keyword parameter as key=value")
    args = parser.parse_args(argv)
    fn = jobs()[args.job]
    params = {}
    signature = inspect.signature(fn).parameters
    for p in args.param:
        key, value = p.split("=", 1)
        default = signature[key].default
        if isinstance(default, bool):
            value = value.lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)):
            value = type(default)(value)
        params[key] = value
    spark = build_session(f"medlake-{args.job}")
    df = fn(spark, args.data_dir, **params)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
