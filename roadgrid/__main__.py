"""Run one job from the command line and store its result.

    python -m roadgrid congestion_report /data/traffic /data/out/report
    spark-submit --py-files roadgrid.zip roadgrid/__main__.py clean_day /data/traffic /data/out/day \
        --param run_date=2026-04-06

The job's DataFrame is written as Parquet (``--format csv`` for a headed CSV).
Parameters are passed as ``name=value`` text.
"""

from __future__ import annotations

import argparse
import inspect

from roadgrid.plans import approx, daily, day_versions, geometry, ingest, kept_report, portal_days, quality, reports, zones
from roadgrid.session import build_session

MODULES = (reports, kept_report, daily, day_versions, ingest, portal_days, zones, quality, geometry, approx)


def jobs() -> dict:
    """Every ``(spark, data_dir, ...)`` job of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def coerce(job, params: dict[str, str]) -> dict:
    """Convert text parameters to the type of each parameter's default."""
    signature = inspect.signature(job)
    out = {}
    for name, text in params.items():
        if name not in signature.parameters:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}")
        default = signature.parameters[name].default
        out[name] = type(default)(text) if isinstance(default, (int, float)) and not isinstance(default, bool) \
            else text
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="roadgrid", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir", help="folder holding readings.parquet, zones.parquet, ...")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = parser.parse_args(argv)
    job = jobs()[args.job]
    params = coerce(job, dict(p.split("=", 1) for p in args.param))
    spark = build_session(app_name=f"roadgrid-{args.job}")
    result = job(spark, args.data_dir, **params)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.options(header=True, escape='"', quote='"').csv(args.out)
    else:
        writer.parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
