"""Command line: list the jobs, or run one over a data folder.

    python -m airshed list
    python -m airshed run city_daily_aqi /data/feed --show 20
    python -m airshed run full_refresh_build /data/feed --out /data/out/city_day

Spark settings come from ``spark-submit`` or the environment as usual; set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from airshed.jobs import flat, snapshots, stored, streams

# Jobs named after a scalar rule carry a suffix in the jobs module.
_RENAMED = {
    "prominent_pollutant_rows": "prominent_pollutant",
    "sub_index_criteria_rows": "sub_index_criteria",
    "aqi_score_rows": "aqi_score",
    "row_maximum_rows": "row_maximum",
}


def jobs() -> dict:
    """Every named job of ``airshed.jobs``: name to function of ``(spark, data_dir)``."""
    found = {}
    for module in (flat, snapshots, stored, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                found[_RENAMED.get(name, name)] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="airshed", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").split("\n", 1)[0]
            print(f"{name:34s} {summary}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'airshed list'")

    from pyspark.sql import SparkSession

    from airshed.session import configure
    spark = configure(SparkSession.builder.appName(f"airshed-{args.job}").getOrCreate())
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
