"""Run one job from the shell and store its result as Parquet.

    python -m fraudlane <job> <table-folder> <output-folder>
    python -m fraudlane --list

A job is any public function of ``fraudlane.plans`` or ``fraudlane.streaming``
taking ``(spark, root)``; its remaining parameters keep their defaults.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession


def jobs() -> dict:
    from fraudlane.plans import analytics, cycle, feedback, ledger, models, monitoring, risk, sharing
    from fraudlane.streaming import compromised
    from fraudlane.streaming import jobs as streams

    found = {}
    for module in (cycle, ledger, feedback, analytics, monitoring, models, risk, sharing, compromised, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "root"]:
                continue
            required = [
                p for p in list(inspect.signature(fn).parameters.values())[2:] if p.default is inspect.Parameter.empty
            ]
            if not required:
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    table = jobs()
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(table)))
        return 0
    if len(argv) != 3 or argv[0] not in table:
        print(__doc__, file=sys.stderr)
        return 2
    name, root, out = argv
    spark = SparkSession.builder.appName(f"fraudlane-{name}").getOrCreate()
    table[name](spark, root).write.mode("overwrite").parquet(out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
