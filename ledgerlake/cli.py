"""Command-line entry point for the lake jobs.

    spark-submit ledgerlake/cli.py ingest    --tables <dir> --lake <root>
    spark-submit ledgerlake/cli.py ingest-sources --urls <text file> --fees <folder> --jdbc <url> --lake <root>
    spark-submit ledgerlake/cli.py transform --lake <root> [--continuous] [--snapshot-dwellings]
    spark-submit ledgerlake/cli.py read-back --lake <root>
    spark-submit ledgerlake/cli.py nightly   --tables <dir> --lake <root>
    spark-submit ledgerlake/cli.py query <name> --tables <dir> --out <folder>

``--tables`` is a folder of ``<table>.parquet`` datasets; ``--lake`` the lake
root (``raw/`` and ``processed/`` live under it).  Checkpoints and work
folders go under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from pyspark.sql import SparkSession

if __package__ in (None, ""):
    # Run as a script (spark-submit ledgerlake/cli.py): make the package importable.
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _queries():
    from ledgerlake.plans import approx, curated, fees, graph, landing, metrics, models, registry, replay, reports, streams, tickets

    mods = [approx, curated, fees, graph, landing, metrics, models, registry, replay, reports, streams, tickets]
    out = {}
    for m in mods:
        for name in dir(m):
            fn = getattr(m, name)
            if callable(fn) and getattr(fn, "__module__", "") == m.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "lake_dir"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="ledgerlake")
    sub = p.add_subparsers(dest="cmd", required=True)
    for name in ["ingest", "nightly"]:
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True)
        s.add_argument("--lake", required=True)
    live = sub.add_parser("ingest-sources", help="request the ticket URLs, read the fee files and query the database")
    for option in ["--urls", "--fees", "--jdbc", "--lake"]:
        live.add_argument(option, required=True)
    t = sub.add_parser("transform")
    t.add_argument("--lake", required=True)
    t.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    t.add_argument("--snapshot-dwellings", action="store_true", help="join a static dwellings snapshot (no join state)")
    r = sub.add_parser("read-back")
    r.add_argument("--lake", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    args = p.parse_args(argv)

    spark = (SparkSession.builder.appName(f"ledgerlake-{args.cmd}")
             .config("spark.ui.enabled", "false").getOrCreate())
    from ledgerlake import config
    from ledgerlake.plans import landing, streams
    from ledgerlake.streaming import transform

    config.tune(spark)
    if args.cmd == "ingest":
        landing.ingest(spark, landing.Sources(args.tables), args.lake).show(truncate=False)
    elif args.cmd == "ingest-sources":
        from ledgerlake.plans import source_ingest

        urls = spark.read.text(args.urls).toDF("url")
        tables = {"condominiums": "condominium_id", "residents": "resident_id", "dwellings": "property_id",
                  "property_transactions": "transaction_id"}
        status = source_ingest.ingest_sources(spark, source_ingest.SourceSystems(urls, args.fees, args.jdbc, tables), args.lake)
        status.show(truncate=False)
        if not all(r.status == "landed" for r in status.collect()):
            return 1
    elif args.cmd == "nightly":
        result = streams.nightly(spark, landing.Sources(args.tables), args.lake)
        result.show(truncate=False)
        if not all(r.ok for r in result.collect()):
            return 1
    elif args.cmd == "transform":
        raw = landing.raw_paths(args.lake)
        outputs = transform.run_transform(
            spark, transform.StreamSource(raw["property_transactions"]), transform.StreamSource(raw["dwellings"]),
            f"{args.lake}/processed", available_now=not args.continuous, snapshot_dwellings=args.snapshot_dwellings)
        if args.continuous:
            from ledgerlake.streaming.runner import await_all

            await_all(spark, list(spark.streams.active))
        streams.summarise_sinks(spark, outputs).show(truncate=False)
    elif args.cmd == "read-back":
        outputs = {name: path for name, (path, _) in transform.sink_paths(f"{args.lake}/processed").items()}
        streams.read_back(spark, outputs, config.work_dir(spark, "read_back"), show=True).show(truncate=False)
    elif args.cmd == "query":
        queries = _queries()
        if args.name not in queries:
            p.error(f"unknown query {args.name!r}")
        queries[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
