"""Command line for the warehouse load, for use with ``spark-submit``.

    spark-submit -m playmart load --log-lines LOGS --song-files SONGS --root ROOT
    spark-submit -m playmart reset --root ROOT
    spark-submit -m playmart star --events EVENTS --catalog CATALOG --root ROOT

``load`` resets the warehouse, bulk-loads raw JSON all or nothing, and builds
and stores the star schema. LOGS and SONGS are folders of JSON files, nested
ones included, or Parquet tables of ``source_file``/``body`` rows whose names
end in ``.parquet``. ``reset`` drops all tables and creates them empty; ``star`` builds the star from typed event and catalog tables.
Loads print the stored tables' row counts.
"""

from __future__ import annotations

import argparse

from playmart.plans import loading
from playmart.session import build_session
from playmart.sources.jsonlog import read_log_lines, read_song_files
from playmart.warehouse import Warehouse


def _records(spark, path: str, read_files):
    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else read_files(spark, path)


def main(argv=None) -> None:
    """Parse the command line and run the chosen load."""
    parser = argparse.ArgumentParser(prog="playmart")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="reset, load raw JSON and build the star")
    load.add_argument("--log-lines", required=True)
    load.add_argument("--song-files", required=True)
    star = sub.add_parser("star", help="build the star from typed tables")
    star.add_argument("--events", required=True)
    star.add_argument("--catalog", required=True)
    reset = sub.add_parser("reset", help="drop all tables and create them empty")
    for p in (load, star, reset):
        p.add_argument("--root", required=True, help="folder holding the warehouse tables")
        p.add_argument("--database", default="playmart")
    args = parser.parse_args(argv)

    spark = build_session()
    wh = Warehouse(spark, args.root, args.database)
    if args.command == "reset":
        wh.reset()
        return
    if args.command == "load":
        counts = loading.run_warehouse_load(wh, _records(spark, args.log_lines, read_log_lines),
                                            _records(spark, args.song_files, read_song_files))
    else:
        counts = loading.build_star_schema(wh, spark.read.parquet(args.events),
                                           spark.read.parquet(args.catalog))
    counts.show(truncate=False)


if __name__ == "__main__":
    main()
