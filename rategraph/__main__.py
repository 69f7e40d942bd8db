"""Command line for the jobs over a folder of stored tables.

    python -m rategraph list
    python -m rategraph run QUERY INPUT_DIR OUTPUT_DIR [--master local[*]] [--format parquet|text]
    python -m rategraph job JOB INPUT_DIR OUTPUT_DIR [--text] [--master local[*]]

``run`` writes one query's result: queries whose result is one ``text`` column (the ``*_lines``
queries) as plain text lines by default, the others as Parquet. ``job`` runs an end-to-end job
that writes its results and quarantines into subfolders (see ``rategraph.plans.jobs``);
with ``--text`` a ratings, token or component job reads a folder of plain text files. Output
folders must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rategraph.plans import graph, jobs, kv, labelings, ratings, streams, tokens
from rategraph.plans.jobs import JOBS as END_TO_END
from rategraph.session import build_session
from rategraph.sources.text import write_lines, write_table

QUERIES = {
    name: getattr(module, name)
    for module in (ratings, tokens, graph, labelings, kv, streams, jobs)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and list(inspect.signature(getattr(module, name)).parameters) == ["spark", "data_dir"]
    and name != "base_and_later_edges"
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rategraph")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("job", choices=sorted(QUERIES))
    run.add_argument("input_dir")
    run.add_argument("output_dir")
    run.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    run.add_argument("--format", choices=["parquet", "text"], default=None)
    job = sub.add_parser("job", help="run an end-to-end job that writes results and quarantines")
    job.add_argument("job", choices=sorted(END_TO_END))
    job.add_argument("input_dir")
    job.add_argument("output_dir")
    job.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    job.add_argument("--text", action="store_true", help="read the folder's plain text files instead of its tables")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("queries:\n  " + "\n  ".join(sorted(QUERIES)))
        print("jobs:\n  " + "\n  ".join(sorted(END_TO_END)))
        return 0
    options = {}
    if args.command == "job" and args.text:
        if "text_input" not in inspect.signature(END_TO_END[args.job]).parameters:
            parser.error(f"{args.job} has no --text")
        options["text_input"] = True
    spark = build_session(args.master)
    if args.command == "job":
        END_TO_END[args.job](spark, args.input_dir, args.output_dir, **options)
        return 0
    result = QUERIES[args.job](spark, args.input_dir)
    fmt = args.format or ("text" if result.columns[-1] == "text" else "parquet")
    if fmt == "text":
        write_lines(result, args.output_dir, text_col="text")
    else:
        write_table(result, args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
