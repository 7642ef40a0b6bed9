"""Command line: run both branches in one job into one warehouse table.

    python -m userloom --folder TABLES --target PATH [--dry-run] [--show N]
    python -m userloom --jdbc-url URL --jdbc-table users --lines PATH --target PATH

The relational users come from the ``user_rows`` table of ``--folder`` or,
with ``--jdbc-url``, from a database table read as parallel ranges of its
age column (credentials through ``--jdbc-user`` and the environment variable
named by ``--jdbc-password-env``). Export lines come from the
``doc_export_lines`` table of ``--folder`` or from ``--lines``, a folder of
JSON Lines files.
"""

from __future__ import annotations

import argparse
import os

from userloom.plans import jobs
from userloom.session import build_session, table_path
from userloom.sinks.preview import show_preview
from userloom.sources.documents import read_export_lines, read_jsonl_files
from userloom.sources.relational import JdbcSource, relational_batched_scan


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, read both sources, then load or preview."""
    parser = argparse.ArgumentParser(prog="userloom", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--folder", help="folder with user_rows and doc_export_lines tables")
    parser.add_argument("--lines", help="folder of JSON Lines export files")
    parser.add_argument("--jdbc-url", help="JDBC URL of the relational database")
    parser.add_argument("--jdbc-table", default="users")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env", help="environment variable holding the password")
    parser.add_argument("--partitions", type=int, default=8, help="parallel JDBC ranges")
    parser.add_argument("--target", required=True, help="warehouse users table folder")
    parser.add_argument("--quarantine", help="table folder for malformed export lines "
                                             "(default: TARGET.quarantine)")
    parser.add_argument("--dry-run", action="store_true", help="preview, write nothing")
    parser.add_argument("--show", type=int, default=20, help="preview lines to print")
    args = parser.parse_args(argv)
    if not args.folder and not (args.jdbc_url and args.lines):
        parser.error("give --folder, or both --jdbc-url and --lines")

    spark = build_session("userloom-consolidate")
    if args.jdbc_url:
        props = {}
        if args.jdbc_user:
            props["user"] = args.jdbc_user
        if args.jdbc_password_env:
            props["password"] = os.environ[args.jdbc_password_env]
        rows = relational_batched_scan(spark, JdbcSource(args.jdbc_url, args.jdbc_table, props),
                                       partitions=args.partitions)
    else:
        rows = spark.read.parquet(table_path(args.folder, "user_rows"))
    if args.lines:
        lines = read_jsonl_files(spark, args.lines)
    else:
        lines = read_export_lines(spark, table_path(args.folder, "doc_export_lines"))
    result = jobs.consolidate_users(spark, rows, lines, args.target, dry_run=args.dry_run,
                                    quarantine=args.quarantine)
    if args.dry_run:
        show_preview(result, args.show)
    else:
        print(f"loaded {result.count()} users into {args.target}")


if __name__ == "__main__":
    main()
