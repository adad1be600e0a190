"""Command line: publish the report datasets from a CSV or Parquet citation source.

    python -m citeflow --tickets PATH [--csv] [--agency-codes PATH] --target DIR
                       [--datasets NAME,...] [--format parquet|json|csv|...] [--option KEY=VALUE ...]

On a cluster, start it with ``spark-submit --master ... --py-files citeflow.zip
citeflow/__main__.py`` and the same arguments.  Prints one line per dataset with
the number of rows written and, for files, the folder that holds it.
"""

from __future__ import annotations

import argparse

from citeflow.plans.jobs import DATASETS, publish_reports
from citeflow.session import job_session
from citeflow.sinks.publish import FILE_FORMATS, published_path
from citeflow.sources.csv_files import read_tickets_csv
from citeflow.sources.lookups import agency_lookup


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="citeflow")
    ap.add_argument("--tickets", required=True)
    ap.add_argument("--csv", action="store_true", help="the tickets are CSV files with a header")
    ap.add_argument("--agency-codes", help="Parquet table of issuing_agency, agency_name")
    ap.add_argument("--target", required=True)
    ap.add_argument("--datasets", default=",".join(DATASETS))
    ap.add_argument("--format", default="parquet")
    ap.add_argument("--option", action="append", default=[], help="KEY=VALUE for the writer, such as a search index's address")
    args = ap.parse_args(argv)
    spark = job_session()
    tickets = read_tickets_csv(spark, args.tickets) if args.csv else spark.read.parquet(args.tickets)
    lookup = spark.read.parquet(args.agency_codes) if args.agency_codes else agency_lookup(spark)
    result = publish_reports(spark, tickets, lookup, args.target, args.datasets.split(","), args.format,
                             dict(o.split("=", 1) for o in args.option))
    for row in result.collect():
        where = published_path(spark, row.dataset, args.target) if args.format in FILE_FORMATS else ""
        print(f"{row.dataset}\t{row.rows_written}\t{where}")


if __name__ == "__main__":
    main()
