"""Run a query, a batch job or a streaming service over a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from tickloom.catalog import named_queries, public_functions
from tickloom.deployment import Jobs, Services
from tickloom.session import build_session
from tickloom.settings import STREAM_BATCH_BYTES

COMMANDS = {
    "query": named_queries(),
    "job": public_functions(Jobs),
    "service": public_functions(Services),
}

# Keyword arguments accepted by some queries and jobs: name -> (argument type, help text).
_PARAMETERS = {
    "as_of": (date.fromisoformat, "the day that counts as today"),
    "start": (date.fromisoformat, "the first day to take from the vendor feeds"),
    "folder": (str, "a tree of CSV bar files"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe everything that can be run")
    query = subparsers.add_parser("query", help="compute one result")
    job = subparsers.add_parser("job", help="update the warehouse once")
    service = subparsers.add_parser("service", help="follow a stream")
    for subparser, names in zip((query, job, service), COMMANDS.values(), strict=True):
        subparser.add_argument("name", choices=names, metavar="NAME")
        subparser.add_argument(
            "data_dir", help="folder of input tables, one NAME.parquet each"
        )
    for subparser in (job, service):
        subparser.add_argument(
            "warehouse", help="folder for tables, topics, rejects and state"
        )
        subparser.add_argument(
            "--kafka", metavar="SERVERS", help="brokers that carry the topics"
        )
    for subparser in (query, job):
        for name, (arg_type, help_text) in _PARAMETERS.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, help=help_text
            )
    query.add_argument(
        "--output", help="new folder for the result; else some rows are shown"
    )
    query.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )
    service.add_argument(
        "--once", action="store_true", help="stop when nothing is waiting"
    )
    service.add_argument(
        "--batch-bytes", type=int, help="bytes of input files in one batch"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for command, handlers in COMMANDS.items():
            for name, handler in handlers.items():
                print(f"{command:8}{name:29}{inspect.getdoc(handler).splitlines()[0]}")
        return

    handler = COMMANDS[args.command][args.name]
    options = {
        name: value for name in _PARAMETERS if (value := getattr(args, name, None))
    }
    try:
        inspect.signature(handler).bind(
            *[None] * (2 if args.command == "query" else 1), **options
        )
    except TypeError as exc:
        parser.error(f"{args.name}: {exc}")

    spark = build_session()
    if args.command == "job":
        handler(Jobs(spark, args.data_dir, args.warehouse, args.kafka), **options)
    elif args.command == "service":
        if args.batch_bytes:
            spark.conf.set(STREAM_BATCH_BYTES.key, args.batch_bytes)
        services = Services(spark, args.data_dir, args.warehouse, args.kafka)
        handler(services, **({"every": None} if args.once else {})).awaitTermination()
    elif args.output:
        handler(spark, args.data_dir, **options).write.save(
            args.output, args.format, header=True
        )
    else:
        handler(spark, args.data_dir, **options).show(truncate=False)


if __name__ == "__main__":
    main()
