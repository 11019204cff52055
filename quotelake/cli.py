"""The command line: everyday operations on a store, and any job by name."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from quotelake import maintenance
from quotelake.functions.times import DEFAULT_ZONE
from quotelake.operators.overview import format_overview
from quotelake.operators.records import union_all
from quotelake.plans import all_jobs
from quotelake.schema import BARS, RECORD_TYPES, to_ddl
from quotelake.session import open_session
from quotelake.sources import bar_files, exports
from quotelake.sources.dataset import Dataset
from quotelake.store import MarketStore, MarketTable
from quotelake.streaming import recorder

_RECORD_TYPES_BY_TABLE = {f"{record.kind}s": record for record in RECORD_TYPES}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        result = options.command(options)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if not isinstance(result, DataFrame):
        print(result)
    elif options.to:
        result.write.parquet(options.to)
    else:
        result.show(truncate=False)


def init(options: Namespace) -> str:
    """Create the tables of a store if they are absent."""
    return f"opened {_open_store(options).root}"


def save(options: Namespace) -> str:
    """Upsert Parquet files as one batch."""
    table = _table(options)
    table.save(
        table.store.spark.read.parquet(options.files),
        options.order_by,
        options.wall_clock,
    )
    return f"saved {options.files}"


def record(options: Namespace) -> str:
    """Upsert the Parquet files that arrive in a folder; their rows carry a seq."""
    table = _table(options)
    schema = to_ddl(table.record.types | {"seq": "bigint"})
    feed = table.store.spark.readStream.schema(schema).parquet(options.files)
    recorder.record_feed(
        table, feed, options.progress, options.every
    ).awaitTermination()
    return f"recorded {options.files}"


def load(options: Namespace) -> DataFrame:
    """Load one series between two inclusive times, oldest first."""
    return _table(options).load(options.start, options.end, **_get_series_tags(options))


def delete(options: Namespace) -> str:
    """Flag all rows of one series as deleted."""
    return f"deleted {_table(options).delete(**_get_series_tags(options))} rows"


def overview(options: Namespace) -> DataFrame:
    """List every series with its live count and its first and last time."""
    table = _table(options)
    if not options.stored:
        return table.overview()
    stored = maintenance.StoredOverview(table)
    stored.refresh()
    table.store.require_known_codes(stored.rows())
    return format_overview(stored.rows(), table.record.series, table.store.zone)


def import_bars(options: Namespace) -> DataFrame:
    """Import downloaded history files, later names winning, and list their bad lines."""
    store = _open_store(options)
    lines = bar_files.read_lines(store.spark, options.files)
    return store.import_bar_lines(lines, order=["file_name", "line_id"])


def export(options: Namespace) -> str:
    """Write all live rows of a table as comma-separated files into a new folder."""
    table = _table(options)
    exports.write_csv(table.live(), table.record, options.files, table.store.zone)
    return f"exported to {options.files}"


def restore(options: Namespace) -> str:
    """Save the rows of a folder that export wrote."""
    table = _table(options)
    table.save(exports.read_csv(table.store.spark, table.record, options.files))
    return f"restored {options.files}"


def compact(options: Namespace) -> str:
    """Merge the batches of each period, and list the folders that are no longer needed."""
    table = _table(options)
    table.compact()
    return "\n".join(table.table.superseded_folders())


def migrate(options: Namespace) -> DataFrame:
    """Copy all live rows into a new store and verify the copy."""
    source = _open_store(options)
    target = MarketStore(source.spark, options.target, source.zone)
    return union_all(
        maintenance.migrate(source.of(r).rows(), target.of(r)) for r in RECORD_TYPES
    )


def jobs(_: Namespace) -> str:
    """List the jobs that `run` knows."""
    return "\n".join(
        f"{name:28}{_get_doc_summary(job)}" for name, job in sorted(all_jobs().items())
    )


def run(options: Namespace) -> DataFrame:
    """Run a job on a dataset folder."""
    job = all_jobs()[options.job]
    offered = {
        name: getattr(options, name) for name in ("output", "zone", "start", "end")
    }
    offered["series"] = _get_series_tags(options)
    given = {name: value for name, value in offered.items() if value}
    if unused := given.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{options.job} takes no {unused.pop()}")
    return job(open_session(), options.dataset, **given)


def _open_store(options: Namespace) -> MarketStore:
    spark = open_session()
    known_codes = Dataset(spark, options.codes).known_codes() if options.codes else None
    return MarketStore(spark, options.store, options.zone, known_codes)


def _table(options: Namespace) -> MarketTable:
    return _open_store(options).of(_RECORD_TYPES_BY_TABLE[options.table])


def _get_series_tags(options: Namespace) -> dict[str, str]:
    return {
        tag: value
        for tag in BARS.series
        if (value := getattr(options, tag)) is not None
    }


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    store, table, files, series, rows = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    time = {"type": datetime.fromisoformat, "metavar": "TIME"}
    store.add_argument("store", help="folder of the store")
    store.add_argument(
        "--zone", default=DEFAULT_ZONE, help="database zone (%(default)s)"
    )
    store.add_argument(
        "--codes", help="dataset folder whose exchanges and intervals are enforced"
    )
    table.add_argument("table", choices=_RECORD_TYPES_BY_TABLE)
    files.add_argument("files", help="file, folder or pattern")
    series.add_argument("--symbol")
    series.add_argument("--exchange")
    series.add_argument("--interval", dest="bar_interval", help="for bars only")
    rows.add_argument(
        "--to", help="new folder for the result as Parquet; else its start is shown"
    )

    parser = ArgumentParser(prog="quotelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    add(init, store)
    saving = add(save, store, table, files)
    saving.add_argument(
        "--order-by", help="column whose highest value wins a repeated key"
    )
    saving.add_argument(
        "--wall-clock", action="store_true", help="times are in the database zone"
    )
    recording = add(record, store, table, files)
    recording.add_argument(
        "--progress", required=True, help="folder that lets the stream resume"
    )
    recording.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    loading = add(load, store, table, series, rows)
    loading.add_argument("--start", required=True, **time)
    loading.add_argument("--end", required=True, **time)
    add(delete, store, table, series)
    listing = add(overview, store, table, rows)
    listing.add_argument(
        "--stored", action="store_true", help="keep it, recounting only changes"
    )
    add(import_bars, store, files, rows)
    add(export, store, table, files)
    add(restore, store, table, files)
    add(compact, store, table)
    add(migrate, store, rows).add_argument("target", help="folder of the new store")
    add(jobs)
    running = add(run, series, rows)
    running.add_argument("job", choices=all_jobs(), metavar="job")
    running.add_argument("dataset", help="folder of the input tables")
    running.add_argument("--output", help="folder for the tables that the job writes")
    running.add_argument("--zone", help="database zone, if not the job's own default")
    running.add_argument("--start", **time)
    running.add_argument("--end", **time)
    return parser
