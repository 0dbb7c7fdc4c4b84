"""The command line: `python -m ledgergate <command> --help` describes each command."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from ledgergate.jobs import (
    corrections,
    gating,
    publishing,
    raw_table,
    versions,
    withdrawals,
)
from ledgergate.jobs.sweep import sweep as sweep_table
from ledgergate.operators.gate import DEFAULT_RULES, GateRules
from ledgergate.operators.rules import Rule, parse_rules
from ledgergate.operators.synth import Damage, Traffic
from ledgergate.operators.upgrade import Upgrades
from ledgergate.plans import catalog
from ledgergate.reports.rules import trial
from ledgergate.session import build_session
from ledgergate.sources import files
from ledgergate.sources.outputs import (
    ERROR_IF_EXISTS,
    GateOutputs,
    read_table,
    write_table,
)
from ledgergate.sources.topics import BrokerTopic, FolderTopic, Subscription, Topic
from ledgergate.streaming.gate import StreamGate
from ledgergate.streaming.ingest import start_ingest, start_message_archive
from ledgergate.streaming.producer import start_producer
from ledgergate.streaming.receipts import ReceiptedIngest
from ledgergate.streaming.runner import await_all

SAVE_MODES = ("append", "overwrite", "errorifexists", "ignore")


def produce(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish generated transactions, a share of them damaged."""
    traffic = Traffic(
        args.accounts, args.start, timedelta(seconds=args.interval), args.seed
    )
    damage = Damage(args.invalid_rate, args.seed)
    if args.count is None:
        await_all(
            start_producer(spark, _build_topic(args), args.checkpoint, traffic, damage)
        )
    else:
        publishing.produce(spark, _build_topic(args), args.count, traffic, damage)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the typed events of a table that keep the contract, and store the others."""
    refused = publishing.publish_events(
        read_table(spark, args.input), _build_topic(args), args.sequence
    )
    write_table(refused, args.refused)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a topic in the raw table."""
    subscription = _subscribe(spark, args)
    if args.receipts:
        job = ReceiptedIngest(args.raw, args.receipts)
        await_all(job.start(subscription, args.checkpoint, args.every))
    else:
        await_all(
            start_ingest(subscription.messages, args.raw, args.checkpoint, args.every)
        )


def store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a topic's whole messages, with the keys that the event does not declare."""
    messages = _subscribe(spark, args).messages
    await_all(start_message_archive(messages, args.stored, args.checkpoint, args.every))


def upgrade(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the renamed keys and newer versions of stored messages into the event's shape."""
    upgrades = Upgrades.parse(files.read_text(spark, args.upgrades))
    versions.upgrade_stored_messages(spark, args.stored, upgrades, args.output)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Judge a topic's messages by a JSON Schema document for each version."""
    registry = versions.load_registry(spark, args.schemas)
    versions.validate_messages(_build_topic(args).read(spark), registry, args.output)


def gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a table of events into valid and rejected rows."""
    events = read_table(spark, args.input, file_format=args.input_format)
    gating.run_gate(
        events,
        _build_outputs(args),
        args.mode,
        args.tie_break,
        _build_gate_rules(spark, args),
    )


def admit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Gate a feed against all that was accepted before, and append its new events to that."""
    feed = read_table(spark, args.input)
    rules = _build_gate_rules(spark, args)
    gating.gate_against_accepted(feed, args.accepted, args.rejected, args.mode, rules)


def correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the rejected rows of a gated feed that pass once they are corrected."""
    feed = read_table(spark, args.input)
    fixes = read_table(spark, args.corrections)
    corrections.replay_corrections(
        feed, fixes, _build_outputs(args), _build_revision_rules(spark, args)
    )


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take gated deliveries back, and show how many outcomes that changed."""
    _run_delivery_revision(withdrawals.withdraw_deliveries, spark, args)


def reinstate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring withdrawn deliveries back, and show how many outcomes that changed."""
    _run_delivery_revision(withdrawals.reinstate_deliveries, spark, args)


def try_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show how many rows of a table each of your own rules would set aside, changing nothing."""
    rules = _load_custom_rules(spark, args)
    trial(read_table(spark, args.input), rules).show(len(rules), truncate=False)


def sweep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a table, setting aside the rows that break your own rules."""
    sweep_table(spark, args.input, _load_custom_rules(spark, args), args.output)


def chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land what is new on a topic, then gate the whole raw table."""
    messages = _subscribe(spark, args).messages
    rules = _build_gate_rules(spark, args)
    gating.ingest_and_gate(
        messages, args.raw, args.checkpoint, _build_outputs(args), args.mode, rules
    )


def stream_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Gate a topic's messages as they arrive, remembering ids across restarts."""
    job = StreamGate(
        args.valid, args.rejected, args.known, _build_gate_rules(spark, args)
    )
    await_all(job.start(_subscribe(spark, args).messages, args.checkpoint, args.every))


def dead_letters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set aside the messages of a topic that hold no event."""
    raw_table.write_dead_letters(_build_topic(args).read(spark), args.output)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the raw table, adding the messages of a topic that it lacks."""
    raw_table.backfill(
        spark, args.raw, _build_topic(args).read(spark), args.output, args.mode
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the raw table into few files per day, and show the control totals of the last days."""
    totals = raw_table.compact(spark, args.raw, args.output)
    totals.orderBy("landed_day", ascending=False).show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    result = catalog()[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, args.output, ERROR_IF_EXISTS)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(
        prog="ledgergate",
        fromfile_prefix_chars="@",
        epilog="@FILE reads further arguments from a file, one on each line.",
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def command(
        run, *option_groups, folders: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        for add_options in option_groups:
            add_options(options)
        return options

    outputs = ["valid", "rejected"]
    command(produce, _topic_options, _traffic_options)
    command(publish, _topic_options, _sequence_option, folders=["input", "refused"])
    subscribing = (_topic_options, _start_option)
    streaming = (*subscribing, _interval_option)
    command(ingest, *streaming, folders=["raw", "checkpoint"]).add_argument(
        "--receipts",
        metavar="FOLDER",
        help="account for each micro-batch, from the first run on",
    )
    command(store, *streaming, folders=["stored", "checkpoint"])
    command(upgrade, folders=["stored", "output"]).add_argument(
        "--upgrades",
        required=True,
        metavar="FILE",
        help="renames and mappings, as JSON",
    )
    command(validate, _topic_options, folders=["schemas", "output"])
    command(
        gate,
        _gate_options,
        _judging_options,
        _layout_options,
        folders=["input", *outputs],
    )
    command(
        admit,
        _judging_options,
        _overwrite_option,
        folders=["input", "accepted", "rejected"],
    )
    command(
        correct,
        _judging_options,
        _layout_options,
        folders=["input", "corrections", *outputs],
    )
    for move in (withdraw, reinstate):
        command(move, _judging_options, _layout_options, folders=outputs).add_argument(
            "batch_ids", nargs="+", type=int, metavar="batch_id"
        )
    command(try_rules, _rules_option, folders=["input"])
    command(sweep, _rules_option, folders=["input", "output"])
    stages = ["checkpoint", *outputs]
    writing = (_layout_options, _overwrite_option)
    command(chain, *subscribing, _judging_options, *writing, folders=["raw", *stages])
    command(stream_gate, *streaming, _judging_options, folders=stages).add_argument(
        "--known", metavar="FOLDER", help="a table of event ids that are taken already"
    )
    command(dead_letters, _topic_options, folders=["output"])
    command(backfill, _topic_options, _overwrite_option, folders=["raw", "output"])
    command(compact, folders=["raw", "output"])
    command(query, _query_options)
    return root


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    args.run(build_session(), args)


def _topic_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--topic", required=True, help="a folder, or with --servers a topic name"
    )
    options.add_argument("--servers", help="the Kafka bootstrap servers")
    options.add_argument(
        "--kafka-option", action="append", default=[], metavar="NAME=VALUE"
    )


def _traffic_options(options: argparse.ArgumentParser) -> None:
    amount = options.add_mutually_exclusive_group(required=True)
    amount.add_argument("--count", type=int, help="publish this many events at once")
    amount.add_argument(
        "--checkpoint", help="publish until stopped, resuming from this folder"
    )
    options.add_argument("--accounts", type=int, default=Traffic.accounts)
    options.add_argument("--invalid-rate", type=float, default=Damage.rate)
    options.add_argument(
        "--interval", type=float, default=0.5, help="seconds between events"
    )
    options.add_argument("--start", type=_utc_time, default=datetime.now(timezone.utc))
    options.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same ids"
    )


def _sequence_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--sequence", default="outbox_id", help="the column that numbers the rows"
    )


def _interval_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--every", help='run until stopped, at an interval such as "10 seconds"'
    )


def _start_option(options: argparse.ArgumentParser) -> None:
    start = options.add_mutually_exclusive_group()
    start.add_argument(
        "--since", type=_utc_time, metavar="TIME", help="join at this moment"
    )
    start.add_argument(
        "--start",
        choices=("earliest", "latest"),
        help="where a new checkpoint joins; by default a folder's beginning and a broker's end",
    )


def _rules_option(options: argparse.ArgumentParser, required: bool = True) -> None:
    about = "your own rules: rows of code, condition and message, as CSV or JSON"
    options.add_argument("--rules", required=required, metavar="FILE", help=about)


def _judging_options(options: argparse.ArgumentParser) -> None:
    _rules_option(options, required=False)
    about = (
        "vocabularies, amount precision and the order among copies: GateRules as JSON"
    )
    options.add_argument("--settings", metavar="FILE", help=about)


def _gate_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--input-format", default="parquet")
    options.add_argument("--mode", choices=SAVE_MODES, default="append")
    options.add_argument(
        "--tie-break", nargs="*", default=[], help="columns that identify a row"
    )


def _overwrite_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--overwrite",
        dest="mode",
        action="store_const",
        const="overwrite",
        default=ERROR_IF_EXISTS,
        help="replace the output of an earlier run",
    )


def _layout_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--format", default="parquet", help="the file format of both outputs"
    )
    options.add_argument(
        "--partition-by", action="append", default=[], metavar="COLUMN"
    )


def _query_options(options: argparse.ArgumentParser) -> None:
    queries = catalog()
    options.add_argument("name", choices=sorted(queries), metavar="name")
    options.add_argument("data_dir")
    options.add_argument(
        "--output", help="write Parquet here instead of showing the first rows"
    )
    purposes = [
        f"  {name:28}{run.__doc__.splitlines()[0]}" for name, run in queries.items()
    ]
    options.epilog = "\n".join(["queries:", *purposes])
    options.formatter_class = argparse.RawDescriptionHelpFormatter


def _build_topic(args: argparse.Namespace) -> Topic:
    if not args.servers:
        return FolderTopic(args.topic)
    settings = dict(option.split("=", 1) for option in args.kafka_option)
    return BrokerTopic(args.servers, args.topic, settings)


def _subscribe(spark: SparkSession, args: argparse.Namespace) -> Subscription:
    latest = args.start == "latest" if args.start else bool(args.servers)
    return _build_topic(args).subscribe(spark, args.checkpoint, latest, args.since)


def _load_custom_rules(spark: SparkSession, args: argparse.Namespace) -> list[Rule]:
    return parse_rules(files.read_text(spark, args.rules))


def _build_gate_rules(spark: SparkSession, args: argparse.Namespace) -> GateRules:
    rules = DEFAULT_RULES
    if args.settings:
        rules = GateRules.parse(files.read_text(spark, args.settings))
    return _with_custom_rules(rules, spark, args)


def _build_revision_rules(spark: SparkSession, args: argparse.Namespace) -> GateRules:
    """The rules that the outputs were gated by, but for those that an option replaces."""
    if args.settings:
        return _build_gate_rules(spark, args)
    return _with_custom_rules(_build_outputs(args).rules(spark), spark, args)


def _with_custom_rules(
    rules: GateRules, spark: SparkSession, args: argparse.Namespace
) -> GateRules:
    return (
        replace(rules, own_rules=_load_custom_rules(spark, args))
        if args.rules
        else rules
    )


def _build_outputs(args: argparse.Namespace) -> GateOutputs:
    return GateOutputs(args.valid, args.rejected, args.format, args.partition_by)


def _run_delivery_revision(
    job: Callable, spark: SparkSession, args: argparse.Namespace
) -> None:
    rules = _build_revision_rules(spark, args)
    changes = job(_build_outputs(args).open(spark, rules), args.batch_ids, rules)
    counts = changes.groupBy("old_outcome", "new_outcome").count()
    counts.orderBy("old_outcome", "new_outcome").show(counts.count(), truncate=False)


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
