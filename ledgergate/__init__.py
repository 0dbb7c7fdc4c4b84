"""Produce, ingest, validate and audit bank transaction events with Apache Spark."""

from ledgergate.operators.gate import GateRules, clean_events, judge, split_events
from ledgergate.operators.json_schema import SchemaRegistry
from ledgergate.operators.rules import Rule
from ledgergate.sources.outputs import GateOutputs
from ledgergate.sources.topics import BrokerTopic, FolderTopic

__all__ = [
    "BrokerTopic",
    "FolderTopic",
    "GateOutputs",
    "GateRules",
    "Rule",
    "SchemaRegistry",
    "clean_events",
    "judge",
    "split_events",
]
