"""Tests that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from tests.definitions import QUERIES_WITH_SQL, QUERIES, assert_matches_reference

# Queries that use joins or split hot keys. Their execution plans depend on the data distribution.
SHAPE_DEPENDENT = [
    "quality_gate_landed",
    "gate_messages_text",
    "incremental_gate",
    "hold_bad_batches",
    "replay_corrections",
    "republish_gated_events",
    "publish_outbox",
    "enforce_contract",
    "stream_ingest",
    "withdraw_deliveries",
    "reinstate_deliveries",
    "join_running_topic",
    "sweep_accepted_events",
    "validate_schema_versions",
    "upgrade_stored_events",
    "rank_duplicates",
    "duplicate_conflicts",
    "resent_batches",
    "account_reference_check",
    "explain_known_ids",
    "status_changes",
    "producer_retries",
    "key_routing_audit",
    "offset_gaps",
    "ingest_lag",
    "out_of_order_events",
    "source_silences",
    "event_status_history",
    "match_reversals",
    "duplicate_clusters",
    "account_velocity",
    "amount_outliers",
    "amount_limits",
]
# Queries that must return rows, or that run decision logic, even on empty input.
NON_TRIVIAL_QUERIES = [
    "gate_outcome_summary",
    "rule_overlap",
    "field_profile",
    "contract_gate_disagreement",
    "quality_gate",
    "duplicate_clusters",
    "amount_limits",
    "stream_account_state",
    "incremental_gate",
    "replay_corrections",
    "withdraw_deliveries",
    "reinstate_deliveries",
    "join_running_topic",
    "validate_schema_versions",
    "stream_gate_handover",
    "try_own_rules",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_on_stored_tables(spark, data_dir, name):
    assert_matches_reference(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", SHAPE_DEPENDENT)
def test_matches_reference_with_skew_and_ties_without_broadcast(
    spark, awkward_dir, no_broadcast, name
):
    assert_matches_reference(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", NON_TRIVIAL_QUERIES)
def test_matches_reference_on_empty_tables(spark, empty_dir, name):
    assert_matches_reference(QUERIES[name](spark, empty_dir), name, empty_dir)
