"""Tests for each report on small synthetic inputs, with hand-computed results and boundary cases."""

from decimal import Decimal
from math import log

import pytest

from ledgergate import model
from tests.awkward import write_tables
from tests.builders import START, at, event, message, collect_records, typed_event, uuid
from tests.definitions import QUERIES

DAY = START.date()


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given tables and returns the selected columns as sorted tuples."""

    def run_query(
        name: str,
        columns: str,
        feed=(),
        history=(),
        landed=(),
        messages=(),
        accounts=(),
    ) -> list:
        kafka_defaults = {"kafka_partition": 0, "kafka_timestamp": START}
        tables = {
            "txn_feed": [
                {"row_id": n, "batch_id": 1, "received_at": START, **r}
                for n, r in enumerate(feed)
            ],
            "txn_history": [
                {"entry_id": n, "loaded_at": START, **r} for n, r in enumerate(history)
            ],
            "txn_landed": [
                {"kafka_offset": n, **kafka_defaults, **r} for n, r in enumerate(landed)
            ],
            "txn_messages": list(messages),
            "bank_accounts": list(accounts),
        }
        rows = collect_records(
            QUERIES[name](spark, write_tables(tmp_path, tables, parts=2)).select(
                *columns.split()
            )
        )
        return sorted(
            (tuple(row.values()) for row in rows),
            key=lambda row: [(v is not None, v) for v in row],
        )

    return run_query


def entry(number: int, amount="10", **overrides) -> dict:
    return typed_event(number, amount=Decimal(amount), **overrides)


def test_reversals_match_debits_lifo_within_thirty_days_inclusive(report):
    def make_txn(number: int, event_type: str, amount: str, **time_offset) -> dict:
        return entry(number, amount, event_type=event_type, event_ts=at(**time_offset))

    history = [
        *(make_txn(1, "purchase", "1"), make_txn(2, "transfer", "1", hours=1)),
        *(
            make_txn(3, "reversal", "1", hours=2),
            make_txn(4, "reversal", "1", hours=3),
            make_txn(5, "reversal", "1", hours=4),
        ),
        *(make_txn(6, "withdrawal", "2"), make_txn(7, "reversal", "2", days=30)),
        *(
            make_txn(8, "fee charge", "3"),
            make_txn(9, "reversal", "3", days=30, microseconds=1),
        ),
        *(
            {**make_txn(10, "purchase", "4"), "status": "FAILED"},
            make_txn(11, "deposit", "4"),
            make_txn(12, "reversal", "4"),
        ),
    ]
    assert report(
        "match_reversals",
        "reversal_event_id debit_event_id gap_seconds",
        history=history,
    ) == [
        (uuid(3), uuid(2), 3600),
        (uuid(4), uuid(1), 3 * 3600),
        (uuid(5), None, None),
        (uuid(7), uuid(6), 30 * 86400),
        (uuid(9), None, None),
        (uuid(12), None, None),
    ]


def test_velocity_window_includes_ties_and_ten_minute_boundary(report):
    timestamps = [
        at(),
        at(minutes=5),
        at(minutes=6),
        at(minutes=10),
        at(minutes=10),
        at(minutes=15, microseconds=1),
    ]
    history = [entry(n, event_ts=ts) for n, ts in enumerate(timestamps)]
    history += [
        entry(0, event_ts=at(minutes=9)),
        entry(9, event_ts=at(minutes=9), account_id="other"),
    ]
    actual = report(
        "account_velocity", "event_id window_events window_amount", history=history
    )
    assert actual == [(uuid(3), 5, 50), (uuid(4), 5, 50)]


def test_duplicates_cluster_transitively_by_sixty_second_gap_or_case_insensitive_id(
    report,
):
    history = [entry(n, event_ts=at(seconds=60 * n)) for n in range(3)]
    history += [entry(3, event_ts=at(seconds=180, microseconds=1)), entry(4, "11")]
    history += [entry(0, "99", event_id=uuid(2).upper(), event_ts=at(days=9))]
    members = sorted([uuid(0), uuid(1), uuid(2), uuid(2).upper()])
    actual = report(
        "duplicate_clusters", "event_id cluster_id cluster_size", history=history
    )
    assert actual == [(member, uuid(0), 4) for member in members]


def test_outliers_strictly_exceed_ten_median_absolute_deviations(report):
    amounts = ["8", "9", "9", "10", "10", "11", "11", "12", "20", "20.01"]
    history = [entry(n, amount) for n, amount in enumerate(amounts)]
    history += [
        entry(20 + n, amount, account_id="nine rows")
        for n, amount in enumerate([*amounts[:8], "999"])
    ]
    history += [
        entry(40 + n, "999" if n == 0 else "5", account_id="no deviation")
        for n in range(10)
    ]
    actual = report(
        "amount_outliers", "event_id median_amount median_deviation", history=history
    )
    assert actual == [(uuid(9), 10, 1)]


def test_amount_limits_trim_outliers_until_convergence(report):
    # A single outlier among n otherwise equal values has a z-score of sqrt(n - 1): exactly 3 for n = 10, above 3 for n = 11.
    history = [
        entry(n, amount, source="api")
        for n, amount in enumerate(["1"] * 9 + ["50", "0"])
    ]
    history += [
        entry(n, amount, source="atm")
        for n, amount in enumerate(["1"] * 10 + ["2", "90000"])
    ]
    actual = report(
        "amount_limits",
        "source entries kept_entries rounds lower_limit upper_limit",
        history=history,
    )
    assert actual == [("api", 10, 10, 0, 1, 50), ("atm", 12, 10, 2, 1, 1)]


STATUS_TRANSITIONS = [
    entry(1, status=status, event_ts=at(hours=hour), entry_id=entry_id)
    for entry_id, status, hour in [
        (0, "PENDING", 0),
        (0, "PENDING", 0),
        (1, "PENDING", 1),
        (2, "POSTED", 2),
        (3, "PENDING", 2),
    ]
]


def test_recurring_status_starts_a_new_validity_period(report):
    columns = "period_number status previous_status valid_from valid_to entries"
    assert report("event_status_history", columns, history=STATUS_TRANSITIONS) == [
        (1, "PENDING", None, at(), at(hours=2), 2),
        (2, "POSTED", "PENDING", at(hours=2), at(hours=2), 1),
        (3, "PENDING", "POSTED", at(hours=2), None, 1),
    ]


def test_backward_status_transition_is_flagged_as_unusual(report):
    actual = report(
        "status_changes",
        "from_status to_status changes max_seconds usual",
        history=STATUS_TRANSITIONS,
    )
    assert actual == [
        ("PENDING", "POSTED", 1, 3600, True),
        ("POSTED", "PENDING", 1, 0, False),
    ]


def test_daily_totals_count_only_the_latest_entry_per_event(report):
    history = [
        entry(1, event_ts=at(days=-1)),
        entry(1),
        entry(2, status="FAILED", source="api"),
        entry(3, "5"),
    ]
    actual = report(
        "daily_totals",
        "event_day grain source events accounts failed_events posted_amount",
        history=history,
    )
    assert actual == [
        (DAY, "day", "ALL", 3, 1, 1, 15),
        *((DAY, "source", "api", 1, 1, 1, 0), (DAY, "source", "atm", 2, 1, 0, 15)),
        (DAY, "type", "ALL", 3, 1, 1, 15),
        *(
            (DAY, "type_source", "api", 1, 1, 1, 0),
            (DAY, "type_source", "atm", 2, 1, 0, 15),
        ),
    ]


def test_running_balance_starts_from_the_opening_balance(report):
    history = [
        entry(1),
        entry(2, "30", event_type="purchase", event_ts=at(days=1)),
        entry(3, status="PENDING"),
    ]
    history += [entry(4, event_type="reversal", account_id="unknown")]
    accounts = [{"account_id": "acct-1", "opening_balance": Decimal(5)}]
    actual = report(
        "account_daily_balances",
        "account_id credits debits closing_balance",
        history=history,
        accounts=accounts,
    )
    assert actual == [
        ("acct-1", 0, 30, -15),
        ("acct-1", 10, 0, 15),
        ("unknown", 10, 0, 10),
    ]


def test_pending_events_are_stale_after_more_than_three_days(report):
    history = [
        entry(n, status="PENDING", event_ts=at(hours=-72, microseconds=-n))
        for n in range(3)
    ]
    history += [entry(1, status="PENDING"), entry(2)]
    actual = report(
        "stale_pending", "event_id pending_since days_pending", history=history
    )
    assert actual == [(uuid(1), at(hours=-72, microseconds=-1), 3)]


def test_drift_needs_four_baseline_weeks_and_bins_include_their_lower_bound(report):
    history = [entry(week, "9.99", loaded_at=at(weeks=week)) for week in range(4)]
    history += [entry(4, "10", loaded_at=at(weeks=9))]
    bin_shares = [(1 / 10, 5 / 13), (2 / 10, 1 / 13), *[(1 / 10, 1 / 13)] * 7]
    expected_psi = sum(
        (current - baseline) * log(current / baseline)
        for current, baseline in bin_shares
    )
    actual = report(
        "amount_drift", "week_start entries baseline_entries drift", history=history
    )
    assert actual == [(at(weeks=9, days=-6).date(), 1, 4, pytest.approx(expected_psi))]


def test_lag_percentiles_use_the_nearest_rank_method(report):
    landed = [
        entry(0, source=" ATM ", event_ts=at(microseconds=-lag), kafka_offset=lag + 9)
        for lag in range(-1, 20)
    ]
    landed += [
        landed[0],
        entry(0, event_ts=None, kafka_offset=90),
        entry(0, source=None, kafka_offset=91),
    ]
    actual = report(
        "ingest_lag",
        "source messages negative_lags p50_us p95_us p99_us max_us",
        landed=landed,
    )
    assert actual == [("atm", 21, 1, 9, 18, 19, 19), ("other", 1, 0, 0, 0, 0, 0)]


def test_offset_gaps_are_detected_within_each_partition(report):
    partition_offsets = [(0, 5), (0, 6), (0, 6), (0, 8), (0, 5_000_000_000), (1, 7)]
    landed = [
        entry(0, kafka_partition=partition, kafka_offset=offset)
        for partition, offset in partition_offsets
    ]
    actual = report(
        "offset_gaps",
        "kafka_partition first_missing last_missing missing_offsets",
        landed=landed,
    )
    assert actual == [(0, 7, 7, 1), (0, 9, 4_999_999_999, 4_999_999_991)]


def test_out_of_order_detection_ignores_ties_and_future_timestamps(report):
    landed = [entry(0, event_ts=at(seconds=second)) for second in (-5, 60, -5, -7, -4)]
    assert report("out_of_order_events", "kafka_offset behind_us", landed=landed) == [
        (3, 2_000_000)
    ]


def test_source_inactivity_is_reported_only_above_one_hour(report):
    timestamps = [
        at(),
        at(hours=1),
        at(hours=2, microseconds=1),
        at(hours=24),
        at(hours=24, microseconds=1),
    ]
    landed = [entry(0, event_ts=ts) for ts in timestamps]
    actual = report("source_silences", "silent_from silent_seconds", landed=landed)
    assert actual == [(timestamps[1], 3600), (timestamps[2], 22 * 3600 - 1)]


def test_spike_requires_twenty_rows_and_reject_rate_over_150_percent_of_baseline(
    report,
):
    counts_by_source = {"api": (20, 3), "atm": (20, 4), "teller": (19, 19)}
    feed = []
    for source, (current_total, current_rejected) in counts_by_source.items():
        for day, total, rejected in (
            (-8, 1, 1),
            (-7, 10, 1),
            (0, current_total, current_rejected),
        ):
            statuses = ["X"] * rejected + ["POSTED"] * (total - rejected)
            feed += [
                event(len(feed) + n, source=source, status=s, received_at=at(days=day))
                for n, s in enumerate(statuses)
            ]
    actual = report(
        "reject_rate_spikes", "received_day source baseline_rate spike", feed=feed
    )
    assert actual[0] == (at(days=-8).date(), "api", None, False)
    assert actual[-3:] == [
        (DAY, "api", 0.1, False),
        (DAY, "atm", 0.1, True),
        (DAY, "teller", 0.1, False),
    ]


MIXED_FEED = [
    event(1, amount="$1,250"),
    event(1, amount="1250.00", batch_id=2),
    event(2, status="postd", source=None),
    event(2, status="POSTED", event_ts="2026-03-01T01:00:00+02:00"),
    event(3, status=" postd ", account_id="acct-2"),
]


def test_outcome_summary_lists_all_nine_outcomes(report):
    actual = report(
        "gate_outcome_summary",
        "outcome row_count row_share accounts total_amount",
        feed=MIXED_FEED,
    )
    assert len(actual) == 9 and [row for row in actual if row[1]] == [
        ("DUPLICATE_EVENT_ID", 2, 0.4, 1, None),
        ("INVALID_STATUS", 1, 0.2, 1, None),
        ("MISSING_REQUIRED_FIELD", 1, 0.2, 1, None),
        ("VALID", 1, 0.2, 1, 1250),
    ]


def test_top_rejected_values_are_limited_to_ten_with_lexicographic_tie_break(report):
    feed = [event(n, status=status) for n, status in enumerate("KJIHGFEDCBAK")]
    actual = report(
        "top_rejected_values", "place reason_detail row_count reason_share", feed=feed
    )
    assert [detail[-1] for _, detail, _, _ in actual] == list("KABCDEFGHI")
    assert actual[0] == (1, "invalid status: K", 2, pytest.approx(2 / 12))


def test_all_rule_violations_are_listed_per_row(report):
    feed = [
        event(amount="100000000.00", account_id=" ", event_id="x"),
        event(amount="099999999.99\n"),
    ]
    actual = report(
        "check_all_rules", "row_id missing_fields invalid_fields passes", feed=feed
    )
    assert actual == [
        (0, ["account_id"], ["event_id", "amount"], False),
        (1, [], [], True),
    ]


def test_rule_overlap_counts_co_occurring_violations(report):
    actual = report(
        "rule_overlap",
        "field_a field_b both_rows only_rows share_of_a",
        feed=MIXED_FEED,
    )
    assert len(actual) == 49 and [row for row in actual if row[2]] == [
        ("source", "source", 1, 0, 1.0),
        ("source", "status", 1, 1, 1.0),
        ("status", "source", 1, 1, 0.5),
        ("status", "status", 2, 1, 1.0),
    ]


def test_field_profile_distinguishes_raw_and_cleaned_values(report):
    columns = "field_name null_rows distinct_raw max_length changed_rows distinct_cleaned top_value top_rows"
    *_, source_profile, status_profile = report(
        "field_profile", columns, feed=MIXED_FEED
    )
    assert source_profile == ("source", 1, 1, 3, 0, 1, "atm", 4)
    assert status_profile == ("status", 0, 3, 7, 2, 2, "POSTED", 3)


def test_duplicates_conflict_only_if_they_differ_after_cleaning(report):
    actual = report(
        "duplicate_conflicts",
        "event_id copies batches versions differing_fields",
        feed=MIXED_FEED,
    )
    assert actual == [
        (uuid(1), 2, 2, 1, []),
        (uuid(2), 2, 1, 2, ["event_ts", "source", "status"]),
    ]


def test_invalid_first_occurrence_shadows_a_valid_duplicate(report):
    actual = report(
        "shadowed_events",
        "event_id blocking_row_id blocking_reason rescue_row_id",
        feed=MIXED_FEED,
    )
    assert actual == [(uuid(2), 2, "MISSING_REQUIRED_FIELD", 3)]


def test_lexicographic_and_chronological_order_can_rank_duplicates_differently(report):
    actual = report(
        "rank_duplicates",
        "row_id copy_number first_row_id earliest_row_id",
        feed=MIXED_FEED,
    )
    assert actual == [(0, 1, 0, 0), (1, 2, 0, 0), (2, 1, 2, 3), (3, 2, 2, 3)]


def test_rule_change_impact_reports_newly_valid_and_newly_rejected_rows(report):
    feed = [
        event(1, status="CANCELLED"),
        event(2),
        event(event_id=uuid(2).upper()),
        event(3, amount="9999999999.99"),
    ]
    assert report(
        "rule_change_impact", "old_outcome new_outcome example_row_id", feed=feed
    ) == [
        ("INVALID_AMOUNT", "VALID", 3),
        ("INVALID_STATUS", "VALID", 0),
        ("VALID", "DUPLICATE_EVENT_ID", 2),
        ("VALID", "VALID", 1),
    ]


def test_resent_batches_are_detected_by_multiset_equality(report):
    batches = {1: [1, 1, 2], 2: [2, 1, 1], 3: [1, 2, 2]}
    feed = [
        event(number, batch_id=batch_id)
        for batch_id, numbers in batches.items()
        for number in numbers
    ]
    feed += [event(batch_id=4, source=None), event(batch_id=5, source="")]
    actual = report("resent_batches", "batch_id original_batch_id resent", feed=feed)
    assert actual == [
        (1, 1, False),
        (2, 1, True),
        (3, 3, False),
        (4, 4, False),
        (5, 5, False),
    ]


def test_suggestions_are_within_edit_distance_two(report):
    feed = [event(status=status) for status in ("psoted", "psoted", "POS", "")] + [
        event(source="apm")
    ]
    actual = report(
        "suggest_vocabulary_fixes", "bad_value row_count suggestion distance", feed=feed
    )
    assert actual == [
        ("POS", 1, None, None),
        ("PSOTED", 2, "POSTED", 2),
        ("apm", 1, "api", 1),
    ]


def test_account_reference_is_valid_from_opening_to_closing_inclusive(report):
    active_periods = {
        "exact": (START, START),
        "late": (at(microseconds=1), None),
        "over": (None, at(microseconds=-1)),
    }
    accounts = [
        {"account_id": account_id, "opened_at": start, "closed_at": end}
        for account_id, (start, end) in active_periods.items()
    ]
    feed = [
        event(n, account_id=account_id)
        for n, account_id in enumerate([*active_periods, "EXACT"])
    ]
    actual = report(
        "account_reference_check", "row_id problem", feed=feed, accounts=accounts
    )
    assert actual == [
        (1, "before_opening"),
        (2, "after_closing"),
        (3, "unknown_account"),
    ]


def test_known_ids_are_compared_with_the_latest_history_entry(report):
    history = [entry(n, status="PENDING") for n in range(1, 5)] + [
        entry(4, event_ts=at(hours=1))
    ]
    feed = [
        event(1, status="PENDING"),
        event(2),
        event(3, amount="11"),
        event(4),
        event(5),
    ]
    actual = report("explain_known_ids", "row_id relation", feed=feed, history=history)
    assert actual == [
        (0, "repeat"),
        (1, "new_status"),
        (2, "other_amount"),
        (3, "stale"),
    ]


def test_feed_stream_reconciliation_ignores_timestamps(report):
    feed = [event(1), event(2), event(3), event(4, source="fax")]
    payloads = [
        event(1, amount="010", event_ts="2020"),
        event(2, status="FAILED", amount="9"),
        event(4),
    ]
    messages = [message(n, payload) for n, payload in enumerate(payloads)]
    assert report(
        "reconcile_feed_stream",
        "event_id match_state differing_fields",
        feed=feed,
        messages=messages,
    ) == [
        (uuid(1), "equal", []),
        (uuid(2), "different", ["amount", "status"]),
        (uuid(3), "feed_only", []),
        (uuid(4), "stream_only", []),
    ]


INVALID_AMOUNT_MESSAGES = [
    message(n, event(n, amount=amount))
    for n, amount in enumerate(["Not a number", "1.005", "$5", "-5.00"])
]


def test_typed_decoding_masks_invalid_amounts(report):
    actual = report(
        "decode_loss_audit",
        "typed_outcome text_outcome messages nulled_amounts",
        messages=INVALID_AMOUNT_MESSAGES,
    )
    assert actual == [
        ("INVALID_AMOUNT", "INVALID_AMOUNT", 1, 0),
        ("MISSING_REQUIRED_FIELD", "INVALID_AMOUNT", 1, 1),
        ("MISSING_REQUIRED_FIELD", "VALID", 1, 1),
        ("VALID", "INVALID_AMOUNT", 1, 0),
    ]


def test_contract_and_gate_accept_different_amounts(report):
    columns = "field_name both_accept contract_only gate_only both_refuse"
    actual = report(
        "contract_gate_disagreement",
        columns,
        messages=[*INVALID_AMOUNT_MESSAGES, message(9, "no object")],
    )
    assert len(actual) == len(model.EVENT_FIELDS)
    assert actual[:2] == [("account_id", 4, 0, 0, 0), ("amount", 0, 1, 1, 2)]


def test_schema_drift_groups_keys_by_version_and_type(report):
    payloads = [
        {"schema_version": "2", "amount": 1},
        {"amount": None, "Extra": {"nested": 1}},
        {"amount": None},
        {},
    ]
    messages = [message(n, payload) for n, payload in enumerate(payloads)]
    assert report(
        "schema_drift",
        "declared_version key_name json_type messages last_seen known",
        messages=messages,
    ) == [
        ("(none)", "Extra", "object", 1, at(seconds=1), False),
        ("(none)", "amount", "null", 2, at(seconds=2), True),
        ("2", "amount", "number", 1, at(), True),
        ("2", "schema_version", "string", 1, at(), True),
    ]


ROUTING_MESSAGES = [
    message(n, event(account_id=account_id), msg_key=key, msg_partition=partition)
    for n, (key, account_id, partition) in enumerate(
        [
            (b"b", "b", 0),
            (b"a", " a ", 0),
            (b"a", "a", 1),
            (None, "a", 2),
            (b"c", "a", 0),
            (None, "", 2),
        ]
    )
]


def test_partition_skew_reports_load_and_breaks_top_key_ties_lexicographically(report):
    actual = report(
        "partition_skew",
        "msg_partition load_ratio null_keys distinct_keys top_key top_key_messages",
        messages=ROUTING_MESSAGES,
    )
    assert actual == [
        (0, 1.5, 0, 3, "a", 1),
        (1, 0.5, 0, 1, "a", 1),
        (2, 1.0, 2, 0, None, 0),
    ]


def test_home_partition_is_most_frequent_per_key_with_lowest_id_tie_break(report):
    actual = report(
        "key_routing_audit",
        "msg_offset problem home_partition",
        messages=ROUTING_MESSAGES,
    )
    assert actual == [
        (2, "stray_partition", 0),
        (3, "no_key", None),
        (4, "wrong_key", 0),
    ]


def test_retries_are_attributed_to_the_original_send_date(report):
    messages = [
        message(0, "a"),
        message(90_000, "a"),
        message(2, "a"),
        message(3, "a", msg_key=b"other"),
        message(4, ""),
    ]
    actual = report(
        "producer_retries",
        "sent_day originals retried retries longest_seconds",
        messages=messages,
    )
    assert actual == [(DAY, 2, 1, 2, 90_000)]
