"""Each query against its expected-result SQL, on the smallest tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from compare import duck, rows_of, same_rows, tables_dir
from voltaic.plans import (graphs, graphs_sql, ml, streams, streams_sql, tables, tables_sql, telemetry,
                           telemetry_sql)

TABLES = ["signal_readings", "vehicle_samples", "members", "follow_edges", "rating_lines",
          "stream_messages", "person_docs", "fault_itemsets", "embeddings", "documents"]

PAIRS = [
    (telemetry.clean_signals, telemetry_sql.CLEAN_SIGNALS_SQL),
    (telemetry.widen_signals, telemetry_sql.WIDEN_SIGNALS_SQL),
    (telemetry.charge_status, telemetry_sql.CHARGE_STATUS_SQL),
    (telemetry.unknown_ratio, telemetry_sql.UNKNOWN_RATIO_SQL),
    (telemetry.charge_sessions, telemetry_sql.CHARGE_SESSIONS_SQL),
    (telemetry.charge_sessions_adjacent, telemetry_sql.CHARGE_SESSIONS_ADJACENT_SQL),
    (telemetry.stop_flags, telemetry_sql.STOP_FLAGS_SQL),
    (telemetry.drive_status, telemetry_sql.DRIVE_STATUS_SQL),
    (telemetry.trips, telemetry_sql.TRIPS_SQL),
    (telemetry.power_mode, telemetry_sql.POWER_MODE_SQL),
    (telemetry.regen_markers, telemetry_sql.REGEN_MARKERS_SQL),
    (telemetry.regen_episodes, telemetry_sql.REGEN_EPISODES_SQL),
    (telemetry.recovery_ratio, telemetry_sql.RECOVERY_RATIO_SQL),
    (telemetry.recovery_ratio_by_date, telemetry_sql.RECOVERY_RATIO_BY_DATE_SQL),
    (telemetry.signals_to_charge_sessions, telemetry_sql.SIGNALS_TO_CHARGE_SESSIONS_SQL),
    (telemetry.signals_to_recovery, telemetry_sql.SIGNALS_TO_RECOVERY_SQL),
    (telemetry.signal_pivot_sums, telemetry_sql.SIGNAL_PIVOT_SUMS_SQL),
    (telemetry.union_wide_feeds, telemetry_sql.UNION_WIDE_FEEDS_SQL),
    (telemetry.sample_totals, telemetry_sql.SAMPLE_TOTALS_SQL),
    (telemetry.vehicle_day_summary, telemetry_sql.VEHICLE_DAY_SUMMARY_SQL),
    (telemetry.signal_quality, telemetry_sql.SIGNAL_QUALITY_SQL),
    (telemetry.vehicle_timeline, telemetry_sql.VEHICLE_TIMELINE_SQL),
    (telemetry.monthly_distance_csv, telemetry_sql.MONTHLY_DISTANCE_SQL),
    (telemetry.trip_energy, telemetry_sql.TRIP_ENERGY_SQL),
    (telemetry.battery_capacity, telemetry_sql.BATTERY_CAPACITY_SQL),
    (streams.low_charge_alerts, telemetry_sql.LOW_CHARGE_ALERTS_SQL),
    (streams.trending_words, streams_sql.TRENDING_WORDS_SQL),
    (graphs.role_follows, graphs_sql.ROLE_FOLLOWS_SQL),
    (streams.latest_signal_values, telemetry_sql.LATEST_SIGNAL_VALUES_SQL),
    (graphs.follow_suggestions, graphs_sql.FOLLOW_SUGGESTIONS_SQL),
    (ml.term_counts_libsvm, tables_sql.TERM_COUNTS_SQL),
    (tables.describe_columns, tables_sql.DESCRIBE_COLUMNS_SQL),
    (tables.sql_on_parquet_path, tables_sql.SQL_ON_PARQUET_PATH_SQL),
    (tables.partitioned_signals_roundtrip, tables_sql.PARTITIONED_SIGNALS_ROUNDTRIP_SQL),
    (tables.merged_schema_scan, tables_sql.MERGED_SCHEMA_SCAN_SQL),
    (tables.people_parse, tables_sql.PEOPLE_PARSE_SQL),
    (tables.json_to_parquet, tables_sql.JSON_TO_PARQUET_SQL),
    (tables.adults_over_21, tables_sql.ADULTS_OVER_21_SQL),
    (tables.teenagers, tables_sql.TEENAGERS_SQL),
    (tables.age_group_counts, tables_sql.AGE_GROUP_COUNTS_SQL),
    (tables.city_counts, tables_sql.CITY_COUNTS_SQL),
    (tables.mean_salary, tables_sql.MEAN_SALARY_SQL),
    (tables.mean_salary_by_state, tables_sql.MEAN_SALARY_BY_STATE_SQL),
    (tables.ratings_parse, tables_sql.RATINGS_PARSE_SQL),
    (tables.profile_soc, tables_sql.PROFILE_SOC_SQL),
    (tables.fault_association_rules, tables_sql.FAULT_ASSOCIATION_RULES_SQL),
    (tables.batch_word_count, tables_sql.BATCH_WORD_COUNT_SQL),
    (graphs.pagerank_tolerance, graphs_sql.PAGERANK_TOLERANCE_SQL),
    (graphs.pagerank_static, graphs_sql.PAGERANK_STATIC_SQL),
    (graphs.pagerank_usernames, graphs_sql.PAGERANK_USERNAMES_SQL),
    (graphs.top_ranked_members, graphs_sql.TOP_RANKED_MEMBERS_SQL),
    (graphs.connected_components, graphs_sql.CONNECTED_COMPONENTS_SQL),
    (graphs.component_usernames, graphs_sql.COMPONENT_USERNAMES_SQL),
    (graphs.shortest_paths, graphs_sql.SHORTEST_PATHS_SQL),
    (graphs.triangle_counts, graphs_sql.TRIANGLE_COUNTS_SQL),
    (graphs.triangle_usernames, graphs_sql.TRIANGLE_USERNAMES_SQL),
    (graphs.graph_with_defaults, graphs_sql.GRAPH_WITH_DEFAULTS_SQL),
    (graphs.graph_filter_counts, graphs_sql.GRAPH_FILTER_COUNTS_SQL),
    (graphs.edge_triplets, graphs_sql.EDGE_TRIPLETS_SQL),
    (graphs.member_degrees, graphs_sql.MEMBER_DEGREES_SQL),
    (graphs.max_degree, graphs_sql.MAX_DEGREE_SQL),
    (graphs.degree_histogram, graphs_sql.DEGREE_HISTOGRAM_SQL),
    (graphs.older_followers, graphs_sql.OLDER_FOLLOWERS_SQL),
    (graphs.members_with_degree, graphs_sql.MEMBERS_WITH_DEGREE_SQL),
    (streams.file_word_count, streams_sql.FILE_WORD_COUNT_SQL),
    (streams.socket_word_count, streams_sql.SOCKET_WORD_COUNT_SQL),
    (streams.sliding_word_count, streams_sql.SLIDING_WORD_COUNT_SQL),
    (streams.signal_bucket_count, streams_sql.SIGNAL_BUCKET_COUNT_SQL),
    (streams.stream_ingest_signals, streams_sql.STREAM_INGEST_SIGNALS_SQL),
    (streams.relay_digit_messages, streams_sql.RELAY_DIGIT_MESSAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_expected_result_sql(spark, scale, query, sql):
    folder = tables_dir(scale)
    ok, message = same_rows(rows_of(query(spark, folder)), duck(folder, sql, TABLES))
    assert ok, message
