"""Every named job and, where one exists, the DuckDB SQL stating its result.

``JOBS`` maps a job name to its function of ``(spark, base_dir)``; the command
line runner and the tests use it.  ``REFERENCE_SQL`` holds the constants ``<JOB>_SQL`` that stand
beside the jobs: SQL over views named after the tables, used by the tests to check a job's rows.
"""

from __future__ import annotations

from eventflow.plans import (
    events,
    extensions,
    journeys,
    layout,
    live,
    reports,
    streams,
    tables,
    timed,
    traffic,
    words,
)

_NAMES = {
    events: """
        order_timeout failed_login_detection login_success_window login_sql_window account_takeover
    """,
    extensions: """
        inline_table scalar_functions custom_aggregate custom_source map_with_resource window_apply
        keyed_process table_function
    """,
    journeys: """
        cloned_plates monitor_pair_travel_time speeding_bursts order_payment_latency convoy_pairs
        checkpoint_outages
    """,
    layout: """
        partition_by_key partition_random partition_balanced partition_custom split_shards replicate_shards
        write_text_tuples
    """,
    live: """
        live_running_speeds live_traffic_archive vehicle_last_seen order_status_counts
        live_speeding_notices live_login_sessions live_reading_blocks
    """,
    reports: """
        congestion_ranking camera_quality_report city_day_revisions account_lockouts checkpoint_speed_records
    """,
    streams: """
        folder_watch_word_count resumable_word_count word_count_upsert_table word_count_hash_store
        word_count_key_store word_count_topic_records word_count_bucketed_files
    """,
    tables: """
        score_csv_table score_sql_select score_stream_table side_output_parity suffix_and_exclude
    """,
    timed: """
        parse_timed_lines dead_letter_timed_lines event_time_word_window bounded_watermark_word_window
        punctuated_watermark_word_window allowed_lateness_firings late_row_side_output
        processing_time_word_window session_all_lines
    """,
    traffic: """
        city_speeding_counts static_city_lookup refreshing_city_lookup broadcast_city_lookup
        monitor_flow_window late_pass_routing traffic_topic_parse traffic_feed_etl car_trajectory
        car_trajectory_updates car_trips speed_alert speed_jump running_max_speed running_speed_total
        window_speed_extremes window_speed_sorted iterate_until_even checkpoint_transitions
        monitor_top_speeds repeat_speeders
    """,
    words: """
        tokenize_lines batch_word_count running_word_count word_count_changelog count_window_tumble
        count_window_slide count_window_all union_word_pairs connect_word_counts
    """,
}

JOBS = {name: getattr(module, name) for module, names in _NAMES.items() for name in names.split()}
REFERENCE_SQL = {name: getattr(module, f"{name.upper()}_SQL") for module, names in _NAMES.items()
                 for name in names.split() if hasattr(module, f"{name.upper()}_SQL")}
