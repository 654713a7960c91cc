"""Every job by name, for the command line runner."""

from __future__ import annotations

from eddy.plans import counters, events, orders, readings, reports, streams, words

JOBS = {
    "order_enrichment_job": orders.order_enrichment_job,
    "order_results_to_db_job": orders.order_results_to_db_job,
    "order_topics_job": orders.order_topics_job,
    "parse_order_items": orders.parse_order_items,
    "parse_order_details": orders.parse_order_details,
    "enrich_orders": orders.enrich_orders,
    "unmatched_orders": orders.unmatched_orders,
    "duplicate_order_keys": orders.duplicate_order_keys,
    "order_revenue_by_address": orders.order_revenue_by_address,
    "order_revenue_hourly": orders.order_revenue_hourly,
    "order_pair_wait_profile": orders.order_pair_wait_profile,
    "order_detail_history": orders.order_detail_history,
    "unpaired_order_messages": orders.unpaired_order_messages,
    "order_pair_latency_by_address": orders.order_pair_latency_by_address,
    "order_result_upsert": orders.order_result_upsert,
    "approx_price_quantiles_by_address": orders.approx_price_quantiles_by_address,
    "parse_timed_events": events.parse_timed_events,
    "watermark_trace": events.watermark_trace,
    "split_late": events.split_late,
    "drop_late": events.drop_late,
    "clock_watermark": events.clock_watermark,
    "event_window_listing_job": events.event_window_listing_job,
    "event_window_late_output_job": events.event_window_late_output_job,
    "watermark_delay_choice": events.watermark_delay_choice,
    "rejected_event_replay_job": events.rejected_event_replay_job,
    "event_tumbling_counts": events.event_tumbling_counts,
    "event_window_counts_to_table": events.event_window_counts_to_table,
    "delayed_event_sliding_job": events.delayed_event_sliding_job,
    "late_rows_per_key_hour": events.late_rows_per_key_hour,
    "late_window_correction": events.late_window_correction,
    "event_delay_profile": events.event_delay_profile,
    "approx_delay_quantiles": events.approx_delay_quantiles,
    "approx_distinct_keys_per_hour": events.approx_distinct_keys_per_hour,
    "top_event_keys": events.top_event_keys,
    "event_sessions_per_key": events.event_sessions_per_key,
    "event_rate_anomaly": events.event_rate_anomaly,
    "tokenize_lines": words.tokenize_lines,
    "word_totals": words.word_counts,
    "word_running_counts": words.word_running_counts,
    "word_tumbling_total_job": words.word_tumbling_total_job,
    "word_sliding_count_job": words.word_sliding_count_job,
    "word_sliding_fan_out_job": words.word_sliding_fan_out_job,
    "word_sliding_report_job": words.word_sliding_report_job,
    "word_session_count_job": words.word_session_count_job,
    "word_count_window_sum_job": words.word_count_window_sum_job,
    "word_count_window_slide_job": words.word_count_window_slide_job,
    "distinct_words_per_hour": words.distinct_words_per_hour,
    "approx_distinct_words_per_hour": words.approx_distinct_words_per_hour,
    "top_words_per_hour": words.top_words_per_hour,
    "approx_heavy_words": words.approx_heavy_words,
    "keyed_running_sum": readings.keyed_running_sum,
    "fruit_running_sum_job": readings.fruit_running_sum_job,
    "keyed_average_of_three_job": readings.keyed_average_of_three_job,
    "keyed_concat_of_three_job": readings.keyed_concat_of_three_job,
    "keyed_sum_of_three": readings.keyed_sum_of_three,
    "keyed_sliding_sum_of_three": readings.keyed_sliding_sum_of_three,
    "readings_window_stats": readings.readings_window_stats,
    "counter_even_filter_job": counters.counter_even_filter_job,
    "counter_union_job": counters.counter_union_job,
    "counter_co_map_job": counters.counter_co_map_job,
    "map_to_text": counters.map_to_text,
    "counter_sequence_check": counters.counter_sequence_check,
    "redelivery_report": reports.redelivery_report,
    "bad_line_quarantine": reports.bad_line_quarantine,
    "stream_dedupe_messages": streams.stream_dedupe_messages,
    "stream_keyed_running_sum": streams.stream_keyed_running_sum,
    "stream_keyed_average_of_three": streams.stream_keyed_average_of_three,
    "stream_order_pairing": streams.stream_order_pairing,
    "stream_order_join": streams.stream_order_join,
    "stream_order_result_upsert": streams.stream_order_result_upsert,
    "stream_split_late": streams.stream_split_late,
    "stream_watermark_trace": streams.stream_watermark_trace,
    "stream_event_sessions": streams.stream_event_sessions,
    "stream_event_window_listing": streams.stream_event_window_listing,
    "stream_readings_window_stats": streams.stream_readings_window_stats,
    "stream_keyed_concat_of_three": streams.stream_keyed_concat_of_three,
    "stream_keyed_sliding_sum_of_three": streams.stream_keyed_sliding_sum_of_three,
    "stream_word_count_windows": streams.stream_word_count_windows,
    "stream_word_count_slides": streams.stream_word_count_slides,
    "stream_overdue_orders": streams.stream_overdue_orders,
    "stream_bad_line_quarantine": streams.stream_bad_line_quarantine,
    "stream_delayed_event_sliding": streams.stream_delayed_event_sliding,
    "stream_word_tumbling_totals": streams.stream_word_tumbling_totals,
    "stream_word_sliding_counts": streams.stream_word_sliding_counts,
    "stream_word_session_counts": streams.stream_word_session_counts,
    "resumable_word_count_job": streams.resumable_word_count_job,
}
