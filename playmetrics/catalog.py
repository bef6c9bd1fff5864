"""Every batch job by name, for the command line."""

from __future__ import annotations

from playmetrics.plans import approx, count_topics, countries, customers, history, ingest, listening, operations, publish, songs, tokens, windows
from playmetrics.streaming import totals

JOBS = {
    # ingest and publish
    "json_play_ingest": ingest.json_play_ingest,
    "avro_play_ingest": ingest.avro_play_ingest,
    "avro_customer_ingest": ingest.avro_customer_ingest,
    "avro_token_ingest": ingest.avro_token_ingest,
    "topic_scan_from_offsets": ingest.topic_scan_from_offsets,
    "json_play_publish": publish.json_play_publish,
    "avro_play_publish": publish.avro_play_publish,
    "avro_customer_publish": publish.avro_customer_publish,
    "avro_to_json_plays": publish.avro_to_json_plays,
    "count_publish_binary": publish.count_publish_binary,
    "count_publish_text": publish.count_publish_text,
    # windows
    "title_window_counts": windows.title_window_counts,
    "late_plays": windows.late_plays,
    "title_window_changelog": windows.title_window_changelog,
    "title_window_counts_all": windows.title_window_counts_all,
    "title_window_counts_stream": windows.title_window_counts_stream,
    "title_window_counts_no_retries": windows.title_window_counts_no_retries,
    "artist_window_counts": windows.artist_window_counts,
    "title_minute_counts_closed": windows.title_minute_counts_closed,
    "title_minute_counts_processing_time": windows.title_minute_counts_processing_time,
    "top_titles_per_window": windows.top_titles_per_window,
    "late_play_share_per_hour": windows.late_play_share_per_hour,
    # listeners
    "listening_sessions": listening.listening_sessions,
    "trending_titles": listening.trending_titles,
    "listener_retention": listening.listener_retention,
    # plays
    "song_catalog": songs.song_catalog,
    "title_totals_resized": totals.title_totals_resized,
    "play_history": history.play_history,
    "unknown_play_corrections": countries.unknown_play_corrections,
    # countries
    "country_counts_corrected": countries.country_counts_corrected,
    "country_counts_snapshot": countries.country_counts_snapshot,
    "country_counts_snapshot_json": countries.country_counts_snapshot_json,
    "country_title_counts_snapshot": countries.country_title_counts_snapshot,
    "daily_country_counts": countries.daily_country_counts,
    "top_titles_per_country": countries.top_titles_per_country,
    "unmatched_customer_ids": countries.unmatched_customer_ids,
    "enrich_static": countries.enrich_static_plays,
    "enrich_temporal_left": countries.enrich_temporal_left,
    "enrich_temporal_inner": countries.enrich_temporal_inner,
    "country_counts_latest_customer": countries.country_counts_latest_customer,
    "country_counts_known_customers": countries.country_counts_known_customers,
    "country_title_counts_latest_customer": countries.country_title_counts_latest_customer,
    "title_window_counts_by_country": countries.title_window_counts_by_country,
    "country_counts_changelog": countries.country_counts_changelog,
    "country_counts_reconcile": countries.country_counts_reconcile,
    "enrichment_match_rates": countries.enrichment_match_rates,
    # customers
    "latest_customer": customers.latest_customer,
    "customers_per_country": customers.customers_per_country,
    "snapshot_from_updates": customers.snapshot_from_updates,
    "customer_snapshot_merge": customers.customer_snapshot_merge,
    "snapshot_drift": customers.snapshot_drift,
    "snapshot_duplicate_ids": customers.snapshot_duplicate_ids,
    "customer_snapshot_scan": customers.customer_snapshot_scan,
    "customer_country_history": customers.customer_country_history,
    # tokens
    "token_counts": tokens.token_counts,
    "token_counts_changelog": tokens.token_counts_changelog,
    # count topics
    "count_topic_readback": count_topics.count_topic_readback,
    "window_key_parse": count_topics.window_key_parse,
    "latest_count_per_key": count_topics.latest_count_per_key,
    # operations
    "lateness_profile": operations.lateness_profile,
    "partition_offset_ranges": operations.partition_offset_ranges,
    "topic_throughput_per_hour": operations.topic_throughput_per_hour,
    "retry_duplicate_plays": operations.retry_duplicate_plays,
    "customer_play_counts": operations.customer_play_counts,
    "json_field_profile": operations.json_field_profile,
    "message_rejects": operations.message_rejects,
    "avro_writer_schemas": operations.avro_writer_schemas,
    # approximate
    "approx_distinct_listeners_per_title": approx.approx_distinct_listeners_per_title,
    "approx_title_counts_per_window": approx.approx_title_counts_per_window,
    "approx_top_titles": approx.approx_top_titles,
}
