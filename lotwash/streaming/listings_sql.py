"""DuckDB reference queries for the listing streams' output after processing the entire feed."""

from lotwash.plans.editions_sql import STATE_COLUMNS, WITH_EVENTS

STREAM_CLEAN_LISTINGS = f"""{WITH_EVENTS}
SELECT event_id, listing_id, event_time, {STATE_COLUMNS} FROM clean_events WHERE withdrawn IS NOT TRUE"""

STREAM_UPSERT_LISTINGS = f"""{WITH_EVENTS}
SELECT listing_id, event_id, event_time, {STATE_COLUMNS} FROM deciding WHERE withdrawn IS NOT TRUE"""
