"""DuckDB reference queries for the monitoring streams' output after processing the entire feed."""

from lotwash.plans.common_sql import unpivot_sql
from lotwash.plans.editions_sql import EVENT_NUMERIC_COLUMNS, WITH_EVENTS

_WITH_OFFERS = (
    f"{WITH_EVENTS},\noffers AS (FROM clean_events WHERE withdrawn IS NOT TRUE)"
)

STREAM_MODEL_COUNTS = f"""{_WITH_OFFERS}
SELECT raw_model AS model, count(*) AS n_events FROM offers
WHERE raw_model IS NOT NULL GROUP BY raw_model"""

STREAM_DAILY_QUALITY = f"""{_WITH_OFFERS}
SELECT event_time::DATE AS event_day, count(*) AS n_events,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (brand_filled) AS n_brand_filled,
       count(*) - count(brand) AS n_brand_missing, count(*) - count(model) AS n_model_missing,
       count(*) - count(reg_year) AS n_year_missing,
       count(*) FILTER (reg_year > 2020) AS n_future_year
FROM offers WHERE event_time IS NOT NULL GROUP BY 1"""

STREAM_UNKNOWN_SPELLINGS = f"""{_WITH_OFFERS}
SELECT rewritten_key AS lookup_key, count(*) AS n_events, min(received_at) AS first_seen,
       max(received_at) AS last_seen,
       first(raw_model ORDER BY received_at, event_id) AS first_spelling
FROM offers WHERE rewritten_key IS NOT NULL AND rewritten_key NOT IN (SELECT key FROM models)
GROUP BY 1"""

STREAM_NUMERIC_PROFILE = f"""{_WITH_OFFERS}
SELECT brand, column_name, count(x) AS n_present, count(*) - count(x) AS n_missing, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value
FROM {unpivot_sql('offers', EVENT_NUMERIC_COLUMNS, keep='brand,')} GROUP BY ALL"""
