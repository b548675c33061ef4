"""DuckDB SQL reference queries for the exact distribution jobs."""

from lotwash.plans.common_sql import (
    FENCES,
    NUMERIC_COLUMNS,
    QUARTILES,
    STATISTICS,
    WITH_CLEAN,
    unpivot_sql,
    union,
)

_YEAR_VALUES = unpivot_sql("train_listings", ["reg_year"])
_NUMERIC_VALUES = unpivot_sql("train_listings", NUMERIC_COLUMNS)


def _histogram_sql(source: str, group: str) -> str:
    """Build a subquery for a 30-bin histogram of column ``x`` per non-null ``group``."""
    return f"""(
    WITH finite AS (FROM {source} WHERE isfinite(x) AND {group} IS NOT NULL),
    spans AS (
        SELECT {group}, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
               max(x) + if(min(x) = max(x), 0.5, 0) AS hi, unnest(range(30))::INTEGER AS bin_no
        FROM finite GROUP BY {group}),
    bins AS (
        SELECT {group}, bin_no, bin_no * ((hi - lo) / 30) + lo AS bin_lo,
               if(bin_no = 29, hi, (bin_no + 1) * ((hi - lo) / 30) + lo) AS bin_hi
        FROM spans)
    SELECT bins.*, count(x) AS n_rows
    FROM bins LEFT JOIN finite
      ON finite.{group} = bins.{group} AND x >= bin_lo AND x < if(bin_no = 29, 'inf', bin_hi)
    GROUP BY ALL)"""


def _density_sql(source: str, group: str) -> str:
    """Build a subquery for a 200-point Gaussian kernel density of column ``x`` per ``group``."""
    return f"""(
    WITH finite AS (FROM {source} WHERE isfinite(x)),
    grid AS (
        SELECT {group}, count(*) AS n, min(x) AS lo, max(x) AS hi,
               stddev_samp(x) * pow(count(*), -0.2) AS h, unnest(range(200))::INTEGER AS point_no
        FROM finite GROUP BY {group} HAVING min(x) < max(x)),
    curve AS (
        SELECT grid.*, lo + point_no * (hi - lo) / 199 AS grid_value,
               sum(exp(-pow((lo + point_no * (hi - lo) / 199 - x) / h, 2) / 2)
                   / (n * h * sqrt(2 * pi()))) AS height
        FROM grid JOIN finite ON finite.{group} IS NOT DISTINCT FROM grid.{group}
        GROUP BY ALL)
    SELECT {group}, point_no, grid_value, if(height < 1e-12, 0, height) AS density,
           density * n * (hi - lo) / 30 AS scaled_count
    FROM curve)"""


def _box_stats_sql(source: str, group_by: str) -> str:
    """Build a subquery for the quartiles and IQR fences of column ``x`` per group."""
    return f"""(
    SELECT {group_by}, {QUARTILES}, {FENCES} FROM {source} WHERE isfinite(x) GROUP BY {group_by})"""


YEAR_HISTOGRAM = (
    f"SELECT * EXCLUDE (column_name) FROM {_histogram_sql(_YEAR_VALUES, 'column_name')}"
)

YEAR_DENSITY = (
    f"SELECT * EXCLUDE (column_name) FROM {_density_sql(_YEAR_VALUES, 'column_name')}"
)

HISTOGRAM = f"SELECT * FROM {_histogram_sql(_NUMERIC_VALUES, 'column_name')}"

KERNEL_DENSITY = f"""{WITH_CLEAN}
FROM {_density_sql('(SELECT brand, reg_year AS x FROM train)', 'brand')}"""

BRAND_PRICE_HISTOGRAMS = f"""{WITH_CLEAN}
FROM {_histogram_sql('(SELECT brand, price AS x FROM train)', 'brand')}"""

BOX_SUMMARY = f"""
SELECT column_name, q1, q2, q3,
       least(q1, min(x) FILTER (x >= fence_lo)) AS whisker_lo,
       greatest(q3, max(x) FILTER (x <= fence_hi)) AS whisker_hi,
       count(*) FILTER (x < fence_lo OR x > fence_hi) AS n_outliers
FROM {_NUMERIC_VALUES} JOIN {_box_stats_sql(_NUMERIC_VALUES, 'column_name')} USING (column_name)
WHERE isfinite(x) GROUP BY column_name, q1, q2, q3"""

_ALL_NUMERIC_VALUES = union(
    f"""SELECT ['{table}', column_name] AS id, written::DOUBLE AS x
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
             UNPIVOT (written FOR column_name IN (COLUMNS(*)))
        JOIN (DESCRIBE {table}) USING (column_name)
        WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')"""
    for table in ("train_listings", "lineitem", "orders", "events")
)

INSPECT_ANY_TABLE = f"""
WITH numbers AS MATERIALIZED ({_ALL_NUMERIC_VALUES}),
summaries AS (
    SELECT id, count(*) AS n_values, avg(x) AS mean, stddev_samp(x - q2) AS std,
           min(x) AS min_value, q1, q2, q3, max(x) AS max_value,
           least(q1, min(x) FILTER (x >= fence_lo)) AS whisker_lo,
           greatest(q3, max(x) FILTER (x <= fence_hi)) AS whisker_hi,
           count(*) FILTER (x < fence_lo OR x > fence_hi) AS n_outliers
    FROM numbers JOIN {_box_stats_sql('numbers', 'id')} USING (id)
    WHERE isfinite(x) GROUP BY id, q1, q2, q3)
SELECT id[1] AS table_name, id[2] AS column_name, * EXCLUDE (id)
FROM {_histogram_sql('numbers', 'id')} JOIN summaries USING (id)"""

IQR_OUTLIERS = f"""
SELECT listing_id, reg_year, if(reg_year < fence_lo, 'low', 'high') AS side
FROM train_listings JOIN {_box_stats_sql(_YEAR_VALUES, 'column_name')}
  ON reg_year NOT BETWEEN fence_lo AND fence_hi
WHERE isfinite(reg_year)"""

INSPECT_YEAR = f"""
WITH years AS (
    SELECT if(isfinite(reg_year), reg_year, NULL) AS reg_year, count(*) AS n_rows,
           count(*) FILTER (mileage < 1000 AND previous_owners = 0) AS n_nearly_new
    FROM train_listings GROUP BY 1),
year_bins AS ({YEAR_HISTOGRAM}),
outliers AS ({IQR_OUTLIERS})
SELECT *, (SELECT max(bin_no) FROM year_bins WHERE bin_lo <= reg_year) AS bin_no,
       coalesce(reg_year IN (SELECT reg_year FROM outliers), false) AS is_outlier,
       coalesce(reg_year > 2020, false) AS is_future
FROM years"""

TRIM_OUTLIERS_UNTIL_STABLE = f"""
WITH RECURSIVE passes AS (
    SELECT column_name, 0 AS n_rounds, count(*) AS n_all, list(x) AS kept
    FROM {unpivot_sql('train_listings', ['reg_year', 'mileage', 'price'])}
    WHERE isfinite(x) GROUP BY column_name
    UNION ALL
    SELECT column_name, n_rounds + 1, n_all,
           list_filter(kept, lambda x: x BETWEEN fence_lo AND fence_hi)
    FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                 list_aggregate(kept, 'quantile_cont', 0.75) AS q3, {FENCES} FROM passes)
    WHERE list_min(kept) < fence_lo OR list_max(kept) > fence_hi)
SELECT column_name, n_rounds, len(kept) AS n_kept, n_all - len(kept) AS n_removed,
       list_min(kept) AS min_kept, list_max(kept) AS max_kept
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY column_name)"""

MODEL_PRICE_SUMMARY = f"""{WITH_CLEAN}
SELECT brand, model, count(*) AS n_rows, count(x) AS n_priced, {STATISTICS}
FROM (SELECT *, if(isfinite(price), price, NULL) AS x FROM train) GROUP BY brand, model"""

MODEL_PRICE_OUTLIERS = f"""{WITH_CLEAN}
SELECT listing_id, brand, model, price, fence_lo, fence_hi
FROM train JOIN {_box_stats_sql('(SELECT *, price AS x FROM train)', 'brand, model')} USING (brand, model)
WHERE isfinite(price) AND price NOT BETWEEN fence_lo AND fence_hi"""
