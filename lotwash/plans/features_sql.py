"""DuckDB SQL reference queries for the feature filters and distribution shift reports."""

from itertools import combinations

from lotwash.plans.common_sql import (
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    WITH_CLEAN,
    union,
    words,
)


def _mean_rank_sql(column: str) -> str:
    return f"rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2"


SPEARMAN_FEATURE_FILTER = union(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
               nullif(corr(a, b), 'NaN'::DOUBLE) AS rho
        FROM (SELECT {_mean_rank_sql(a)} AS a, {_mean_rank_sql(b)} AS b
              FROM train_listings WHERE isfinite({a}) AND isfinite({b}))"""
    for a, b in combinations(sorted(NUMERIC_COLUMNS), 2)
)


def _chi_square_sql(feature: str, level_expr: str) -> str:
    return f"""(
    WITH observed AS (
        SELECT {level_expr} AS level, unnest([true, false]) AS band,
               unnest([count(*) FILTER (dear), count(*) FILTER (NOT dear)]) AS n
        FROM priced WHERE level IS NOT NULL GROUP BY level),
    cells AS (
        SELECT *, sum(n) OVER (PARTITION BY level) * sum(n) OVER (PARTITION BY band)
                  / sum(n) OVER () AS expected
        FROM observed)
    SELECT '{feature}' AS feature, coalesce(sum(n), 0)::BIGINT AS n_rows,
           count(DISTINCT level) AS n_levels,
           if(n_levels > 1 AND min(expected) > 0, sum(pow(n - expected, 2) / expected), NULL)
               AS chi_square,
           sqrt(chi_square / n_rows) AS cramers_v
    FROM cells)"""


CHI_SQUARE_FEATURE_FILTER = f"""{WITH_CLEAN},
priced AS (SELECT *, price > median(price) OVER () AS dear FROM train WHERE isfinite(price))
{_chi_square_sql('brand', 'brand')}
UNION ALL {_chi_square_sql('model', 'model')}
UNION ALL {_chi_square_sql('transmission', words('transmission'))}
UNION ALL {_chi_square_sql('fuel_type', words('fuel_type'))}"""

TRAIN_TEST_CATEGORY_SHIFT = WITH_CLEAN + union(
    f"""SELECT '{column}' AS column_name, {column} AS clean_value,
               count(*) FILTER (in_train) AS n_train, count(*) FILTER (NOT in_train) AS n_test,
               n_train / nullif((SELECT count(*) FROM train), 0) AS train_share,
               n_test / nullif((SELECT count(*) FROM test), 0) AS test_share
        FROM (SELECT {column}, true AS in_train FROM train
              UNION ALL SELECT {column}, false FROM test)
        GROUP BY {column}""" for column in ("brand", "model")
)

TRAIN_TEST_NUMERIC_SHIFT = union(
    f"""SELECT '{column}' AS column_name, count(a) AS n_train, count(b) AS n_test,
               avg(a) AS train_mean, avg(b) AS test_mean, max(abs(gap)) AS max_gap
        FROM (SELECT *, count(a) OVER (ORDER BY x) / nullif(count(a) OVER (), 0)
                        - count(b) OVER (ORDER BY x) / nullif(count(b) OVER (), 0) AS gap
              FROM (SELECT {column} AS x, x AS a, NULL::DOUBLE AS b FROM train_listings
                    UNION ALL SELECT {column}, NULL, {column} FROM test_listings)
              WHERE isfinite(x))""" for column in NUMERIC_FEATURES
)
