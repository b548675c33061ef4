"""DuckDB SQL reference queries for the price baseline and submission validation."""

from lotwash.plans.common_sql import WITH_CLEAN

PRICE_MEDIAN_BASELINE = f"""{WITH_CLEAN},
priced AS (FROM train WHERE isfinite(price) AND price > 0)
SELECT listing_id,
       coalesce(by_model, by_brand, (SELECT median(price) FROM priced)) AS predicted_price,
       CASE WHEN by_model IS NOT NULL THEN 'model'
            WHEN by_brand IS NOT NULL THEN 'brand'
            ELSE 'all' END AS basis
FROM test
LEFT JOIN (SELECT brand, model, median(price) AS by_model FROM priced GROUP BY ALL)
    USING (brand, model)
LEFT JOIN (SELECT brand, median(price) AS by_brand FROM priced GROUP BY ALL) USING (brand)"""

SUBMISSION_CHECK = """
WITH submitted AS (
    SELECT listing_id, count(*) AS n_rows,
           bool_and(coalesce(isfinite(price) AND price > 0, false)) AS usable
    FROM sample_submission GROUP BY listing_id)
SELECT listing_id, 'absent' AS problem, 0::BIGINT AS n_rows
FROM test_listings ANTI JOIN submitted USING (listing_id)
UNION ALL SELECT listing_id, 'unknown', n_rows
FROM submitted ANTI JOIN test_listings USING (listing_id)
UNION ALL SELECT listing_id, 'repeated', n_rows FROM submitted WHERE n_rows > 1
UNION ALL SELECT listing_id, 'bad_price', n_rows FROM submitted WHERE NOT usable"""
