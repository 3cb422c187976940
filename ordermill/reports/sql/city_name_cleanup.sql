WITH spellings AS (
    SELECT state, city, count(*) AS row_count,
           [trim(regexp_replace(lower(strip_accents(part)), '[[:space:]]+', ' ', 'g'), ' ') FOR part IN [state, city]]
           AS place
    FROM (SELECT DISTINCT customer_id, customer_state AS state, customer_city AS city FROM stg_customers
          UNION ALL
          SELECT DISTINCT seller_id, seller_state, seller_city FROM stg_sellers)
    WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY state, city
)
SELECT state, city, row_count, first(state) OVER usage AS clean_state, first(city) OVER usage AS clean_city
FROM spellings
WINDOW usage AS (PARTITION BY place ORDER BY row_count DESC, state, city)
