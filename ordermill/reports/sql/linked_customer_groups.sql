WITH RECURSIVE authors AS (
    SELECT DISTINCT review_id, customer_unique_id AS person
    FROM stg_order_reviews JOIN distinct_orders USING (order_id)
    WHERE customer_unique_id IS NOT NULL
), reach(person, reached) AS (
    SELECT customer_unique_id, customer_unique_id FROM stg_customers WHERE customer_unique_id IS NOT NULL
    UNION
    SELECT reach.person, other.person
    FROM reach JOIN authors own ON own.person = reach.reached JOIN authors other USING (review_id)
)
SELECT person AS customer_unique_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY person
