SELECT * EXCLUDE (review_creation_date, review_answer_timestamp),
       review_creation_date::TIMESTAMP AS review_created_at,
       review_answer_timestamp::TIMESTAMP AS review_answered_at
FROM raw_order_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
