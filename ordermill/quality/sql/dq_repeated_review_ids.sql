SELECT review_id, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT (review_score, review_comment_title, review_comment_message,
                       review_created_at, review_answered_at)) AS content_count,
       CASE WHEN content_count > 1 THEN 'conflicting' WHEN order_count > 1 THEN 'shared' ELSE 'copy' END AS kind
FROM stg_order_reviews
GROUP BY review_id
HAVING count(*) > 1
