SELECT file_id, record_no,
       fields[list_position(header, 'review_id')] AS review_id,
       fields[list_position(header, 'order_id')] AS order_id,
       try_cast(regexp_extract(fields[list_position(header, 'review_score')], '^-?[0-9]+$') AS INT) AS review_score,
       fields[list_position(header, 'review_comment_title')] AS review_comment_title,
       fields[list_position(header, 'review_comment_message')] AS review_comment_message,
       fields[list_position(header, 'review_creation_date')] AS review_creation_date,
       fields[list_position(header, 'review_answer_timestamp')] AS review_answer_timestamp
FROM received_records
WHERE target_table = 'raw_order_reviews' AND record_no > 0 AND len(fields) = len(header)
