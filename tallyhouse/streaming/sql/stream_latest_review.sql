-- uses: stage_order_reviews, latest_review
SELECT DISTINCT order_id, review_id, review_score, review_comment_message, review_answer_timestamp
FROM stage_order_reviews
SEMI JOIN latest_review USING (order_id, review_id)
