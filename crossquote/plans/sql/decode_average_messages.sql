SELECT message_id, a.window_start, a.base, a.quote, a.venue, a.price, j.reject_reason
FROM judged_average_messages j LEFT JOIN topic_averages a USING (message_id)
