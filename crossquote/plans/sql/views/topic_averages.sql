-- The valid messages of the average topic.
SELECT * FROM judged_average_messages WHERE reject_reason IS NULL
