SELECT venue, row_number() OVER (PARTITION BY venue ORDER BY base || '/' || quote)::INTEGER AS option_no,
       base || '/' || quote AS pair_text, display_name
FROM accepted_lines JOIN venues USING (venue)
