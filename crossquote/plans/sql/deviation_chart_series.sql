SELECT venue, window_start - INTERVAL 5 HOUR AS display_time, display_name,
       row_number() OVER (PARTITION BY venue ORDER BY window_start DESC)::INTEGER AS point_no, deviation
FROM chart_points JOIN venues ON venue = other_venue
WHERE base = 'XBT' AND quote = 'USD' AND selected_venue = 'coinbase'
