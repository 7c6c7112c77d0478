SELECT base, quote, window_start, selected_venue, other_venue, deviation FROM chart_points
