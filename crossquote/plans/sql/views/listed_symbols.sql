-- The catalogue: the last accepted line of each venue's symbols.
SELECT * FROM accepted_lines QUALIFY line_no = max(line_no) OVER (PARTITION BY venue, symbol)
