-- The numbered lines of the symbol files.
SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
FROM (SELECT file_name, string_split(regexp_replace(file_text, '\n\z', ''), chr(10)) AS lines FROM symbol_files)
