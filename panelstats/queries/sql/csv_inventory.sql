SELECT file_name, greatest(lines - 1, 0) AS row_count,
       if(header <> '', len(string_split(regexp_replace(header, '"[^"]*"', '', 'g'), ',')), 0)
           AS column_count
FROM (
    SELECT file_name, count(line) AS lines, ltrim(arg_min(line, line_no), chr(65279)) AS header
    FROM snapshot_lines
    WHERE file_name LIKE '%.csv'
    GROUP BY file_name
)
