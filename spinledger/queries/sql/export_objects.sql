-- Every uploaded export, with its records if it is readable.
SELECT *, ends_with(file_path, '.json') AND len(string_split(file_path, '/')) <= 2 AS accepted,
       CASE WHEN accepted AND json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
                THEN json_extract(body, '$[*]') END
       END AS records
FROM export_files
