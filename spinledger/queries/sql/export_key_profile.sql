WITH records AS ${export_records},
fields AS (
    SELECT file_path, field_name, (record::MAP(VARCHAR, JSON))[field_name] AS value
    FROM (SELECT file_path, record, unnest(list_distinct(json_keys(record))) AS field_name
          FROM records))
SELECT field_name, count(DISTINCT file_path) AS n_files, count(*) AS n_present,
       count(*) FILTER ((value ->> '$') IS NULL) AS n_null,
       count(*) FILTER ((value ->> '$') = '') AS n_empty,
       (SELECT count(*) FROM records) - count(*) AS n_absent
FROM fields
GROUP BY field_name
