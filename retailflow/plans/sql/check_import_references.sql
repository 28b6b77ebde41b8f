SELECT table_name, column_name, count(id) AS checked_count, count(*) FILTER (broken) AS orphan_count,
       count(DISTINCT id) FILTER (broken) AS missing_keys
FROM (${csv_references}) GROUP BY ALL
