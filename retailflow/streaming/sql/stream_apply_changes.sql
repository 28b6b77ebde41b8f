SELECT table_name, row_id,
       (min(old_value) + sum(new_value - old_value))::DECIMAL(22, 2) AS new_value,
       sum(entry_count)::BIGINT AS entry_count
FROM (${change_effects}) GROUP BY ALL
