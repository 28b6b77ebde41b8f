SELECT book_id, sum(stock_change)::BIGINT AS net_change, count(*) AS change_count,
       max(changed_at) AS last_changed_at
FROM (${distinct_changes}) WHERE sound GROUP BY ALL
