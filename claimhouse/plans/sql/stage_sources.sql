SELECT table_name || '_staging' AS table_name, count(*)::INTEGER AS column_count,
    max(row_count) AS row_count, sum(null_count)::BIGINT AS null_cells
FROM ${describe_sources}
GROUP BY ALL
