SELECT table_name, 'before' AS opened, row_count, control_total FROM earlier_control_totals
UNION ALL
SELECT table_name, 'after' AS opened, row_count, control_total FROM control_totals
