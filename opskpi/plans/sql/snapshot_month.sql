-- The month each snapshot of each table reports on.
SELECT 'project' AS table_name, date, strftime(max(date), '%Y-%m') AS month FROM project GROUP BY date
UNION ALL SELECT 'inventory', date, strftime(max(date), '%Y-%m') FROM inventory GROUP BY date
UNION ALL SELECT 'inventory_item', date, strftime(max(date), '%Y-%m') FROM inventory_item GROUP BY date
UNION ALL SELECT 'logistics', date, strftime(max(date), '%Y-%m') FROM logistics GROUP BY date
UNION ALL SELECT 'logistics_item', date, strftime(max(date), '%Y-%m') FROM logistics_item GROUP BY date
UNION ALL SELECT 'item', date, strftime(max(date), '%Y-%m') FROM item GROUP BY date
