WITH tagged AS (
  SELECT 'reservations' AS table_name,
         CASE WHEN booked_at IS NULL THEN 'no_booked_at' WHEN stay_date IS NULL THEN 'no_stay_date' ELSE 'valid' END AS reason
  FROM reservations
  UNION ALL
  SELECT 'rate_amounts',
         CASE WHEN stay_date IS NULL THEN 'no_stay_date' WHEN created_at IS NULL THEN 'no_created_at'
              WHEN price IS NULL THEN 'no_price' WHEN price <= 0 THEN 'non_positive_price'
              WHEN CAST(updated_at AS DATE) < CAST(created_at AS DATE) THEN 'inverted_interval' ELSE 'valid' END
  FROM rate_amounts
  UNION ALL
  SELECT 'ota_rates',
         CASE WHEN stay_date IS NULL THEN 'no_stay_date' WHEN created_at IS NULL THEN 'no_created_at'
              WHEN price IS NULL THEN 'no_price' WHEN price <= 0 THEN 'non_positive_price'
              WHEN CAST(updated_at AS DATE) < CAST(created_at AS DATE) THEN 'inverted_interval' ELSE 'valid' END
  FROM ota_rates
  UNION ALL
  SELECT 'inventories',
         CASE WHEN is_active IS NULL OR NOT is_active THEN 'inactive'
              WHEN total_qty IS NULL OR total_qty <= 0 THEN 'no_rooms' ELSE 'valid' END
  FROM inventories)
SELECT table_name, reason, count(*) AS rows FROM tagged GROUP BY table_name, reason
