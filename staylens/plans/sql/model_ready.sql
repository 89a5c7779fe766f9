WITH active AS (SELECT global_id AS hotel_id, hotel_settings FROM hotels WHERE lower(status) = 'active'),
docs AS (
  SELECT hotel_id, hotel_settings AS s FROM active
  WHERE hotel_settings IS NOT NULL AND json_valid(hotel_settings) AND json_type(hotel_settings) = 'OBJECT'),
elems AS (
  SELECT hotel_id, unnest(from_json(json_extract(s, '$.competitors'), '["JSON"]')) AS e
  FROM docs WHERE json_type(json_extract(s, '$.competitors')) = 'ARRAY'),
vals AS (
  SELECT hotel_id, json_extract(e, '$.hotel_id') AS h, json_extract(e, '$.name') AS n
  FROM elems WHERE json_type(e) = 'OBJECT'),
picked AS (
  SELECT hotel_id,
    CASE
      WHEN h IS NOT NULL AND (
        (json_type(h) = 'VARCHAR' AND (h ->> '$') <> '')
        OR (json_type(h) = 'BOOLEAN' AND (h ->> '$') = 'true')
        OR (json_type(h) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(h ->> '$' AS DOUBLE) <> 0)
        OR (json_type(h) IN ('ARRAY', 'OBJECT') AND CAST(h AS VARCHAR) NOT IN ('[]', '{}')))
      THEN CASE json_type(h) WHEN 'VARCHAR' THEN h ->> '$' WHEN 'BOOLEAN' THEN 'True' ELSE CAST(h AS VARCHAR) END
      WHEN n IS NOT NULL AND (
        (json_type(n) = 'VARCHAR' AND (n ->> '$') <> '')
        OR (json_type(n) = 'BOOLEAN' AND (n ->> '$') = 'true')
        OR (json_type(n) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(n ->> '$' AS DOUBLE) <> 0)
        OR (json_type(n) IN ('ARRAY', 'OBJECT') AND CAST(n AS VARCHAR) NOT IN ('[]', '{}')))
      THEN CASE json_type(n) WHEN 'VARCHAR' THEN n ->> '$' WHEN 'BOOLEAN' THEN 'True' ELSE CAST(n AS VARCHAR) END
    END AS competitor_id
  FROM vals),
comp_map AS (SELECT DISTINCT hotel_id, competitor_id FROM picked WHERE competitor_id IS NOT NULL),
tokens AS (SELECT hotel_id, competitor_id, CASE WHEN lower(regexp_replace(regexp_replace(competitor_id, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) = '' THEN 'unknown' ELSE lower(regexp_replace(regexp_replace(competitor_id, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) END AS token FROM comp_map),
cap AS (
  SELECT hotel_id, stay_date, CAST(sum(total_qty) AS BIGINT) AS total_rooms FROM inventories
  WHERE is_active AND total_qty > 0 AND stay_date BETWEEN DATE '2025-07-01' AND DATE '2026-02-28'
    AND hotel_id IN (SELECT hotel_id FROM active)
  GROUP BY hotel_id, stay_date),
scaffold AS (
  SELECT hotel_id, stay_date, CAST(stay_date - CAST(l AS INTEGER) AS DATE) AS decision_date, CAST(l AS INTEGER) AS lead_time, total_rooms
  FROM cap, range(0, 8) AS t(l)),
bar AS (
  SELECT hotel_id, stay_date, CAST(created_at AS DATE) AS observed_date, min(price) AS bar_price
  FROM rate_amounts
  WHERE stay_date IS NOT NULL AND created_at IS NOT NULL AND price > 0
    AND stay_date BETWEEN DATE '2025-07-01' AND DATE '2026-02-28'
    AND CAST(created_at AS DATE) >= DATE '2025-04-02'
    AND hotel_id IN (SELECT hotel_id FROM active)
  GROUP BY hotel_id, stay_date, CAST(created_at AS DATE)),
own_asof AS (
  SELECT s.hotel_id, s.stay_date, s.lead_time, arg_max(b.bar_price, b.observed_date) AS price
  FROM scaffold s JOIN bar b ON b.hotel_id = s.hotel_id AND b.stay_date = s.stay_date AND b.observed_date <= s.decision_date
  GROUP BY s.hotel_id, s.stay_date, s.lead_time),
daily AS (
  SELECT hotel_id AS competitor_id, stay_date, CAST(created_at AS DATE) AS observed_date, min(price) AS min_price
  FROM ota_rates
  WHERE stay_date IS NOT NULL AND created_at IS NOT NULL AND price > 0
    AND stay_date BETWEEN DATE '2025-07-01' AND DATE '2026-02-28'
    AND CAST(created_at AS DATE) >= DATE '2025-04-02'
    AND hotel_id IN (SELECT competitor_id FROM comp_map)
  GROUP BY hotel_id, stay_date, CAST(created_at AS DATE)),
comp_grid AS (
  SELECT DISTINCT competitor_id, stay_date, CAST(l AS INTEGER) AS lead_time, CAST(stay_date - CAST(l AS INTEGER) AS DATE) AS decision_date
  FROM daily, range(0, 8) AS t(l)),
per_comp AS (
  SELECT g.competitor_id, g.stay_date, g.lead_time, arg_max(d.min_price, d.observed_date) AS price
  FROM comp_grid g JOIN daily d ON d.competitor_id = g.competitor_id AND d.stay_date = g.stay_date AND d.observed_date <= g.decision_date
  GROUP BY g.competitor_id, g.stay_date, g.lead_time),
comp_asof AS (
  SELECT t.hotel_id, t.token, p.stay_date, p.lead_time, arg_min(p.price, p.competitor_id) AS price
  FROM per_comp p JOIN tokens t ON t.competitor_id = p.competitor_id
  GROUP BY t.hotel_id, t.token, p.stay_date, p.lead_time),
series AS (
  SELECT DISTINCT hotel_id, 'own' AS series FROM scaffold
  UNION
  SELECT DISTINCT t.hotel_id, t.token FROM tokens t WHERE t.hotel_id IN (SELECT hotel_id FROM scaffold)),
grid AS (
  SELECT s.hotel_id, x.series, s.stay_date, s.lead_time FROM scaffold s JOIN series x ON x.hotel_id = s.hotel_id),
priced AS (
  SELECT g.*, coalesce(o.price, c.price) AS price FROM grid g
  LEFT JOIN own_asof o ON g.series = 'own' AND o.hotel_id = g.hotel_id AND o.stay_date = g.stay_date AND o.lead_time = g.lead_time
  LEFT JOIN comp_asof c ON g.series <> 'own' AND c.hotel_id = g.hotel_id AND c.token = g.series AND c.stay_date = g.stay_date AND c.lead_time = g.lead_time),
filled AS (
  SELECT hotel_id, series, stay_date, lead_time,
         last_value(price IGNORE NULLS) OVER (PARTITION BY hotel_id, series, lead_time ORDER BY stay_date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_filled
  FROM priced),
sparse AS (
  SELECT hotel_id, series AS token, count(*) AS panel_rows, count(*) FILTER (WHERE price_filled IS NULL) AS missing_rows,
         100.0 * count(*) FILTER (WHERE price_filled IS NULL) / count(*) AS missing_pct,
         100.0 * count(*) FILTER (WHERE price_filled IS NULL) / count(*) > 50 AS dropped
  FROM filled WHERE series <> 'own' GROUP BY hotel_id, series),
bounds AS (
  SELECT hotel_id, series, quantile_cont(price_filled, 0.01) AS lower_bound, quantile_cont(price_filled, 0.99) AS upper_bound
  FROM filled GROUP BY hotel_id, series),
clipped AS (
  SELECT f.hotel_id, f.series, f.stay_date, f.lead_time,
         CASE WHEN f.price_filled IS NULL OR b.lower_bound IS NULL THEN f.price_filled
              ELSE least(greatest(f.price_filled, b.lower_bound), b.upper_bound) END AS price,
         b.lower_bound, b.upper_bound
  FROM filled f JOIN bounds b ON b.hotel_id = f.hotel_id AND b.series = f.series
  WHERE f.series = 'own' OR f.series IN (SELECT token FROM sparse s WHERE s.hotel_id = f.hotel_id AND NOT s.dropped)),
vers AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY hotel_id, reservation_id, stay_date
      ORDER BY pms_updated_at DESC NULLS FIRST, booked_at DESC NULLS LAST, number_of_rooms DESC NULLS LAST,
               price DESC NULLS LAST, canceled_at DESC NULLS LAST, status_code DESC NULLS LAST) AS rn
    FROM reservations
    WHERE booked_at IS NOT NULL AND stay_date BETWEEN DATE '2025-07-01' AND DATE '2026-02-28'
      AND hotel_id IN (SELECT hotel_id FROM active)) t
  WHERE rn = 1 AND price > 0),
labels AS (
  SELECT hotel_id, stay_date, CAST(booked_at AS DATE) AS decision_date,
         count(*) AS gross_bookings, sum(coalesce(number_of_rooms, 0)) AS gross_rooms_pickup,
         count(*) FILTER (WHERE canceled_at IS NULL AND status_code NOT IN ('Canceled', 'NoShow')) AS net_bookings,
         sum(coalesce(number_of_rooms, 0)) FILTER (WHERE canceled_at IS NULL AND status_code NOT IN ('Canceled', 'NoShow')) AS net_rooms_pickup
  FROM vers GROUP BY hotel_id, stay_date, CAST(booked_at AS DATE)),
own_choice AS (
  SELECT hotel_id,
         CASE WHEN count(price) > 0 THEN 'bar' ELSE 'avg' END AS own_price_selected_type,
         CASE WHEN count(price) > 0 THEN 'bar_min_roomtype_intraday_avg' ELSE 'tie_break_smoother_avg' END AS own_price_selection_reason
  FROM clipped WHERE series = 'own' GROUP BY hotel_id),
comp_maps AS (
  SELECT hotel_id, stay_date, lead_time,
         map_from_entries(list({'k': series, 'v': price} ORDER BY series)) AS comp_price_raw
  FROM clipped WHERE series <> 'own' GROUP BY hotel_id, stay_date, lead_time),
panel AS (
  SELECT s.hotel_id, s.stay_date, s.decision_date, s.lead_time, s.total_rooms,
         CAST(coalesce(l.gross_bookings, 0) AS BIGINT) AS gross_bookings,
         CAST(coalesce(l.gross_rooms_pickup, 0) AS BIGINT) AS gross_rooms_pickup,
         CAST(coalesce(l.net_bookings, 0) AS BIGINT) AS net_bookings,
         CAST(coalesce(l.net_rooms_pickup, 0) AS BIGINT) AS net_rooms_pickup,
         o.price AS own_price_selected, ch.own_price_selected_type, ch.own_price_selection_reason,
         coalesce(m.comp_price_raw, MAP {}::MAP(VARCHAR, DOUBLE)) AS comp_price_raw,
         CAST(len(list_filter(map_values(coalesce(m.comp_price_raw, MAP {}::MAP(VARCHAR, DOUBLE))), lambda x: x IS NOT NULL)) AS INTEGER) AS comp_count_available
  FROM scaffold s
  LEFT JOIN labels l ON l.hotel_id = s.hotel_id AND l.stay_date = s.stay_date AND l.decision_date = s.decision_date
  LEFT JOIN clipped o ON o.series = 'own' AND o.hotel_id = s.hotel_id AND o.stay_date = s.stay_date AND o.lead_time = s.lead_time
  LEFT JOIN own_choice ch ON ch.hotel_id = s.hotel_id
  LEFT JOIN comp_maps m ON m.hotel_id = s.hotel_id AND m.stay_date = s.stay_date AND m.lead_time = s.lead_time),
model_input AS (
  SELECT hotel_id, stay_date, decision_date, lead_time,
         coalesce(lead_time, 0) AS dba, coalesce(lead_time, 0) / 7.0 AS dba_norm_7,
         CAST(coalesce(lead_time, 0) = 1 AS INTEGER) AS dba_1, CAST(coalesce(lead_time, 0) = 2 AS INTEGER) AS dba_2,
         CAST(coalesce(lead_time, 0) = 3 AS INTEGER) AS dba_3, CAST(coalesce(lead_time, 0) = 4 AS INTEGER) AS dba_4,
         CAST(coalesce(lead_time, 0) = 5 AS INTEGER) AS dba_5, CAST(coalesce(lead_time, 0) = 6 AS INTEGER) AS dba_6,
         CAST(coalesce(lead_time, 0) = 7 AS INTEGER) AS dba_7,
         CAST(isodow(stay_date) - 1 AS INTEGER) AS stay_dow, CAST(month(stay_date) AS INTEGER) AS stay_month,
         sin(2 * pi() * weekofyear(stay_date) / 53.0) AS sin_woy, cos(2 * pi() * weekofyear(stay_date) / 53.0) AS cos_woy,
         sin(2 * pi() * month(stay_date) / 12.0) AS sin_month, cos(2 * pi() * month(stay_date) / 12.0) AS cos_month,
         sin(2 * pi() * (isodow(stay_date) - 1) / 7.0) AS sin_dow, cos(2 * pi() * (isodow(stay_date) - 1) / 7.0) AS cos_dow,
         total_rooms, own_price_selected, own_price_selected_type, own_price_selection_reason,
         CAST(own_price_selected IS NULL AS INTEGER) AS own_price_selected_missing,
         CASE WHEN own_price_selected > 0 THEN ln(own_price_selected) END AS log_own_price_selected,
         comp_count_available, comp_price_raw,
         map_from_entries(list_transform(map_entries(comp_price_raw),
                          lambda e: {'k': e.key, 'v': CASE WHEN e.value > 0 THEN ln(e.value) END})) AS log_comp_price_raw,
         CAST(gross_rooms_pickup AS DOUBLE) AS target_gross_rooms_pickup,
         CAST(gross_bookings AS DOUBLE) AS target_gross_bookings,
         net_bookings, net_rooms_pickup, gross_bookings, gross_rooms_pickup
  FROM panel)
SELECT hotel_id, stay_date, decision_date, lead_time, dba, dba_norm_7, dba_1, dba_2, dba_3, dba_4, dba_5, dba_6, dba_7, stay_dow, stay_month, sin_woy, cos_woy, sin_month, cos_month, sin_dow, cos_dow, total_rooms, own_price_selected, own_price_selected_type, own_price_selection_reason, own_price_selected_missing, log_own_price_selected, comp_count_available, comp_price_raw, log_comp_price_raw, target_gross_rooms_pickup, target_gross_bookings FROM model_input
WHERE own_price_selected IS NOT NULL AND target_gross_rooms_pickup IS NOT NULL AND target_gross_rooms_pickup >= 0
  AND comp_count_available > 0
