SELECT hotel_id, reservation_id, stay_date, booked_at, number_of_rooms, price, canceled_at, status_code, pms_updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY hotel_id, reservation_id, stay_date
    ORDER BY pms_updated_at DESC NULLS FIRST, booked_at DESC NULLS LAST, number_of_rooms DESC NULLS LAST,
             price DESC NULLS LAST, canceled_at DESC NULLS LAST, status_code DESC NULLS LAST) AS rn
  FROM reservations) t
WHERE rn = 1
