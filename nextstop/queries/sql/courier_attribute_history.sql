WITH daily AS (
    SELECT * FROM courier_days
    WHERE courier_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY courier_id, file_date
        ORDER BY courier_level DESC NULLS LAST, courier_speed DESC NULLS LAST) = 1
), starts AS (
    SELECT *, row_number() OVER by_day AS day_no,
           count(*) OVER (PARTITION BY courier_id) AS n_listed
    FROM daily
    WINDOW by_day AS (PARTITION BY courier_id ORDER BY file_date)
    QUALIFY day_no = 1 OR courier_level IS DISTINCT FROM lag(courier_level) OVER by_day
                       OR courier_speed IS DISTINCT FROM lag(courier_speed) OVER by_day
)
SELECT courier_id, file_date AS valid_from, lead(file_date) OVER by_start AS valid_to,
       courier_level, courier_speed,
       coalesce(lead(day_no) OVER by_start, n_listed + 1) - day_no AS n_days
FROM starts
WINDOW by_start AS (PARTITION BY courier_id ORDER BY file_date)
