-- Keeps the rows of `undated` that have a usable time, and adds what follows from their fields.
SELECT
    *,
    floor(ts_ms / 86400000)::INT AS day_no,
    strftime(DATE '1970-01-01' + day_no, '%Y%m%d') AS day,
    strftime(DATE '1970-01-01' + day_no, '%Y/%m/%d') AS own_dir,
    day || lpad(((ts_ms - day_no::BIGINT * 86400000) // 3600000)::VARCHAR, 2, '0') AS hour,
    CASE WHEN duration_ms >= 0 THEN duration_ms END AS dwell,
    CASE
        WHEN contains(page_url, '/checkout') THEN 3
        WHEN contains(page_url, '/cart') THEN 2
        WHEN contains(page_url, '/products') THEN 1
        WHEN contains(page_url, '/home') THEN 0
    END AS url_step,
    nullif(nullif(translate(
        regexp_extract(referrer, '://([^/:?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ), ''), 'shop.example') AS outside_host
FROM undated
WHERE ts_ms BETWEEN -62135596800000 AND 253402300799999
