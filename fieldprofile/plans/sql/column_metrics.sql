-- Per-column metrics over raw cells; the other metric queries select from this.
SELECT
    table_schema, table_name, field,
    count(*) AS rec_count,
    sum(CASE WHEN v IS NOT NULL AND v <> '' THEN 1 ELSE 0 END) AS fill_count,
    CASE WHEN count(*) = 0 THEN NULL ELSE
        floor((2 * 10000 * sum(CASE WHEN v IS NOT NULL AND v <> '' THEN 1 ELSE 0 END) + count(*))
              / (2 * count(*))) / 10000.0 END AS fill_rate,
    count(DISTINCT v) AS cardinality,
    min(strlen(v)) AS min_length,
    max(strlen(v)) AS max_length,
    CASE WHEN count(v) = 0 THEN NULL ELSE
        floor((2 * 10000 * sum(strlen(v)) + count(v)) / (2 * count(v))) / 10000.0 END AS ave_length,
    CASE WHEN count(*) = sum(CASE WHEN regexp_full_match(v, '[-+]?[0-9]+(\.[0-9]+)?') THEN 1 ELSE 0 END)
         THEN 1 ELSE 0 END AS is_numeric,
    CASE WHEN count(*) = sum(CASE WHEN strlen(v) <= 100 AND
              translate(v, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
                           '9999999999AAAAAAAAAAAAAAAAAAAAAAAAAAaaaaaaaaaaaaaaaaaaaaaaaaaa')
              = '9999-99-99 99:99:99' THEN 1 ELSE 0 END)
         THEN 1 ELSE 0 END AS is_timestamp,
    min(TRY_CAST(v AS DOUBLE)) AS x_min,
    max(TRY_CAST(v AS DOUBLE)) AS x_max,
    avg(TRY_CAST(v AS DOUBLE)) AS x_mean,
    stddev_pop(TRY_CAST(v AS DOUBLE)) AS x_std,
    min(CASE WHEN substr(v, 1, 4) <> '0000' THEN TRY_CAST(v AS TIMESTAMP) END) AS ts_min,
    max(CASE WHEN substr(v, 1, 4) <> '0000' THEN TRY_CAST(v AS TIMESTAMP) END) AS ts_max
FROM cells
GROUP BY table_schema, table_name, field
