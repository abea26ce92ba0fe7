WITH answers AS (
    SELECT poll_id, zone_id, dataset,
        json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.results[*]') AS results
    FROM (SELECT DISTINCT poll_id, zone_id, dataset, payload FROM feed_polls)
), records AS (
    SELECT * EXCLUDE (results), generate_subscripts(results, 1) - 1 AS place, unnest(results) AS record FROM answers
), fields AS (
    SELECT *,
        json_extract_string(record, '$.datetime') AS stamp_text,
        try_cast(json_extract_string(record, '$.imbalanceprice') AS DOUBLE) AS number,
        json_type(record, '$.imbalanceprice') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS is_number
    FROM records
)
SELECT poll_id, place::INTEGER AS position, zone_id, dataset,
    CASE WHEN regexp_full_match(stamp_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(stamp_text AS TIMESTAMPTZ) END AS datetime_utc,
    CASE WHEN is_number AND isfinite(number) THEN number END AS price_eur_mwh
FROM fields
