-- Values breaking each catalogued field's rule: not the missing code and not an
-- allowed code (when codes are listed), numeric and outside the valid range (when
-- set), or, for the panel status, neither a whole number nor RA. Text compares
-- after trimming. One row per catalogued field that has a rule.
WITH cat AS (
    SELECT DISTINCT FILE_KIND, FIELD_NAME, MISSING_CODE, ALLOWED_CODES, MIN_VALUE, MAX_VALUE
    FROM field_catalog
),
types AS (
    SELECT CASE table_name WHEN 'loan_origination' THEN 'origination' ELSE 'performance' END AS FILE_KIND,
           column_name AS FIELD_NAME, data_type
    FROM information_schema.columns
    WHERE table_name IN ('loan_origination', 'loan_performance')
),
rules AS (
    SELECT cat.*, types.data_type,
           cat.FILE_KIND = 'performance' AND cat.FIELD_NAME = 'CURRENT_LOAN_DELINQUENCY_STATUS' AS whole_or_reo
    FROM cat JOIN types USING (FILE_KIND, FIELD_NAME)
    WHERE cat.ALLOWED_CODES IS NOT NULL OR cat.MIN_VALUE IS NOT NULL OR cat.MAX_VALUE IS NOT NULL
       OR (cat.FILE_KIND = 'performance' AND cat.FIELD_NAME = 'CURRENT_LOAN_DELINQUENCY_STATUS')
),
vals AS (
    SELECT 'origination' AS FILE_KIND, FIELD_NAME, v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM loan_origination) ON COLUMNS(*) INTO NAME FIELD_NAME VALUE v)
    UNION ALL
    SELECT 'performance' AS FILE_KIND, FIELD_NAME, v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM loan_performance) ON COLUMNS(*) INTO NAME FIELD_NAME VALUE v)
),
rated AS (
    SELECT r.FILE_KIND, r.FIELD_NAME, r.data_type, vals.v,
        (r.ALLOWED_CODES IS NOT NULL AND NOT (list_contains(r.ALLOWED_CODES, trim(vals.v)) OR ok))
        OR coalesce(((r.MIN_VALUE IS NOT NULL AND TRY_CAST(trim(vals.v) AS DOUBLE) < r.MIN_VALUE)
                     OR (r.MAX_VALUE IS NOT NULL AND TRY_CAST(trim(vals.v) AS DOUBLE) > r.MAX_VALUE)) AND NOT ok, false)
        OR (r.whole_or_reo AND NOT (regexp_full_match(trim(vals.v), '[0-9]+') OR trim(vals.v) = 'RA')) AS bad
    FROM rules r
    JOIN vals USING (FILE_KIND, FIELD_NAME)
    CROSS JOIN LATERAL (
        SELECT r.MISSING_CODE IS NOT NULL AND (trim(vals.v) = r.MISSING_CODE
            OR coalesce(TRY_CAST(trim(vals.v) AS DOUBLE) = TRY_CAST(r.MISSING_CODE AS DOUBLE), false)) AS ok
    )
),
counted AS (
    SELECT FILE_KIND, FIELD_NAME,
        count(*) AS checked,
        count(*) FILTER (WHERE bad) AS violations,
        CASE
            WHEN any_value(data_type) IN ('INTEGER', 'BIGINT') THEN CAST(min(TRY_CAST(v AS BIGINT)) FILTER (WHERE bad) AS VARCHAR)
            WHEN any_value(data_type) = 'DOUBLE' THEN CAST(min(TRY_CAST(v AS DOUBLE)) FILTER (WHERE bad) AS VARCHAR)
            ELSE min(v) FILTER (WHERE bad)
        END AS example
    FROM rated
    GROUP BY FILE_KIND, FIELD_NAME
)
SELECT r.FILE_KIND, r.FIELD_NAME, CAST(coalesce(c.checked, 0) AS BIGINT) AS CHECKED,
    CAST(coalesce(c.violations, 0) AS BIGINT) AS VIOLATIONS, c.example AS EXAMPLE
FROM rules r LEFT JOIN counted c USING (FILE_KIND, FIELD_NAME)
