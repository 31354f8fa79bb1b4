-- Cleaned event tables of one profile, as DuckDB common table expressions.
-- Placeholders between @ signs are filled from the profile: grid steps, stride,
-- window bounds and whether the lenient date layouts apply.
p_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(PERMIT_APPLIED, '\d{2}/\d{2}/\d{2}') THEN
            try_strptime(substr(PERMIT_APPLIED, 1, 6)
                || CASE WHEN CAST(substr(PERMIT_APPLIED, 7, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END
                || substr(PERMIT_APPLIED, 7, 2), '%m/%d/%Y') END AS _date,
        CAST(NULLIF(regexp_extract(site_location, '(\d+\.\d+),\s(-\d+\.\d+)', 1), '') AS DOUBLE) AS _lat,
        CAST(NULLIF(regexp_extract(site_location, '(\d+\.\d+),\s(-\d+\.\d+)', 2), '') AS DOUBLE) AS _lon,
        coalesce(CASE WHEN isnan(try_cast(PARCEL_SIZE AS DOUBLE)) THEN NULL ELSE try_cast(PARCEL_SIZE AS DOUBLE) END, 0.0) AS _ps,
        coalesce(CASE WHEN isnan(try_cast(PARCEL_GROUND_AREA AS DOUBLE)) THEN NULL ELSE try_cast(PARCEL_GROUND_AREA AS DOUBLE) END, 0.0) AS _pg,
        (PARCEL_SIZE IS NOT NULL AND try_cast(PARCEL_SIZE AS DOUBLE) IS NULL)
          OR (PARCEL_GROUND_AREA IS NOT NULL AND try_cast(PARCEL_GROUND_AREA AS DOUBLE) IS NULL) AS _bad
    FROM demolition_permits
),
c_parsed AS (
    SELECT *,
        @crime_date@ AS _date,
        CASE WHEN isnan(try_cast(LAT AS DOUBLE)) THEN NULL ELSE try_cast(LAT AS DOUBLE) END AS _lat,
        CASE WHEN isnan(try_cast(LON AS DOUBLE)) THEN NULL ELSE try_cast(LON AS DOUBLE) END AS _lon,
        false AS _bad
    FROM crime_incidents
),
v_parsed AS (
    SELECT *,
        CASE WHEN regexp_matches(TicketIssuedDT, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN @violation_date@ END AS _date,
        CAST(NULLIF(regexp_extract(ViolationAddress, '(\d+\.\d+),\s(-\d+\.\d+)', 1), '') AS DOUBLE) AS _lat,
        CAST(NULLIF(regexp_extract(ViolationAddress, '(\d+\.\d+),\s(-\d+\.\d+)', 2), '') AS DOUBLE) AS _lon,
        try_cast(replace(FineAmt, '$', '') AS DECIMAL(18,2)) AS _FineAmt,
        try_cast(replace(AdminFee, '$', '') AS DECIMAL(18,2)) AS _AdminFee,
        try_cast(replace(LateFee, '$', '') AS DECIMAL(18,2)) AS _LateFee,
        try_cast(replace(StateFee, '$', '') AS DECIMAL(18,2)) AS _StateFee,
        try_cast(replace(CleanUpCost, '$', '') AS DECIMAL(18,2)) AS _CleanUpCost,
        try_cast(replace(JudgmentAmt, '$', '') AS DECIMAL(18,2)) AS _JudgmentAmt
    FROM blight_violations
),
v_checked AS (
    SELECT *,
        (FineAmt IS NOT NULL AND _FineAmt IS NULL) OR (AdminFee IS NOT NULL AND _AdminFee IS NULL)
          OR (LateFee IS NOT NULL AND _LateFee IS NULL) OR (StateFee IS NOT NULL AND _StateFee IS NULL)
          OR (CleanUpCost IS NOT NULL AND _CleanUpCost IS NULL)
          OR (JudgmentAmt IS NOT NULL AND _JudgmentAmt IS NULL) AS _bad,
        @violation_missing@ AS _missing
    FROM v_parsed
),
i_parsed AS (
    SELECT *,
        @issue_date@ AS _date,
        CASE WHEN isnan(try_cast(lat AS DOUBLE)) THEN NULL ELSE try_cast(lat AS DOUBLE) END AS _lat,
        CASE WHEN isnan(try_cast(lng AS DOUBLE)) THEN NULL ELSE try_cast(lng AS DOUBLE) END AS _lon,
        false AS _bad
    FROM service_requests
),
p_kept AS (SELECT * FROM p_parsed WHERE @kept@),
c_kept AS (SELECT * FROM c_parsed WHERE @kept@),
v_kept AS (SELECT * FROM v_checked WHERE @kept@ AND NOT _missing),
i_kept AS (SELECT * FROM i_parsed WHERE @kept@),
clean_permits AS (
    SELECT @cell_id@ AS GEO_INDEX, _lat AS GEO_LAT, _lon AS GEO_LON, _date AS DATE,
           _ps AS PARCEL_SIZE, _pg AS PARCEL_GROUND_AREA FROM p_kept
),
clean_crimes AS (
    SELECT @cell_id@ AS GEO_INDEX, _lon AS GEO_LON, _lat AS GEO_LAT, CATEGORY, _date AS DATE FROM c_kept
),
clean_violations AS (
    SELECT @cell_id@ AS GEO_INDEX, _lat AS GEO_LAT, _lon AS GEO_LON, _date AS DATE,
           @fee_FineAmt@ AS FineAmt, @fee_AdminFee@ AS AdminFee, @fee_LateFee@ AS LateFee,
           @fee_StateFee@ AS StateFee, @fee_CleanUpCost@ AS CleanUpCost, @fee_JudgmentAmt@ AS JudgmentAmt,
           ViolationCode
    FROM v_kept
),
clean_issues AS (
    SELECT @cell_id@ AS GEO_INDEX, _lat AS GEO_LAT, _lon AS GEO_LON, _date AS DATE, issue_type FROM i_kept
),
permit_cells AS (
    SELECT GEO_INDEX, CAST(count(*) AS BIGINT) AS PERMITS, avg(GEO_LAT) AS GEO_LAT, avg(GEO_LON) AS GEO_LON,
           sum(PARCEL_SIZE) AS PARCEL_SIZE, sum(PARCEL_GROUND_AREA) AS PARCEL_GROUND_AREA
    FROM clean_permits GROUP BY GEO_INDEX
),
crime_cells AS (
    SELECT GEO_INDEX, CAST(count(*) AS BIGINT) AS CRIMES, avg(GEO_LAT) AS GEO_LAT, avg(GEO_LON) AS GEO_LON
    FROM clean_crimes GROUP BY GEO_INDEX
),
issue_cells AS (
    SELECT GEO_INDEX, CAST(count(*) AS BIGINT) AS ISSUES, avg(GEO_LAT) AS GEO_LAT, avg(GEO_LON) AS GEO_LON
    FROM clean_issues GROUP BY GEO_INDEX
),
violation_cells AS (
    SELECT GEO_INDEX, CAST(count(*) AS BIGINT) AS VIOLATIONS, avg(GEO_LAT) AS GEO_LAT, avg(GEO_LON) AS GEO_LON,
           sum(FineAmt) AS FineAmt, sum(AdminFee) AS AdminFee, sum(LateFee) AS LateFee,
           sum(StateFee) AS StateFee, sum(CleanUpCost) AS CleanUpCost, sum(JudgmentAmt) AS JudgmentAmt
    FROM clean_violations GROUP BY GEO_INDEX
),
neighbourhood AS (
    SELECT a.GEO_INDEX,
        CAST((SELECT coalesce(sum(s.CRIMES), 0) FROM crime_cells s
              WHERE s.GEO_LAT > a.GEO_LAT - @south@ AND s.GEO_LAT < a.GEO_LAT + @north@
                AND s.GEO_LON > a.GEO_LON - @west@ AND s.GEO_LON < a.GEO_LON + @east@) AS BIGINT) AS CRIMES,
        CAST((SELECT coalesce(sum(s.ISSUES), 0) FROM issue_cells s
              WHERE s.GEO_LAT > a.GEO_LAT - @south@ AND s.GEO_LAT < a.GEO_LAT + @north@
                AND s.GEO_LON > a.GEO_LON - @west@ AND s.GEO_LON < a.GEO_LON + @east@) AS BIGINT) AS ISSUES,
        CAST((SELECT coalesce(sum(s.VIOLATIONS), 0) FROM violation_cells s
              WHERE s.GEO_LAT > a.GEO_LAT - @south@ AND s.GEO_LAT < a.GEO_LAT + @north@
                AND s.GEO_LON > a.GEO_LON - @west@ AND s.GEO_LON < a.GEO_LON + @east@) AS BIGINT) AS VIOLATIONS
    FROM permit_cells a
),
feature_table AS (
    SELECT p.GEO_INDEX, p.PERMITS, p.GEO_LAT, p.GEO_LON, p.PARCEL_SIZE, p.PARCEL_GROUND_AREA,
           n.CRIMES, n.ISSUES, n.VIOLATIONS
    FROM permit_cells p JOIN neighbourhood n USING (GEO_INDEX)
)
