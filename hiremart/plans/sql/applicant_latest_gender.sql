-- Gender from the applicant's latest attribute rows: the greatest non-NULL value among them.
WITH latest AS (SELECT applicant_id, max(updated_at) AS at, count(*) AS attribute_rows
                FROM applicant_attributes GROUP BY applicant_id)
SELECT l.applicant_id,
       (SELECT max(gender) FROM applicant_attributes x
        WHERE x.applicant_id = l.applicant_id AND x.updated_at = l.at) AS gender,
       l.attribute_rows
FROM latest l
