-- Observed against expected bed days and readmissions.
-- uses: followed_admissions
SELECT organization AS organization_id, count(*) AS admissions,
       sum(micros) / 864e8 AS observed_days,
       sum(usual_micros) / 864e8 AS expected_days, observed_days / expected_days AS los_ratio,
       sum(readmitted)::BIGINT AS readmissions, sum(usual_share) AS expected_readmissions
FROM (SELECT *, avg(micros) OVER (PARTITION BY code) AS usual_micros,
             avg(readmitted) OVER (PARTITION BY code) AS usual_share
      FROM followed_admissions)
GROUP BY organization
