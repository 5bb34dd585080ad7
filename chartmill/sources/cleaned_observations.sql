-- The distinct observations with their time, number and concepts.
-- uses: distinct_observations
SELECT *, as_time(date) AS taken, as_number(value) AS measured,
       code IN ('Z66', 'Z51.5') OR contains(lower(description), 'hospice') AS hospice,
       code IN ('73761001', '46680005')
           OR contains(lower(description), 'colonoscopy') AS colonoscopy,
       code IN ('24606-6', '39156-5') OR contains(lower(description), 'mammogram') AS mammogram
FROM distinct_observations
