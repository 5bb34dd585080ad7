-- Observations as delivered: missing-value tokens are null and nothing else changes.
SELECT *, as_time(date) AS taken, as_number(value) AS measured,
       code IN ('Z66', 'Z51.5') OR contains(lower(description), 'hospice') AS hospice,
       code IN ('73761001', '46680005') AS colonoscopy,
       code IN ('24606-6', '39156-5') AS mammogram
FROM (SELECT as_delivered(COLUMNS(*)) FROM observations)
