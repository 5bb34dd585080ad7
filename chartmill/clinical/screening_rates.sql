-- Screening rates of the mart's denominator under every subset of state, race and gender.
-- uses: patient_mart
SELECT grouping(state, race, gender)::INT AS grouping_level, state, race, gender,
       count(*) AS denominator, count(*) FILTER (is_hospice_excluded = 1) AS excluded,
       avg(1 - has_colonoscopy_gap) FILTER (is_hospice_excluded = 0) AS colonoscopy_rate,
       avg(1 - has_mammogram_gap) FILTER (is_hospice_excluded = 0 AND is_female) AS mammogram_rate
FROM (SELECT *, gender = 'F' AS is_female FROM patient_mart WHERE is_in_denominator_65_plus = 1)
GROUP BY CUBE (state, race, gender) HAVING count(*) > 0
