-- The typed patients model on 2025-08-06.
-- uses: delivered_patients
SELECT id AS patient_id, born AS birth_date, died AS death_date, ssn, drivers AS drivers_license,
       passport, prefix, first AS first_name, middle AS middle_name, last AS last_name,
       marital AS marital_status, race, ethnicity, gender, birthplace, address, city, state, zip,
       as_amount(p.healthcare_expenses) AS healthcare_expenses,
       as_amount(p.healthcare_coverage) AS healthcare_coverage,
       year(age(DATE '2025-08-06', born))::INT AS age_years, (died IS NOT NULL)::INT AS is_deceased
FROM delivered_patients p
