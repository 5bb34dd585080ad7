-- Patients forced into the registry's schema.
WITH read AS (
    SELECT *, map(['true', 't', '1', 'yes', 'y', 'male', 'm',
                   'false', 'f', '0', 'no', 'n', 'female'],
                  repeat([true], 7) || repeat([false], 6)) AS truth
    FROM (SELECT as_stripped(COLUMNS(*)) FROM patients)
)
SELECT id,
       coalesce(as_time(p.birthdate), as_day(p.birthdate), as_month_first(p.birthdate))::DATE
           AS birthdate,
       truth[lower(p.gender)] AS gender, truth[lower(p.consent)] AS consent,
       try_cast(if(as_number(p.household) % 1 = 0, as_amount(p.household), NULL) AS SMALLINT)
           AS household,
       try_cast(if(as_number(p.zip) % 1 = 0, as_amount(p.zip), NULL) AS INTEGER) AS zip,
       try_cast(if(as_number(p.mrn) % 1 = 0, as_amount(p.mrn), NULL) AS BIGINT) AS mrn,
       as_number(p.healthcare_expenses) AS healthcare_expenses,
       coalesce(as_time(p.registered), as_day(p.registered), as_month_first(p.registered))
           AS registered,
       NULL::VARCHAR AS county
FROM read p
