-- The distinct patients under the declared types.
SELECT DISTINCT id, gender, zip,
       CASE WHEN lower(p.consent) IN ('true', 't', '1', 'yes', 'y') THEN true
            WHEN lower(p.consent) IN ('false', 'f', '0', 'no', 'n') THEN false END AS consent,
       try_cast(if(as_number(earned) % 1 = 0, as_amount(earned), NULL) AS BIGINT) AS income,
       as_amount(spent) AS healthcare_expenses, as_day(p.birthdate) AS birthdate
FROM (SELECT *, replace(income, ',', '') AS earned, replace(healthcare_expenses, ',', '') AS spent
      FROM (SELECT as_stripped(COLUMNS(*)) FROM patients)) p
