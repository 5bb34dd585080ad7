-- Encounters as delivered: missing-value tokens are null and nothing else changes.
SELECT *, as_time(start) AS began, as_time(stop) AS ended,
       epoch_us(ended) - epoch_us(began) AS micros,
       coalesce(reasoncode IN ('I10', 'E11')
                OR regexp_matches(lower(reasondescription), 'hypertensi|diabet'), false) AS chronic,
       coalesce(reasoncode IN ('J18', 'A41')
                OR regexp_matches(lower(reasondescription), 'pneumoni|sepsis'), false) AS acute
FROM (SELECT as_delivered(COLUMNS(*)) FROM encounters)
